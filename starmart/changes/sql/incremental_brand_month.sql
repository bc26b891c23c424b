SELECT brand_name, year, month, count(*) AS n_sales, round(sum(amount), 2)::DOUBLE AS total_sales_usd
FROM combined_sales
GROUP BY ALL
