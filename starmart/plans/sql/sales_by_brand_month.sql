SELECT brand_name, year, month, round(sum(amount), 2)::DOUBLE AS total_sales_usd
FROM labelled_sales
GROUP BY ALL
