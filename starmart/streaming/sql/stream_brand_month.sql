SELECT
    coalesce(b.brand, 'UNKNOWN') AS brand_name, year, month,
    count(*) AS n_sales,
    round(sum(amount), 2)::DOUBLE AS total_sales_usd
FROM feed_sales
LEFT JOIN dim_brand b ON b.ce_brand_flvr = code
GROUP BY ALL
