SELECT
    distributor AS region,
    brand_name,
    sum(amount)::DOUBLE AS total_sales_usd,
    total_sales_usd / nullif(sum(sum(amount)) OVER (PARTITION BY distributor), 0) AS market_share
FROM labelled_sales
GROUP BY distributor, brand_name
