SELECT version::BIGINT AS version, distributor, count(*) AS n_sales, sum(amount)::DOUBLE AS total_sales_usd
FROM versioned_sales
GROUP BY ALL
