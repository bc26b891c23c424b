SELECT
    unnest(['sales_bronze', 'fact_sales']) AS table_name,
    count(*) AS n_rows,
    min(amount)::DOUBLE AS min_usd,
    max(amount)::DOUBLE AS max_usd,
    sum(amount)::DOUBLE / count(*) AS mean_usd
FROM clean_sales
