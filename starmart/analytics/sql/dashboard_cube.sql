SELECT
    year, brand_name, trade_group, trade_type,
    count(*) AS n_sales,
    count(DISTINCT distributor) AS n_distributors,
    sum(amount)::DOUBLE AS total_sales_usd
FROM labelled_sales
GROUP BY CUBE (year, brand_name, trade_group, trade_type)
HAVING n_sales > 0
