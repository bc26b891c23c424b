SELECT
    btlr_org_lvl_a_desc AS region_name,
    dayname(date) AS weekday,
    count(*) AS n_sales,
    sum(amount)::DOUBLE AS total_sales_usd
FROM clean_sales
GROUP BY ALL
