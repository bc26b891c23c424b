SELECT
    (3 - grouping(zone) - grouping(area) - grouping(distributor))::BIGINT AS level,
    zone, area, distributor,
    count(*) AS n_sales,
    count(DISTINCT code) AS n_products,
    sum(amount)::DOUBLE AS total_sales_usd
FROM (
    SELECT *, coalesce(btlr_org_lvl_a_desc, 'UNKNOWN') AS zone, coalesce(btlr_org_lvl_b_desc, 'UNKNOWN') AS area
    FROM clean_sales
)
GROUP BY ROLLUP (zone, area, distributor)
HAVING n_sales > 0
