WITH sold AS (
    SELECT btlr_org_lvl_b_desc AS area, distributor, brand_name, amount
    FROM labelled_sales
    WHERE area IS NOT NULL AND 'UNKNOWN' NOT IN (distributor, brand_name)
), members AS (
    SELECT area, distributor, count(*) OVER (PARTITION BY area) AS n_distributors FROM sold GROUP BY area, distributor
), brands AS (
    SELECT area, brand_name, count(DISTINCT distributor) AS n_sellers, sum(amount) AS total FROM sold GROUP BY ALL
)
SELECT area, distributor, brand_name, n_sellers, n_distributors, total::DOUBLE AS area_brand_usd
FROM members
JOIN brands USING (area)
ANTI JOIN sold USING (distributor, brand_name)
WHERE n_sellers * 2 >= n_distributors
