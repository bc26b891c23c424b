WITH concentration AS (
    SELECT region AS distributor, sum(market_share * market_share) AS brand_hhi
    FROM sales_market_share_by_region
    GROUP BY ALL
)
SELECT
    distributor,
    count(DISTINCT code) AS n_products,
    count(DISTINCT brand_name) AS n_brands,
    count(DISTINCT flavor) AS n_flavors,
    brand_hhi
FROM labelled_sales
JOIN concentration USING (distributor)
GROUP BY ALL
