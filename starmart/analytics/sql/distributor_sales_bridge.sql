WITH products AS (SELECT distributor, code, year, sum(amount) AS total FROM dated_sales GROUP BY ALL)
SELECT
    distributor, year,
    coalesce(sum(previous), 0)::DOUBLE AS prev_sales_usd,
    coalesce(sum(total) FILTER (previous IS NULL), 0)::DOUBLE AS new_usd,
    coalesce(sum(previous) FILTER (total IS NULL), 0)::DOUBLE AS dropped_usd,
    coalesce(sum(total - previous), 0)::DOUBLE AS continuing_change_usd,
    sum(total)::DOUBLE AS total_sales_usd
FROM products
FULL JOIN (SELECT distributor, code, year + 1 AS year, total AS previous FROM products) USING (distributor, code, year)
GROUP BY ALL
HAVING count(total) > 0
