WITH ranked AS (
    SELECT
        code, total,
        row_number() OVER best_first AS position,
        sum(total) OVER best_first AS through,
        sum(total) OVER () AS everything
    FROM (SELECT code, sum(amount) AS total FROM clean_sales GROUP BY code HAVING total > 0)
    WINDOW best_first AS (ORDER BY total DESC, code)
)
SELECT
    code AS ce_brand_flvr,
    total::DOUBLE AS total_sales_usd,
    position,
    through::DOUBLE / everything AS cumulative_share,
    CASE
        WHEN (through - total) * 100 < everything * 80 THEN 'A'
        WHEN (through - total) * 100 < everything * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
