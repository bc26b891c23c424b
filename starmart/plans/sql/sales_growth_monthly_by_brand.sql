WITH months AS (SELECT brand_name, year, month, sum(amount) AS total FROM labelled_sales GROUP BY ALL)
SELECT
    m.brand_name, m.year, m.month,
    m.total::DOUBLE AS total_sales_usd,
    p.total::DOUBLE AS prev_sales_usd,
    (m.total - p.total)::DOUBLE / nullif(abs(p.total), 0) AS growth
FROM months m
LEFT JOIN months p ON p.brand_name = m.brand_name AND p.year * 12 + p.month + 1 = m.year * 12 + m.month
