WITH months AS (
    SELECT brand_name, year, month, sum(amount) AS total FROM dated_sales GROUP BY ALL
), spans AS (
    SELECT
        m.*,
        sum(e.total) FILTER (e.year = m.year) AS ytd,
        sum(e.total) FILTER (e.year = m.year - 1) AS prior_ytd
    FROM months m
    JOIN months e ON e.brand_name = m.brand_name AND e.month <= m.month
    GROUP BY ALL
)
SELECT
    brand_name, year, month,
    total::DOUBLE AS total_sales_usd,
    ytd::DOUBLE AS ytd_usd,
    prior_ytd::DOUBLE AS prior_ytd_usd,
    (ytd - prior_ytd)::DOUBLE / nullif(abs(prior_ytd), 0) AS ytd_growth
FROM spans
