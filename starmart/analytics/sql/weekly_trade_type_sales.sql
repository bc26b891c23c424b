WITH sales AS (
    SELECT trade_type, date_trunc('week', day)::DATE AS week_start, amount FROM dated_sales
), series AS (
    SELECT
        trade_type,
        unnest((SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM sales))::DATE
            AS week_start
    FROM (SELECT DISTINCT trade_type FROM sales)
)
SELECT
    trade_type, week_start,
    isoyear(week_start) AS iso_year,
    week(week_start) AS iso_week,
    count(amount) AS n_sales,
    coalesce(sum(amount), 0)::DOUBLE AS total_sales_usd
FROM series
LEFT JOIN sales USING (trade_type, week_start)
GROUP BY ALL
