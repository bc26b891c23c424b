WITH cells AS (
    UNPIVOT (SELECT 'sales_raw' AS table_name, COLUMNS(*) IS NULL FROM sales_raw) ON * EXCLUDE table_name
    UNION ALL
    UNPIVOT (SELECT 'channel_raw' AS table_name, COLUMNS(*) IS NULL FROM channel_raw) ON * EXCLUDE table_name
    UNION ALL
    UNPIVOT (SELECT 'sales_bronze' AS table_name, COLUMNS(*) IS NULL FROM sales_bronze) ON * EXCLUDE table_name
    UNION ALL
    UNPIVOT (SELECT 'channel_bronze' AS table_name, COLUMNS(*) IS NULL FROM channel_bronze) ON * EXCLUDE table_name
)
SELECT
    table_name,
    name AS column_name,
    count(*) AS n_rows,
    count(*) OVER (PARTITION BY table_name) AS n_columns,
    count(*) FILTER (value) AS n_nulls,
    100 * n_nulls / n_rows AS null_pct
FROM cells
GROUP BY table_name, name
QUALIFY n_nulls > 0
