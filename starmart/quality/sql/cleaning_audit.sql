WITH sales AS (
    SELECT
        'sales_raw' AS table_name,
        count(*) AS rows_in,
        count(*) FILTER (NOT is_sale) AS empty_rows_dropped,
        count(*) FILTER (is_sale) AS rows_out,
        count(*) FILTER (is_sale AND sale_date IS NULL) AS filled_sale_date,
        count(*) FILTER (is_sale AND ce_brand_flvr IS NULL) AS filled_ce_brand_flvr,
        count(*) FILTER (is_sale AND btlr_org_lvl_c_desc IS NULL) AS filled_btlr_org_lvl_c_desc,
        count(*) FILTER (is_sale AND trade_chnl_desc IS NULL) AS filled_trade_chnl_desc,
        count(*) FILTER (
            read_amount IS NULL AND translate(volume, '$,', '') NOT IN ('', 'nan', 'NaN', 'None', 'NULL')
        ) AS invalid_amounts,
        count(*) FILTER (is_sale AND read_date IS NULL) AS defaulted_dates
    FROM parsed_lines
    WHERE origin = 'extract'
), channels AS (
    SELECT
        'channel_raw' AS table_name,
        (SELECT count(*) FROM channel_raw) AS rows_in,
        (SELECT count(*) FROM channel_raw) - count(*) AS duplicates_removed,
        count(*) AS rows_out,
        count(*) - count(trade_chnl_desc) AS filled_trade_chnl_desc,
        count(*) - count(trade_group_desc) AS filled_trade_group_desc,
        count(*) - count(trade_type_desc) AS filled_trade_type_desc
    FROM (SELECT DISTINCT * FROM channel_raw)
)
SELECT
    table_name,
    name AS metric,
    value AS n_rows,
    100 * value / nullif(max(value) FILTER (name = 'rows_in') OVER (PARTITION BY table_name), 0) AS pct_of_input
FROM (UNPIVOT sales ON * EXCLUDE table_name UNION ALL UNPIVOT channels ON * EXCLUDE table_name)
