-- Every line of the extract, the feed (each once) and the corrections, with its cleaned values.
WITH lines AS (
    SELECT 'extract' AS origin, * FROM sales_raw
    UNION ALL BY NAME
    SELECT DISTINCT 'feed' AS origin, * FROM sales_feed
    UNION ALL BY NAME
    SELECT 'restated' AS origin, * FROM sales_restated
), texts AS (
    SELECT *, trim(sale_date, ' ') AS date_text, trim(translate(volume, '$,', ''), ' ') AS amount_text
    FROM lines
), readings AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}')
                THEN coalesce(try_strptime(date_text, '%m/%d/%Y'), try_strptime(date_text, '%d/%m/%Y'))
            WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_strptime(date_text, '%Y-%m-%d')
            WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d\d') THEN try_strptime(
                date_text[:-3] || if(date_text[-2:] < '77', '20', '19') || date_text[-2:], '%m/%d/%Y'
            )
            WHEN regexp_full_match(date_text, '\d{8}') THEN try_strptime(date_text, '%Y%m%d')
        END AS any_date,
        CASE WHEN any_date::DATE BETWEEN '1677-09-22' AND '2262-04-11' THEN any_date END AS read_date,
        CASE
            WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(amount_text AS DECIMAL(24, 6))
        END AS read_amount
    FROM texts
)
SELECT
    *,
    coalesce(
        sale_date, ce_brand_flvr, brand_nm, btlr_org_lvl_a_desc, btlr_org_lvl_b_desc, btlr_org_lvl_c_desc,
        trade_chnl_desc, pkg_desc, volume, remark
    ) IS NOT NULL AS is_sale,
    coalesce(ce_brand_flvr, 'UNKNOWN') AS code,
    coalesce(btlr_org_lvl_c_desc, 'UNKNOWN') AS distributor,
    coalesce(trade_chnl_desc, 'UNKNOWN') AS channel,
    coalesce(read_amount, 0) AS amount,
    coalesce(read_date, TIMESTAMP '2000-01-01') AS date,
    date::DATE AS day,
    year(date) AS year,
    month(date) AS month
FROM readings
