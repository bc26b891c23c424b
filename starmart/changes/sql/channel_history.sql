WITH runs AS (
    SELECT
        *,
        issue_no - row_number() OVER (
            PARTITION BY trade_chnl_desc, trade_group_desc, trade_type_desc ORDER BY issued_on
        ) AS run
    FROM issued_channels
), periods AS (
    SELECT trade_chnl_desc, trade_group_desc, trade_type_desc, min(issued_on) AS valid_from, max(issued_on) AS last_seen
    FROM runs
    GROUP BY trade_chnl_desc, trade_group_desc, trade_type_desc, run
)
SELECT *, valid_to IS NULL AS is_current
FROM (
    SELECT * EXCLUDE last_seen, (SELECT min(issued_on) FROM channel_versions WHERE issued_on > last_seen) AS valid_to
    FROM periods
)
