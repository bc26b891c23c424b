-- One row per issue and channel, with the issues numbered in order.
SELECT *, dense_rank() OVER (ORDER BY issued_on) AS issue_no
FROM (SELECT issued_on, coalesce(COLUMNS('^trade_'), 'UNKNOWN') FROM channel_versions)
QUALIFY row_number() OVER (PARTITION BY issued_on, trade_chnl_desc ORDER BY trade_group_desc, trade_type_desc) = 1
