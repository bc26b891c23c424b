SELECT
    to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_lines,
    count(*) FILTER (NOT is_sale) AS n_empty,
    count(*) FILTER (is_sale AND read_date IS NULL) AS n_bad_dates,
    count(*) FILTER (is_sale AND read_amount IS NULL) AS n_bad_amounts,
    count(*) FILTER (is_sale AND c.channel_id IS NULL) AS n_unlisted,
    count(*) FILTER (make_timestamp(epoch_us(sent_at))::DATE - read_date::DATE > 7) AS n_late
FROM parsed_lines
LEFT JOIN dim_channel c ON c.trade_chnl_desc = channel
WHERE origin = 'feed'
GROUP BY ALL
