SELECT
    date_trunc('month', sent_on)::DATE AS sent_month,
    sent_on - day AS lag_days,
    count(*) AS n_sales,
    sum(amount)::DOUBLE AS total_sales_usd,
    sum(count(*)) OVER (PARTITION BY sent_month ORDER BY lag_days) / sum(count(*)) OVER (PARTITION BY sent_month)
        AS share_received
FROM (SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_on FROM feed_sales WHERE day <> DATE '2000-01-01')
GROUP BY sent_month, lag_days
