SELECT
    distributor AS region,
    channel AS trade_group,
    row_number() OVER (PARTITION BY distributor ORDER BY sum(amount) DESC, channel) AS position,
    sum(amount)::DOUBLE AS total_sales_usd
FROM feed_sales
WHERE channel IN (SELECT trade_chnl_desc FROM dim_channel)
GROUP BY distributor, channel
QUALIFY position <= 3
