SELECT
    year, month, channel,
    sum(amount)::DOUBLE AS total_sales_usd,
    total_sales_usd / nullif(sum(sum(amount)) OVER (PARTITION BY year, month), 0) AS channel_share
FROM labelled_sales
WHERE listed
GROUP BY year, month, channel
