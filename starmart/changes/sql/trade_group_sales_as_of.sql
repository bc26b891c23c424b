SELECT
    year, month,
    coalesce(c.trade_group_desc, 'UNLISTED') AS trade_group,
    count(*) AS n_sales,
    sum(amount)::DOUBLE AS total_sales_usd
FROM clean_sales s
ASOF LEFT JOIN (SELECT DISTINCT issued_on FROM channel_versions) i ON s.day >= i.issued_on
LEFT JOIN issued_channels c ON c.issued_on = i.issued_on AND c.trade_chnl_desc = s.channel
GROUP BY ALL
