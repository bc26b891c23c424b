SELECT distributor AS region, channel AS trade_group, sum(amount)::DOUBLE AS total_sales_usd
FROM labelled_sales
WHERE listed
GROUP BY distributor, channel
QUALIFY row_number() OVER (PARTITION BY distributor ORDER BY sum(amount) DESC, channel) <= 3
