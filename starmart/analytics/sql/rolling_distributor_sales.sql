SELECT
    d.distributor, d.day,
    (sum(amount) FILTER (s.day = d.day))::DOUBLE AS day_usd,
    (sum(amount) FILTER (s.day > d.day - 7))::DOUBLE AS usd_7d,
    sum(amount)::DOUBLE AS usd_28d,
    count(DISTINCT code) AS n_products_28d
FROM (SELECT DISTINCT distributor, day FROM dated_sales) d
JOIN dated_sales s ON s.distributor = d.distributor AND s.day BETWEEN d.day - 27 AND d.day
GROUP BY ALL
