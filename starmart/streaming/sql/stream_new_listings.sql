SELECT
    distributor,
    code AS ce_brand_flvr,
    min(sent_at) AS first_sent_at,
    first(line_id ORDER BY sent_at, line_id) AS first_line_id,
    count(*) AS n_sales,
    sum(amount)::DOUBLE AS total_sales_usd
FROM feed_sales
ANTI JOIN clean_sales USING (distributor, code)
WHERE 'UNKNOWN' NOT IN (distributor, code)
GROUP BY distributor, code
