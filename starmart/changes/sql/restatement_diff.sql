WITH after AS (
    SELECT *, row_number() OVER (PARTITION BY distributor, day, code, channel, amount) AS copy_no
    FROM winning_restatements
    WHERE version = 4
), before AS (
    SELECT *, row_number() OVER (PARTITION BY distributor, day, code, channel, amount) AS copy_no
    FROM clean_sales
    SEMI JOIN after USING (distributor, day)
)
SELECT
    distributor, day,
    max(after.delivery_id) AS delivery_id,
    count(*) FILTER (before.is_sale AND after.is_sale) AS n_unchanged,
    count(*) FILTER (after.is_sale IS NULL) AS n_removed,
    count(*) FILTER (before.is_sale IS NULL) AS n_added,
    coalesce(sum(before.amount), 0)::DOUBLE AS old_usd,
    coalesce(sum(after.amount), 0)::DOUBLE AS new_usd
FROM before
FULL JOIN after USING (distributor, day, code, channel, amount, copy_no)
GROUP BY ALL
