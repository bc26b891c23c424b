WITH lines AS (SELECT *, count(*) AS copies FROM clean_sales GROUP BY ALL)
SELECT
    distributor,
    sum(copies)::BIGINT AS n_sales,
    count(*) FILTER (copies > 1) AS n_repeated_groups,
    sum(copies - 1)::BIGINT AS n_extra_rows,
    sum((copies - 1) * amount)::DOUBLE AS extra_usd,
    max(copies) AS max_copies
FROM lines
GROUP BY distributor
