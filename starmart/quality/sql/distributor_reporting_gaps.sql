SELECT
    distributor,
    day + 1 AS gap_start,
    lead(day) OVER (PARTITION BY distributor ORDER BY day) - 1 AS gap_end,
    gap_end - day AS n_days
FROM (SELECT DISTINCT distributor, day FROM dated_sales WHERE distributor <> 'UNKNOWN')
QUALIFY n_days >= 7
