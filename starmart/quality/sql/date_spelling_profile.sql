SELECT
    distributor,
    count(*) AS n_sales,
    count(*) FILTER (style = 'month_first') AS n_month_first,
    count(*) FILTER (style = 'day_first') AS n_day_first,
    count(*) FILTER (style = 'ambiguous') AS n_ambiguous,
    count(*) FILTER (style = 'other') AS n_other,
    count(*) FILTER (style = 'unreadable') AS n_unreadable,
    sum(if(style = 'ambiguous', amount, 0))::DOUBLE AS ambiguous_usd,
    n_day_first > n_month_first AS likely_day_first
FROM date_styles
GROUP BY distributor
