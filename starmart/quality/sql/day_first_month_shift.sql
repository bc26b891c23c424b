WITH readings AS (
    SELECT year, month, amount AS booked, 0 AS corrected FROM clean_sales
    UNION ALL
    SELECT year, if(likely_day_first AND style = 'ambiguous', month(day_first), month), 0, amount
    FROM date_styles
    JOIN date_spelling_profile USING (distributor)
)
SELECT
    year, month,
    sum(booked)::DOUBLE AS booked_usd,
    sum(corrected)::DOUBLE AS corrected_usd,
    sum(corrected - booked)::DOUBLE AS shift_usd
FROM readings
GROUP BY ALL
