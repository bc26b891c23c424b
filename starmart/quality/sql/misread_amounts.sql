WITH suspects AS (
    SELECT
        distributor,
        amount,
        trim(replace(volume, '$', ''), ' ') AS text,
        CASE
            WHEN regexp_full_match(text, '-?\d+(\.\d{3})*,\d\d?') THEN 'decimal_comma'
            WHEN regexp_full_match(text, '\(\d[\d,]*(\.\d+)?\)') THEN 'brackets'
        END AS notation,
        if(notation = 'brackets', '-' || translate(text, '(),', ''), replace(replace(text, '.', ''), ',', '.')) AS meant
    FROM clean_sales
    WHERE notation IS NOT NULL
)
SELECT
    distributor, notation,
    count(*) AS n_sales,
    sum(amount)::DOUBLE AS booked_usd,
    sum(try_cast(meant AS DECIMAL(24, 6)))::DOUBLE AS meant_usd
FROM suspects
GROUP BY ALL
