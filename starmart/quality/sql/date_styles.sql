-- The sales of the extract with both readings of a slashed date, and which of them are possible.
SELECT
    *,
    if(regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}'), try_strptime(date_text, '%m/%d/%Y'), NULL) AS month_first,
    if(regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}'), try_strptime(date_text, '%d/%m/%Y'), NULL) AS day_first,
    CASE
        WHEN read_date IS NULL THEN 'unreadable'
        WHEN month_first <> day_first THEN 'ambiguous'
        WHEN month_first IS NOT NULL AND day_first IS NULL THEN 'month_first'
        WHEN month_first IS NULL AND day_first IS NOT NULL THEN 'day_first'
        ELSE 'other'
    END AS style
FROM clean_sales
