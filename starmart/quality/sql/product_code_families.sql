WITH RECURSIVE totals AS (
    SELECT code, sum(amount) AS total FROM clean_sales WHERE code <> 'UNKNOWN' GROUP BY code
), named AS (
    SELECT DISTINCT code, upper(replace(array_to_string(words, ' '), 'ß', 'ss')) AS form
    FROM clean_sales
    JOIN name_parts USING (brand_nm)
    WHERE code <> 'UNKNOWN' AND form <> 'NAN'
), reached AS (
    SELECT code, code AS other FROM totals
    UNION
    SELECT r.code, b.code FROM reached r JOIN named a ON a.code = r.other JOIN named b ON b.form = a.form
)
SELECT r.code AS ce_brand_flvr, min(other) AS family_code, count(*) AS n_codes, sum(total)::DOUBLE AS family_sales_usd
FROM reached r
JOIN totals t ON t.code = r.other
GROUP BY r.code
