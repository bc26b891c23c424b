-- Every product name that is not blank, trimmed and split into brand and flavor.
SELECT
    brand_nm,
    regexp_replace(brand_nm, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS name,
    regexp_extract_all(brand_nm, '[^\pZ\t-\r\x{85}]+') AS words,
    if(name = 'nan', 'UNKNOWN', words[1]) AS brand,
    CASE WHEN name = 'nan' THEN 'UNKNOWN' WHEN len(words) = 1 THEN 'REGULAR' ELSE array_to_string(words[2:], ' ') END
        AS flavor
FROM (SELECT brand_nm FROM sales_raw UNION SELECT brand_nm FROM sales_feed)
WHERE name <> ''
