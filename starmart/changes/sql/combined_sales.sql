-- The sales of the extract and the feed, with the brands that both together give.
SELECT s.*, coalesce(arg_min(brand, name) OVER (PARTITION BY code), 'UNKNOWN') AS brand_name
FROM parsed_lines s
LEFT JOIN name_parts n ON n.brand_nm = if(code = 'UNKNOWN', NULL, s.brand_nm)
WHERE is_sale AND origin IN ('extract', 'feed')
