SELECT
    md5(code)[:12] AS brand_id,
    code AS ce_brand_flvr,
    coalesce(arg_min(brand, name), 'UNKNOWN') AS brand,
    coalesce(arg_min(flavor, name), 'UNKNOWN') AS flavor
FROM clean_sales s
LEFT JOIN name_parts n ON n.brand_nm = if(code = 'UNKNOWN', NULL, s.brand_nm)
GROUP BY code
