SELECT
    md5(code)[:12] AS brand_id,
    code AS ce_brand_flvr,
    brand_nm,
    coalesce(any_value(brand), 'UNKNOWN') AS brand,
    coalesce(any_value(flavor), 'UNKNOWN') AS flavor,
    count(*) AS n_sales,
    count(*) OVER (PARTITION BY code) AS n_spellings
FROM clean_sales
LEFT JOIN name_parts USING (brand_nm)
GROUP BY code, brand_nm
