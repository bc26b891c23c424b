WITH offered AS (
    SELECT code AS ce_brand_flvr, brand, flavor
    FROM feed_sales s
    LEFT JOIN name_parts n ON n.brand_nm = if(code = 'UNKNOWN', NULL, s.brand_nm)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY name IS NULL, sent_at DESC, line_id DESC) = 1
)
SELECT
    md5(ce_brand_flvr)[:12] AS brand_id,
    ce_brand_flvr,
    coalesce(o.brand, d.brand, 'UNKNOWN') AS brand,
    coalesce(o.flavor, d.flavor, 'UNKNOWN') AS flavor,
    CASE
        WHEN d.brand IS NULL THEN 'inserted'
        WHEN o.brand <> d.brand OR o.flavor <> d.flavor THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM dim_brand d
FULL JOIN offered o USING (ce_brand_flvr)
