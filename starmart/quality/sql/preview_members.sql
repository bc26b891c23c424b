SELECT
    'dim_brand' AS dimension,
    row_number() OVER (ORDER BY ce_brand_flvr) AS position,
    ce_brand_flvr AS member,
    brand || ' ' || flavor AS detail
FROM dim_brand
QUALIFY position <= 5
UNION ALL
SELECT 'dim_region', row_number() OVER (ORDER BY region_name NULLS LAST), region_name, region_code
FROM dim_region
