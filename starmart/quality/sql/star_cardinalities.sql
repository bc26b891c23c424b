SELECT 'fact_sales' AS table_name, count(*) AS n_rows, NULL::BIGINT AS n_used FROM fact_sales
UNION ALL
SELECT 'dim_brand', count(*), (SELECT count(DISTINCT brand_id) FROM fact_sales) FROM dim_brand
UNION ALL
SELECT 'dim_distributor', count(*), (SELECT count(DISTINCT distributor_id) FROM fact_sales) FROM dim_distributor
UNION ALL
SELECT 'dim_region', count(*), (SELECT count(DISTINCT region_id) FROM fact_sales) FROM dim_region
UNION ALL
SELECT 'dim_channel', count(*), (SELECT count(DISTINCT channel_id) FROM fact_sales) FROM dim_channel
UNION ALL
SELECT 'dim_date', count(*), (SELECT count(DISTINCT date) FROM fact_sales) FROM dim_date
