WITH dimensions (dimension, column_name) AS (
    VALUES ('dim_brand', 'brand_id'), ('dim_distributor', 'distributor_id'), ('dim_region', 'region_id'),
        ('dim_channel', 'channel_id'), ('dim_date', 'date')
), members AS (
    SELECT 'brand_id' AS column_name, brand_id AS id FROM dim_brand
    UNION ALL SELECT 'distributor_id', distributor_id FROM dim_distributor
    UNION ALL SELECT 'region_id', region_id FROM dim_region
    UNION ALL SELECT 'channel_id', channel_id FROM dim_channel
    UNION ALL SELECT 'date', date::VARCHAR FROM dim_date
), uses AS (
    SELECT
        unnest(['brand_id', 'distributor_id', 'region_id', 'channel_id', 'date']) AS column_name,
        unnest([brand_id, distributor_id, region_id, channel_id, date::VARCHAR]) AS id
    FROM keyed_sales
    WHERE origin IN ('extract', 'feed')
), orphans AS (
    SELECT * FROM uses ANTI JOIN members USING (column_name, id)
)
SELECT
    unnest([dimension, dimension, 'fact_sales', 'fact_sales']) AS table_name,
    column_name,
    unnest(['null_key', 'duplicate_key', 'null_key', 'orphan']) AS rule,
    unnest([
        (SELECT count(*) - count(id) FROM members WHERE column_name = d.column_name),
        (SELECT count(id) - count(DISTINCT id) FROM members WHERE column_name = d.column_name),
        (SELECT count(*) - count(id) FROM uses WHERE column_name = d.column_name),
        (SELECT count(id) FROM orphans WHERE column_name = d.column_name)
    ]) AS violations
FROM dimensions d
