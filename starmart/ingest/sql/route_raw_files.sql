SELECT
    bucket_name,
    count(*) FILTER (object_name LIKE 'raw/%') AS n_raw_objects,
    max(object_name) FILTER (object_name LIKE 'raw/%.csv' AND object_name ILIKE '%sales%') AS sales_file,
    max(object_name) FILTER (
        object_name LIKE 'raw/%.csv' AND object_name ILIKE '%channel%' AND object_name NOT ILIKE '%sales%'
    ) AS channel_file,
    CASE
        WHEN n_raw_objects = 0 THEN 'no_objects'
        WHEN sales_file IS NULL THEN 'no_sales'
        WHEN channel_file IS NULL THEN 'no_channel'
        ELSE 'ok'
    END AS status
FROM landing_files
GROUP BY bucket_name
