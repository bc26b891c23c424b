SELECT coalesce(COLUMNS(*), 'UNKNOWN'), now() AS loaded_at, 'channel_raw' AS source_file
FROM (SELECT DISTINCT * FROM channel_raw)
