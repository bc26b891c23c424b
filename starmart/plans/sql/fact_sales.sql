SELECT date, brand_id, distributor_id, channel_id, region_id, amount::DOUBLE AS usd_volume, now() AS created_at
FROM keyed_sales
WHERE origin = 'extract'
