SELECT line_id, sent_at, date, brand_id, distributor_id, channel_id, region_id, amount::DOUBLE AS usd_volume
FROM keyed_sales
WHERE origin = 'feed'
