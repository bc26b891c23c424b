-- The sales of every origin with their dimension keys.
SELECT
    s.*,
    md5(code)[:12] AS brand_id,
    md5(distributor)[:12] AS distributor_id,
    c.channel_id,
    md5(coalesce(btlr_org_lvl_a_desc, 'None'))[:12] AS region_id
FROM parsed_lines s
LEFT JOIN dim_channel c ON c.trade_chnl_desc = s.channel
WHERE is_sale
