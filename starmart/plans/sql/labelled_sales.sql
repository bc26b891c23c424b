-- The sales of the extract with their product and channel attributes.
SELECT
    s.*,
    b.brand AS brand_name,
    b.flavor,
    c.channel_id IS NOT NULL AS listed,
    coalesce(c.trade_group_desc, 'UNLISTED') AS trade_group,
    coalesce(c.trade_type_desc, 'UNLISTED') AS trade_type
FROM clean_sales s
JOIN dim_brand b ON b.ce_brand_flvr = s.code
LEFT JOIN dim_channel c ON c.trade_chnl_desc = s.channel
