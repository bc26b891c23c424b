SELECT
    date, code AS ce_brand_flvr, distributor AS btlr_org_lvl_c_desc, channel AS trade_chnl_desc,
    amount::DOUBLE AS usd_volume, delivery_id
FROM versioned_sales
WHERE version = 4
