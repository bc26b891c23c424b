SELECT
    date, code AS ce_brand_flvr, brand_nm, btlr_org_lvl_a_desc, btlr_org_lvl_b_desc,
    distributor AS btlr_org_lvl_c_desc, channel AS trade_chnl_desc, pkg_desc, volume, remark,
    amount::DOUBLE AS usd_volume, now() AS loaded_at, 'sales_raw' AS source_file
FROM clean_sales
