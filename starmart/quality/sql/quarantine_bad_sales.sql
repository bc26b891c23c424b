SELECT
    sale_date, ce_brand_flvr, btlr_org_lvl_c_desc, trade_chnl_desc, volume,
    concat_ws(
        ',',
        if(read_date IS NULL, 'bad_date', NULL),
        if(read_amount IS NULL, 'bad_amount', NULL),
        if(ce_brand_flvr IS NULL, 'no_code', NULL),
        if(btlr_org_lvl_c_desc IS NULL, 'no_distributor', NULL),
        if(trade_chnl_desc IS NULL, 'no_channel', NULL),
        if(trade_chnl_desc IS NOT NULL AND NOT listed, 'unlisted_channel', NULL)
    ) AS reasons
FROM labelled_sales
WHERE reasons <> ''
