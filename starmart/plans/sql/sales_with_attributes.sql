SELECT
    date, week(date) AS week, dayname(date) AS weekday, brand_name AS brand, flavor, distributor,
    r.region_name, r.region_code,
    if(listed, channel, NULL) AS trade_chnl_desc,
    if(listed, trade_group, NULL) AS trade_group_desc,
    amount::DOUBLE AS usd_volume
FROM labelled_sales
JOIN dim_region r ON r.region_name IS NOT DISTINCT FROM btlr_org_lvl_a_desc
