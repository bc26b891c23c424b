SELECT
    md5(coalesce(btlr_org_lvl_a_desc, 'None'))[:12] AS region_id,
    btlr_org_lvl_a_desc AS region_name,
    trade_group,
    row_number() OVER (PARTITION BY btlr_org_lvl_a_desc ORDER BY sum(amount) DESC, trade_group) AS position,
    sum(amount)::DOUBLE AS total_sales_usd
FROM labelled_sales
WHERE listed
GROUP BY btlr_org_lvl_a_desc, trade_group
QUALIFY position <= 3
