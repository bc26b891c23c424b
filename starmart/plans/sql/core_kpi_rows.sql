SELECT 'sales_top3_tradegroups_by_region' AS table_name, region AS group_name, trade_group AS item, total_sales_usd
FROM sales_top_three_tradegroups_by_region
UNION ALL
SELECT 'sales_by_brand_month', brand_name, printf('%04d-%02d', year, month), total_sales_usd
FROM sales_by_brand_month
UNION ALL
SELECT 'lowest_brand_by_region', region, brand_name, total_sales_usd
FROM lowest_brand_by_region
