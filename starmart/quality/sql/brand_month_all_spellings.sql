WITH inflated AS (
    SELECT queried.brand AS brand_name, year, month, round(sum(amount), 2)::DOUBLE AS original_sales_usd
    FROM clean_sales
    JOIN dim_brand_all_spellings keyed ON keyed.ce_brand_flvr = code
    JOIN dim_brand_all_spellings queried ON queried.brand_id = keyed.brand_id
    GROUP BY ALL
)
SELECT inflated.*, coalesce(total_sales_usd, 0) AS total_sales_usd
FROM inflated
LEFT JOIN sales_by_brand_month USING (brand_name, year, month)
