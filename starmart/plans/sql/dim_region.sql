SELECT
    md5(coalesce(name, 'None'))[:12] AS region_id,
    name AS region_name,
    -- Full Unicode case mapping expands the sharp s, which DuckDB's upper() does not.
    if(name <> '', left(upper(replace(name, 'ß', 'ss')), 3), 'UNK') AS region_code
FROM (SELECT DISTINCT btlr_org_lvl_a_desc AS name FROM clean_sales)
