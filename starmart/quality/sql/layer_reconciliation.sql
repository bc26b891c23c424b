WITH brands AS (SELECT year, month, round(sum(amount), 2) AS total FROM labelled_sales GROUP BY year, month, brand_name)
SELECT
    year, month,
    count(*) AS bronze_rows,
    sum(amount)::DOUBLE AS bronze_usd,
    bronze_rows AS fact_rows,
    bronze_usd AS fact_usd,
    count(*) FILTER (NOT listed) AS unlisted_rows,
    sum(if(listed, 0, amount))::DOUBLE AS unlisted_usd,
    (SELECT sum(total)::DOUBLE FROM brands b WHERE b.year = s.year AND b.month = s.month) AS gold_usd
FROM labelled_sales s
GROUP BY year, month
