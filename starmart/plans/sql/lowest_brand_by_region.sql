SELECT distributor AS region, brand_name, sum(amount)::DOUBLE AS total_sales_usd
FROM labelled_sales
GROUP BY distributor, brand_name
QUALIFY row_number() OVER (PARTITION BY distributor ORDER BY sum(amount), brand_name) = 1
