-- The amounts get two more places, so that the medians of even counts are exact.
WITH centred AS (
    SELECT *, count(*) OVER same AS n, median(amount::DECIMAL(30, 8)) OVER same AS middle
    FROM clean_sales
    WHERE amount > 0
    WINDOW same AS (PARTITION BY code, pkg_desc)
), spread AS (
    SELECT *, median(abs(amount - middle)) OVER (PARTITION BY code, pkg_desc) AS mad FROM centred
)
SELECT
    date, distributor, code AS ce_brand_flvr, pkg_desc,
    amount::DOUBLE AS usd_volume, middle::DOUBLE AS median_usd, mad::DOUBLE AS mad_usd
FROM spread
WHERE n >= 10 AND mad > 0 AND abs(amount - middle) > 10 * mad
