WITH portfolios AS (
    SELECT *, count(*) OVER (PARTITION BY zone, distributor) AS n
    FROM (SELECT DISTINCT btlr_org_lvl_a_desc AS zone, distributor, code FROM clean_sales)
    WHERE 'UNKNOWN' NOT IN (distributor, code)
), pairs AS (
    SELECT
        zone, a.distributor, b.distributor AS peer,
        count(*) AS n_shared,
        n_shared / (a.n + b.n - n_shared) AS similarity
    FROM portfolios a
    JOIN portfolios b USING (zone, code)
    WHERE a.distributor <> b.distributor
    GROUP BY zone, a.distributor, b.distributor, a.n, b.n
)
SELECT
    zone, distributor, peer,
    row_number() OVER (PARTITION BY zone, distributor ORDER BY similarity DESC, peer) AS position,
    n_shared, similarity
FROM pairs
QUALIFY position <= 3
