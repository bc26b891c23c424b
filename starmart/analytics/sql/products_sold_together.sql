WITH contents AS (
    SELECT distributor, channel, day, code, count(*) OVER (PARTITION BY code) AS n
    FROM dated_sales
    WHERE 'UNKNOWN' NOT IN (distributor, channel, code)
    GROUP BY distributor, channel, day, code
)
SELECT
    a.code AS code_a, b.code AS code_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT (distributor, channel, day)) FROM contents) / (a.n * b.n) AS lift
FROM contents a
JOIN contents b USING (distributor, channel, day)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.n, b.n
HAVING n_both >= 3
