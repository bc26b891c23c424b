-- The sales of each version. Version 4 has all corrections.
SELECT * FROM winning_restatements
UNION ALL BY NAME
SELECT *
FROM (SELECT unnest([1, 2, 3, 4]) AS version, * FROM clean_sales)
ANTI JOIN winning_restatements USING (version, distributor, day)
