-- For each version, the restated sales that are in force.
WITH closes (version, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2025-01-01 00:00:00+00'), (2, TIMESTAMPTZ '2025-02-01 00:00:00+00'),
        (3, TIMESTAMPTZ '2025-03-01 00:00:00+00'), (4, TIMESTAMPTZ 'infinity')
)
SELECT version, l.*
FROM parsed_lines l
JOIN closes ON sent_at < cutoff
WHERE origin = 'restated' AND distributor <> 'UNKNOWN' AND day <> DATE '2000-01-01'
QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY version, distributor, day)
