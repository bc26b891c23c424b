"""DuckDB reference implementations of the corpus queries that can be expressed in SQL. Not intended to scale."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
    )
),
item_windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 10) AS size,
        unnest([array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
),
doc_windows AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM item_windows) WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item) FILTER (item IS NOT NULL)) AS items
    FROM (
        SELECT id, item, unnest(range(first, first + size)) AS word
        FROM doc_windows JOIN item_windows USING (size, phrase)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER next AS last,
        [content, lead(content) OVER next, lead(content, 2) OVER next] AS passage
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines) WHERE content <> ''
    WINDOW next AS (PARTITION BY doc_id ORDER BY number)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS is_removed
    FROM (
        SELECT * FROM windows WHERE last IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first) > 1
    )
),
rebuilt AS (
    SELECT doc_id, count(is_removed) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
