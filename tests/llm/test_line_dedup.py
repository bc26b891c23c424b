"""Test line-window deduplication against a sequential reference implementation."""

import random

from starmart.llm import queries
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.specs import DEDUPLICATED_LINES_SQL
from starmart.operators import skew
from tests.compare import assert_same_rows, to_comparable_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_text,
    run_sql,
    table,
)


def brute_force_line_dedup(texts):
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        removed_indices = set()
        for window in zip(nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]):
            window_key = tuple(lines[i].strip(" \t\r") for i in window)
            if window_key in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(window_key)
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


def test_removes_later_occurrences_when_hot_keys_are_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    rng = random.Random(1)
    lines = ["one", "one\r", " two", "two", "", " ", *map(str, range(12))]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(150)),
    ]
    texts += [
        "same\n" * 2000,
        generate_text(1, 60_000, 3),
        "new\n" + generate_text(1, 60_000, 3) + "\nend",
    ]
    assert collect_column_by_doc_id(
        remove_repeated_lines(documents(spark, texts)), "text"
    ) == list(brute_force_line_dedup(texts))


def test_merges_overlapping_windows_and_sorts_null_ids_last(spark):
    rows = [
        (None, "a\nb\nc"),
        (7, "x\na\nb\n\nc\nd\ny\nb\nc\nd"),
        (5, "a\nb\nc\nd"),
        (5, "a\nb\nc\nd"),
        (6, "a\nb"),
    ]
    deduplicated_df = remove_repeated_lines(
        table(spark, rows, "doc_id bigint, text string")
    )
    assert_same_rows(
        deduplicated_df.select(
            "doc_id", "text", "removed_lines.start", "removed_lines.end", "n_removed"
        ),
        [
            (None, "", [0], [3], 3),
            (7, "x\ny", [1, 7], [6, 10], 8),
            *((*row, [], [], 0) for row in rows[2:]),
        ],
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.deduplicated_lines(spark, sample_dir).drop("removed_lines")
    assert_same_rows(
        result_df, to_comparable_rows(run_sql(sample_dir, DEDUPLICATED_LINES_SQL))
    )
