"""Test benchmark decontamination against a brute-force n-gram search. All items and documents are synthetic."""

import random

import pytest

from starmart.llm import queries
from starmart.llm.decontamination import (
    build_automaton,
    drop_contaminated,
    find_contamination,
    scan_text,
)
from starmart.llm.specs import BENCHMARK_CONTAMINATION_SQL
from tests.compare import assert_same_rows, to_comparable_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_text,
    run_sql,
    table,
    tokenize_words,
)

ITEM_SCHEMA = "item_id bigint, text string"
LONG_ITEM = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (2, LONG_ITEM),
    (10, LONG_ITEM.split(" ", 15)[-1] + " with another ending"),
    (3, "What is 2+2?"),
    (3, "What is 2+2?"),
    (4, "is 2"),
    (None, "an item without id"),
    (5, None),
    (6, "?!"),
    (7, "Ñandú"),
]


def brute_force_contamination(text, benchmark=BENCHMARK_ITEMS, window_words=10):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in benchmark
    ):
        size = min(len(item_words), window_words)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions |= set(range(start, start + size))
                matched_ids |= {item_id} - {None}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("automaton_text_bytes", [150, 10_000])
def test_contamination_matches_brute_force_regardless_of_benchmark_sharding(
    spark, automaton_text_bytes
):
    words = LONG_ITEM.split()
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_ITEM,
        " ".join(words[:9]),
        "x" + " ".join(words[:10]),
        ",\n ".join(words[3:13]) + " - WHAT is 2 2, what is 2 2",
        "ñandú or Ñandú; An item without ID.",
        generate_text(2, 50_000) + " " + LONG_ITEM,
    ]
    benchmark_df = table(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, automaton_text_bytes=automaton_text_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "items", "contaminated"),
        expected,
    )


@pytest.mark.parametrize("window_words", [1, 2, 3, 7, 10])
def test_anchor_scan_has_no_false_negatives_or_false_positives(window_words):
    rng = random.Random(window_words)
    for _ in range(500):
        # With a two-word vocabulary, anchors match often, usually without the full n-gram matching.
        text, *items = (
            " ".join(rng.choices(["a", "ab"], k=rng.randrange(30))) for _ in range(4)
        )
        benchmark = list(enumerate(items))
        n_words, matched_ids, spans, _ = scan_text(
            *build_automaton(benchmark, window_words), window_words, text.encode()
        )
        n_hit = sum(end - start for start, end in spans)
        assert (n_words, n_hit, matched_ids, bool(spans)) == brute_force_contamination(
            text, benchmark, window_words
        )


def test_automaton_has_fewer_nodes_than_benchmark_bytes():
    item = generate_text(3, 5000)
    automaton, _ = build_automaton([(1, item)], 10)
    assert automaton.get_stats()["nodes_count"] < len(item.encode())


def test_question_and_answer_spans_index_original_text(spark):
    text = "😀 é: WHO  wrote it?! -- Nobody\tknows."
    benchmark_df = spark.sql(
        "SELECT 'q1' AS item_id, 'Who wrote it?' AS question, 'nobody knows' AS answer"
    )
    row = find_contamination(
        documents(spark, [text]), benchmark_df, item_texts=["question", "answer"]
    ).first()
    assert [text[start:end] for start, end in row.spans] == [
        "WHO  wrote it",
        "Nobody\tknows",
    ]
    assert row["items"] == ["q1"]


def test_empty_benchmark_drops_no_documents(spark):
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), table(spark, [], ITEM_SCHEMA)
    )
    assert collect_column_by_doc_id(clean_df, "text") == EDGE_CASE_TEXTS


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, BENCHMARK_CONTAMINATION_SQL)
    actual = queries.benchmark_contamination(spark, sample_dir).drop("spans").toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, to_comparable_rows(expected))
