"""Test signatures against weighted Jaccard similarity, and near-duplicate groups against an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import near_dedup
from starmart.llm.batches import splitmix64
from starmart.llm.darts import dart_signature
from starmart.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from starmart.operators import skew
from tests.brute_force import find_connected_components
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    tokenize_words,
)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def brute_force_near_dedup(texts):
    doc_words = [tokenize_words((text or "").lower()) for text in texts]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words)
        for words in doc_words
    ]

    def are_near_duplicates(a, b):
        if not shingle_counts[a] or not shingle_counts[b]:
            return (texts[a] or "") == (texts[b] or "")
        intersection_size = sum(
            min(shingle_counts[a][shingle], shingle_counts[b][shingle])
            for shingle in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        return 9 * intersection_size >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total()
        )

    return [
        (doc_id, min(group), len(group))
        for doc_id, group in find_connected_components(
            range(len(texts)), are_near_duplicates
        ).items()
    ]


def generate_near_duplicate_texts():
    edit_chain = [generate_text(1, 100)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    variants_with_original = [
        apply_random_edits(generate_text(2, 150), seed % 5, seed) for seed in range(60)
    ]
    variants_without_original = [
        apply_random_edits(generate_text(3, 150), 1 + seed % 3, seed)
        for seed in range(40)
    ]
    boilerplate = [
        f"{generate_text(4, 80)} {generate_text(100 + n, n)}" for n in range(40)
    ]
    at_threshold = [" ".join(generate_text(5, 104).split()[:n]) for n in (104, 84, 67)]
    repetitive = [
        "ha " * 100,
        "HA\n" * 110,
        "ha " * 200,
        "one two",
        "One,  two!",
        "one two three",
    ]
    long_texts = [
        generate_text(6, 30_000),
        apply_random_edits(generate_text(6, 30_000), 50, 0),
        generate_text(6, 15_000) + " " + generate_text(7, 15_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *variants_with_original,
        *variants_without_original,
        *boilerplate,
        *at_threshold,
        *repetitive,
        *long_texts,
    ]
    return random.Random(1).sample(texts, len(texts))


@pytest.mark.parametrize("scale", [0.05, 1, 30])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(scale):
    elements = splitmix64(np.arange(40, dtype=np.uint64))
    left, right = np.random.default_rng(1).exponential(scale, (2, 40))
    match_rate = np.mean(
        dart_signature(elements, left, 8000)
        == dart_signature(elements[5:], right[5:], 8000)
    )
    right[:5] = 0
    assert match_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.02
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = generate_near_duplicate_texts()
    assert_same_rows(
        find_near_duplicates(documents(spark, texts)).drop("text"),
        brute_force_near_dedup(texts),
    )


def test_skewed_lsh_buckets_preserve_groups_without_all_pairs_expansion(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 30)
    candidate_dfs = []
    original_verify = near_dedup._verified
    monkeypatch.setattr(
        near_dedup,
        "_verified",
        lambda pairs, *args: candidate_dfs.append(pairs)
        or original_verify(pairs, *args),
    )
    texts = generate_near_duplicate_texts() + [
        f"{generate_text(8, 60)} {generate_text(1000 + i, 30)}" for i in range(300)
    ]
    # With one hash per band, nearly all texts that share a passage also share an LSH bucket.
    result_df = find_near_duplicates(
        documents(spark, texts), similarity=SimilarityConfig(n_bands=12, band_size=1)
    )
    assert_same_rows(result_df.drop("text"), brute_force_near_dedup(texts))
    assert sum(pairs.distinct().count() for pairs in candidate_dfs) < 6 * len(texts)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
def test_keeps_exactly_one_row_per_group(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 1)
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (5, first),
        (3, apply_random_edits(first, 1, 0)),
        (3, apply_random_edits(first, 1, 0)),
        (None, first),
        (None, second),
    ]
    rows += [(None, second), (5, third), (8, None), (9, "")]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id bigint, text string")
    )
    assert_same_rows(deduplicated_df, [rows[1], (None, second), (5, third), (8, None)])


def test_deduplication_plan_scans_documents_once_when_ids_are_unique(spark, capsys):
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [generate_text(1, 50), generate_text(2, 50), generate_text(1, 50)]
        )
    )
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1
    assert_same_rows(
        deduplicated_df, [(0, generate_text(1, 50)), (1, generate_text(2, 50))]
    )
