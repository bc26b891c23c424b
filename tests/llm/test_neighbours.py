"""Test graph-based approximate nearest neighbour search against brute-force search."""

import math
from functools import partial

import numpy as np
import pytest

from starmart.llm import neighbours, queries
from starmart.llm.neighbours import build_index, search
from starmart.llm.recall import search_to_recall
from tests.compare import assert_same_rows, to_comparable_rows
from tests.llm.corpus import read_table, table

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(result_df, vectors, query_vectors):
    """Return recall@5 against brute-force search, asserting that scores and ordering are exact."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = sorted(to_comparable_rows(result_df))
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in sorted(query_vectors) for rank in range(1, 6)
    ]
    n_correct = 0
    for query_id, query in query_vectors.items():
        similarities = (unit_vectors * query / np.linalg.norm(query)).sum(axis=1)
        retrieved = [
            (-score, vec_id)
            for row_query_id, _, vec_id, score in rows
            if row_query_id == query_id
        ]
        assert retrieved == sorted(retrieved) and [
            -score for score, _ in retrieved
        ] == pytest.approx([similarities[i] for _, i in retrieved])
        true_neighbours = [
            i for i in np.argsort(-similarities, kind="stable")[:6] if i != query_id
        ][:5]
        n_correct += len({vec_id for _, vec_id in retrieved} & set(true_neighbours))
    return n_correct / (5 * len(query_vectors))


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = np.array(
        read_table(sample_dir, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    query_vectors = {i: vectors[i] for i in range(0, len(vectors), 50)}
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, sample_dir), vectors, query_vectors
        )
        >= 0.9
    )


def test_query_increases_beam_width_when_recall_is_low(spark, tmp_path, monkeypatch):
    # A sparse graph makes a small table as hard to search as a large one.
    monkeypatch.setattr(queries, "build_index", partial(build_index, degree=6))
    vectors = (
        np.random.default_rng(2)
        .normal(size=(5000, 64))
        .astype(np.float32)
        .astype(float)
    )
    table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    query_vectors = {i: vectors[i] for i in range(0, len(vectors), 50)}
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, str(tmp_path)), vectors, query_vectors
        )
        >= 0.95
    )


def test_every_query_block_searches_every_shard(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 4 * 16 * 250)
    vectors = (
        np.random.default_rng(4)
        .normal(size=(1000, 16))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(vectors_df)
    graph = dict(index.graph.collect())
    assert len(graph) == 1000
    assert all(
        (neighbour_id - node) % 4 == 0
        for node, neighbour_ids in graph.items()
        for neighbour_id in neighbour_ids
    )
    result_df = search(index, vectors_df.where("vec_id < 300"), 5, beam_width=32)
    assert compute_recall(result_df, vectors, dict(enumerate(vectors[:300]))) >= 0.99


def test_ranking_is_exact_for_vectors_too_close_for_half_precision(spark):
    vectors = (
        (1 + 3e-4 * np.random.default_rng(5).normal(size=(60, 8)))
        .astype(np.float32)
        .astype(float)
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    assert (
        compute_recall(
            search(build_index(vectors_df), vectors_df, 5),
            vectors,
            dict(enumerate(vectors)),
        )
        == 1
    )


def test_vectors_sharing_query_id_do_not_displace_neighbours(spark):
    vectors_df = table(
        spark,
        [*((1, [9.0, float(i)]) for i in range(4)), (2, [3.0, 4.0])],
        VECTOR_SCHEMA,
    )
    assert_same_rows(
        search(build_index(vectors_df), vectors_df.where("embedding[1] = 0"), 1),
        [(1, 1, 2, 0.6)],
    )


def test_beam_widening_reaches_exact_results_on_graph_without_edges(spark):
    vectors = (
        np.random.default_rng(3).normal(size=(40, 8)).astype(np.float32).astype(float)
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(vectors_df)
    disconnected_index = index._replace(
        graph=index.graph.selectExpr("id", "array(id) AS members")
    )
    result_df = search_to_recall(
        disconnected_index, vectors_df, 5, beam_width=40, min_recall=math.inf
    )
    assert compute_recall(result_df, vectors, dict(enumerate(vectors))) == 1


def test_recall_for_indexed_and_unseen_queries_with_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16))
    vectors[::3] = vectors[0]
    vectors[1::10] = vectors[1] + 0.05 * rng.normal(size=(300, 16))
    vectors, unseen_vectors = vectors.astype(np.float32).astype(float), rng.normal(
        size=(40, 16)
    ).astype(np.float32)
    query_vectors = {i: vectors[i] for i in range(40)} | dict(
        enumerate(unseen_vectors.astype(float), 5000)
    )
    index = build_index(
        table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA), degree=12
    )
    result_df = search(
        index,
        table(
            spark,
            [(query_id, query.tolist()) for query_id, query in query_vectors.items()],
            VECTOR_SCHEMA,
        ),
        5,
        beam_width=32,
    )
    assert compute_recall(result_df, vectors, query_vectors) >= 0.95


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (9, [1.0, 0.0]),
        (9, [1.0, 0.0]),
        (4, [3e38, 0.0]),
        (2, [-1e-40, 0.0]),
        (3, [3.0, 4.0]),
    ]
    vectors_df = table(
        spark,
        [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 20)],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr(
        "*", "'x' AS id", "'x' AS vector", "'x' AS score"
    )
    result_df = search(
        build_index(vectors_df), vectors_df.where("vec_id = 1 OR vec_id >= 20"), 5
    )
    assert_same_rows(
        result_df, [(1, 1, 4, 1.0), (1, 2, 9, 1.0), (1, 3, 3, 0.6), (1, 4, 2, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    result_df = search(build_index(vectors_df), vectors_df, 5)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.isEmpty()
