"""Test recall measurement against hand-computed values."""

import pytest

from starmart.llm.neighbours import NeighbourIndex, valid_vectors
from starmart.llm.recall import measure_recall
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"
SEARCH_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def build_flat_index(vectors_df):
    """Build an index without a graph, since brute-force search does not need one."""
    return NeighbourIndex(
        valid_vectors(vectors_df, "vec_id", "embedding"),
        None,
        None,
        dimension=2,
        degree=0,
    )


def test_recall_counts_ties_as_hits_and_wrong_or_missing_rows_as_misses(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 3.0]),
        (2, [4.0, 3.0]),
        (3, [3.0, 4.0]),
        (4, [3.0, -4.0]),
        (5, [-1.0, 0.0]),
    ]
    vectors_df = table(
        spark, [*rows, (6, None), (7, [0.0, 0.0]), (None, [1.0, 0.0])], VECTOR_SCHEMA
    )
    queries_df = vectors_df.where("vec_id IN (1, 2, 6, 7)").union(
        table(spark, [(8, [1.0, 0.0]), (8, [0.0, 1.0])], VECTOR_SCHEMA)
    )
    # The nearest neighbours of query 1 are 2, then 3 or 4 (tied). For query 2 they are 3 and 1.
    result_df = table(
        spark,
        [(1, 1, 2, 0.8), (1, 2, 4, 0.6), (2, 1, 3, 0.96), (2, 2, 4, 0.0)],
        SEARCH_RESULT_SCHEMA,
    )
    assert (
        measure_recall(build_flat_index(vectors_df), queries_df, result_df, 2) == 3 / 4
    )
    assert (
        measure_recall(
            build_flat_index(vectors_df), queries_df, result_df, 9, max_queries=1
        )
        == 2 / 4
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 0.0])]])
def test_recall_is_one_when_no_neighbours_exist(spark, rows):
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    assert (
        measure_recall(
            build_flat_index(vectors_df),
            vectors_df,
            table(spark, [], SEARCH_RESULT_SCHEMA),
            5,
        )
        == 1
    )
