"""Measuring a neighbour search against brute force, to choose its beam width for the data at hand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.neighbours import (
    BEAM_WIDTH,
    NeighbourIndex,
    valid_vectors,
    widening_searches,
)
from starmart.operators.ranking import top_n_per_group
from starmart.sources.scratch import stage

MAX_QUERIES = 1000
# Over ``MAX_QUERIES`` queries this has a standard error of at most 0.007, so the recall of all is safely above 0.9.
MIN_RECALL = 0.95

_BATCH_ROWS = 2048
_ROUNDING_TOLERANCE = 1e-12


def search_to_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    query_id: str = "vec_id",
    embedding: str = "embedding",
    beam_width: int = BEAM_WIDTH,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """The result of ``search``, with the beam doubled until ``measure_recall`` gives at least ``min_recall``.

    ``beam_width`` is only the first width, and there is no greatest: at worst the search ends up exhaustive.
    """
    for found in map(
        stage, widening_searches(index, queries, k, query_id, embedding, beam_width)
    ):
        if measure_recall(index, queries, found, k, query_id, embedding) >= min_recall:
            break
    return found


def measure_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    found: DataFrame,
    k: int,
    query_id: str = "vec_id",
    embedding: str = "embedding",
    max_queries: int = MAX_QUERIES,
) -> float:
    """The share of the true ``k`` nearest that ``found``, the result of ``search`` for ``queries``, holds.

    The ``max_queries`` queries whose ids have the smallest hashes are compared with every indexed row, in one
    pass. A row that ties with a true neighbour counts as one. An id that stands for several different query
    vectors is left out, since its results cannot be told apart. If there is nothing to find, the recall is 1.
    """
    usable = valid_vectors(queries, query_id, embedding).where(
        F.size("vector") == index.dimension
    )
    asked = usable.groupBy("vec_id").agg(
        F.first("vector").alias("vector"), (F.min("id") == F.max("id")).alias("sole")
    )
    sample = (
        asked.where("sole")
        .orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(max_queries)
        .collect()
    )
    if not sample:
        return 1.0
    ids = [query.vec_id for query in sample]
    contenders = _top_k_per_partition(
        index.rows.distinct(), ids, np.array([query.vector for query in sample]), k
    )
    nearest = top_n_per_group(contenders, ["query"], [F.desc("score")], k)
    truths = (
        nearest.groupBy("query")
        .agg(F.min("score").alias("floor"), F.count("*").alias("n_rows"))
        .collect()
    )
    if not truths:
        return 1.0
    floors = {ids[truth.query]: truth.floor - _ROUNDING_TOLERANCE for truth in truths}
    answers = found.where(
        F.col("query_id").isin(list(floors)) & (F.col("rank") <= k)
    ).collect()
    return sum(answer.score >= floors[answer.query_id] for answer in answers) / sum(
        truth.n_rows for truth in truths
    )


def _top_k_per_partition(
    rows: DataFrame, ids: list, vectors: np.ndarray, k: int
) -> DataFrame:
    """The number of each ``query``, with the ``score`` of its ``k`` nearest other rows in each partition."""
    own_ids = np.array(ids)[:, None]
    targets = _normalize_vectors(vectors)

    def keep_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(targets), k), -np.inf)
        for batch in batches:
            for block in pa.Table.from_batches([batch]).to_batches(_BATCH_ROWS):
                cosines = (
                    targets
                    @ _normalize_vectors(
                        block["vector"]
                        .flatten()
                        .to_numpy()
                        .reshape(-1, targets.shape[1])
                    ).T
                )
                cosines[own_ids == block["vec_id"].to_numpy(zero_copy_only=False)] = (
                    -np.inf
                )
                best = np.partition(np.hstack([best, cosines]), -k)[:, -k:]
        yield pa.record_batch(
            {
                "query": np.nonzero(np.isfinite(best))[0],
                "score": best[np.isfinite(best)],
            }
        )

    return rows.mapInArrow(keep_best, "query bigint, score double")


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
