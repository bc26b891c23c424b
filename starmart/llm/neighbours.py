"""Approximate cosine nearest neighbours using NN-descent graphs (Dong et al., WWW 2011) and greedy beam search.

Spark hash-partitions the vectors into shards of bounded size, each with its own graph. Every query searches every
shard, and Spark merges and ranks the results. Edges never cross shards, so a vector is shuffled once for graph
construction and once per block of queries, regardless of the number of iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starmart.llm.batches import map_batches, sizes_to_offsets, positions_in_runs
from starmart.operators.ranking import top_n_per_group
from starmart.operators.skew import join_salted
from starmart.sources.scratch import IterationCheckpoint, stage

DEGREE = 32
BEAM_WIDTH = 192
MAX_ROUNDS = 12
# NN-descent stops once a round reduces the mean neighbour distance by less than this fraction.
MIN_GAIN = 0.01
# Approximate row and byte limits for a shard or a block of queries.
BLOCK_ROWS = 32_768
BLOCK_BYTES = 64 * 2**20

# Minimum shard count for small tables, provided each shard has enough nodes to justify a graph.
_MIN_SHARDS = 6
_MIN_SHARD_NODES = 4_096
_CANDIDATES_PER_MEMBER = 4
_NEIGHBOURHOOD_BATCH_SIZE = 128
_LINK_BATCH_SIZE = 500_000
# Half-precision rounding changes the distance between unit vectors by less than half of this.
_DISTANCE_TOLERANCE = 0.0025


class NeighbourIndex(NamedTuple):
    """Nearest-neighbour graphs over a table's distinct vectors, sharded by node ``id`` modulo ``n_shards``.

    ``rows`` has each indexed row's ``vec_id``, original ``vector`` and node ``id``, ``points`` each node's
    ``unit`` vector in half precision, and ``graph`` the ``members`` of its neighbourhood. All can be stored as tables.
    """

    rows: DataFrame
    points: DataFrame
    graph: DataFrame
    dimension: int
    degree: int
    n_shards: int = 1


class _Links(NamedTuple):
    """Directed edges between the nodes of one shard, which are numbered from 0."""

    nodes: np.ndarray
    partners: np.ndarray
    cosines: np.ndarray

    def take(self, indexer: np.ndarray) -> _Links:
        return _Links(*(values[indexer] for values in self))


def build_index(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    degree: int = DEGREE,
) -> NeighbourIndex:
    """Use NN-descent to link each vector to approximately its ``degree`` nearest neighbours within its shard.

    Rows are skipped if their id is null, or their vector is null, zero, has a null or non-finite component, or does
    not have the most common dimension. Identical vectors share a node, so duplicates cannot fill a neighbourhood.
    Other columns are ignored, and an empty table produces an empty index.
    """

    def build_graph(shard: pa.Table) -> pa.Table:
        return _run_nn_descent(shard.sort_by("id"), degree)

    valid_df = valid_vectors(vectors, vec_id, embedding)
    dimension = valid_df.select(F.mode(F.size("vector"), True)).first()[0] or 1
    rows = stage(valid_df.where(F.size("vector") == dimension))
    points = stage(_pack_distinct_vectors(rows))
    n_points = points.count()
    n_shards = max(
        _n_blocks(n_points, dimension), min(_MIN_SHARDS, n_points // _MIN_SHARD_NODES)
    )
    graph = _group_by_task(points, F.pmod("id", n_shards), n_shards).applyInArrow(
        build_graph, "id bigint, members array<bigint>"
    )
    return NeighbourIndex(rows, points, stage(graph), dimension, degree, n_shards)


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    query_id: str = "vec_id",
    embedding: str = "embedding",
    beam_width: int = BEAM_WIDTH,
) -> DataFrame:
    """Return the ``k`` nearest rows found per query, as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    In each shard, a query starts from fixed entry points and from its own node if present. It keeps the ``beam_width``
    nearest nodes seen and expands their neighbours until no closer node is found. Candidates are then reranked by the
    exact cosine similarity of the original vectors in double precision, with ties broken by the smaller id. The row
    with the query's own id is excluded, and duplicate rows count once. Queries that could not be indexed get no rows.

    Recall at a given beam width depends on the data. Use ``recall.search_to_recall`` to tune the width for a table.
    """
    return next(widening_searches(index, queries, k, query_id, embedding, beam_width))


def widening_searches(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    query_id: str,
    embedding: str,
    beam_width: int,
) -> Iterator[DataFrame]:
    """Yield ``search`` results, doubling the beam width and the number of entry points on each iteration.

    The last search starts from every node, so it is exact even if a graph is disconnected. Each result is valid only
    until the next one is requested.
    """
    query_df = stage(
        valid_vectors(queries, query_id, embedding)
        .where(F.size("vector") == index.dimension)
        .distinct()
    )
    query_points = stage(_pack_distinct_vectors(query_df))
    checkpoint = IterationCheckpoint()
    # Nodes with the query's own id may contain no other row, so over-fetch by the maximum node count per id.
    node_counts = index.rows.groupBy("vec_id").agg(
        F.count_distinct("id").alias("n_nodes")
    )
    fetch_k = k + (node_counts.agg(F.max("n_nodes")).first()[0] or 1)
    width = max(beam_width, 2 * k + 2)
    n_points = index.points.count()
    while True:
        beams = checkpoint.stage(
            _merge_shard_results(
                _search_shards(index, query_points, width, fetch_k), fetch_k
            )
        )
        yield _rerank_exact(index, query_df, beams, k)
        if width // 2 >= n_points:
            return
        width *= 2


def _search_shards(
    index: NeighbourIndex, query_points: DataFrame, beam_width: int, fetch_k: int
) -> DataFrame:
    """Return each shard's nearest nodes per query ``id``, as ``node`` and ``distance``.

    Each task searches one shard for one block of queries.
    """

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("id"), beam_width, fetch_k)

    n_shards = index.n_shards
    n_blocks = _n_blocks(query_points.count(), index.dimension)
    n_tasks = n_shards * n_blocks
    task_offset = F.pmod("id", n_blocks) * n_shards
    query_tasks = F.sequence(task_offset, task_offset + (n_shards - 1))
    node_tasks = F.sequence(F.pmod("id", n_shards), F.lit(n_tasks - 1), F.lit(n_shards))
    blocks = _group_by_task(query_points, F.explode(query_tasks), n_tasks)
    shards = _group_by_task(
        index.points.join(index.graph.hint("merge"), "id"),
        F.explode(node_tasks),
        n_tasks,
    )
    return blocks.cogroup(shards).applyInArrow(
        search_block, "id bigint, node bigint, distance float"
    )


def _merge_shard_results(results: DataFrame, fetch_k: int) -> DataFrame:
    """Collect each query's ``beam``: the nodes that may be among its ``fetch_k`` nearest, allowing for rounding."""
    window = Window.partitionBy("id").orderBy("distance")
    with_limit = results.withColumn(
        "limit", F.nth_value("distance", fetch_k).over(window) + _DISTANCE_TOLERANCE
    )
    candidates = with_limit.where(
        F.isnull("limit") | (F.col("distance") <= F.col("limit"))
    )
    return candidates.groupBy("id").agg(F.collect_list("node").alias("beam"))


def _rerank_exact(
    index: NeighbourIndex, query_df: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each query's beam by exact cosine similarity."""
    # Identical vectors tie, so only a node's smallest ids can be in the top k.
    candidates = top_n_per_group(
        index.rows.distinct(), ["id"], ["vec_id"], k + 1
    ).select("id", "vec_id", "vector")
    query_rows = query_df.select(
        "id", F.col("vec_id").alias("query_id"), F.col("vector").alias("query")
    )
    beam_nodes = join_salted(query_rows, beams, ["id"]).select(
        "query_id", "query", F.explode("beam").alias("id")
    )
    pairs = join_salted(beam_nodes, candidates, ["id"]).where(
        F.col("vec_id") != F.col("query_id")
    )
    cosine = _dot("query", "vector") / (
        F.sqrt(_dot("query", "query")) * F.sqrt(_dot("vector", "vector"))
    )
    scored = pairs.select("query_id", "vec_id", cosine.alias("score"))
    ranked = top_n_per_group(scored, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def valid_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Return ``vec_id``, double-precision ``vector`` and node ``id`` for rows with an id and a finite, nonzero norm."""
    df = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.col(embedding).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the sum null.
    has_valid_norm = _dot("vector", "vector").between(
        math.ulp(0), np.finfo(float).max.item()
    )
    return df.where(F.isnotnull("vec_id") & has_valid_norm).withColumn(
        "id", F.xxhash64("vector")
    )


def _pack_distinct_vectors(df: DataFrame) -> DataFrame:
    def pack(vectors: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        unit_vectors = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(
            np.float16
        )
        return pa.array([vector.tobytes() for vector in unit_vectors], pa.binary())

    return df.dropDuplicates(["id"]).select(
        "id", map_batches(pack, "binary", F.col("vector")).alias("unit")
    )


def _as_matrix(packed: pa.ChunkedArray) -> np.ndarray:
    """Unpack vectors into matrix rows, renormalising so that rounding barely affects cosine similarities near 1."""
    matrix = (
        np.frombuffer(b"".join(packed.to_numpy()), np.float16)
        .reshape(len(packed), -1)
        .astype(np.float32)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _n_blocks(n_vectors: int, dimension: int) -> int:
    return max(
        1,
        math.ceil(n_vectors / BLOCK_ROWS),
        math.ceil(4 * n_vectors * dimension / BLOCK_BYTES),
    )


def _group_by_task(df: DataFrame, task_id: Column, n_tasks: int) -> GroupedData:
    """Group rows by ``task_id`` with one partition per task, avoiding the collisions of hash partitioning."""
    with_task = df.withColumn("task", task_id).withColumn(
        "task", F.col("task").cast("int")
    )
    return with_task.repartitionById(n_tasks, "task").groupBy("task")


def _run_nn_descent(shard: pa.Table, degree: int) -> pa.Table:
    """Run NN-descent on one shard until convergence or ``MAX_ROUNDS`` and return each node's neighbourhood."""
    ids = shard["id"].to_numpy()
    vectors = _as_matrix(shard["unit"])
    # Initialise the neighbourhoods as random groups, using two permutations so that they overlap.
    permutations = (
        np.random.default_rng(seed).permutation(len(ids)) for seed in (0, 1)
    )
    graph = pa.array(
        [
            group
            for perm in permutations
            for group in np.array_split(perm, len(ids) // degree + 1)
        ]
    )
    links = _Links(*(np.empty(0, dtype) for dtype in (np.int32, np.int32, np.float32)))
    distance = math.inf
    for _ in range(MAX_ROUNDS):
        links = _refine_links(links, graph, vectors, degree)
        graph = _neighbourhoods(links, len(ids), degree)
        # Missing links count as the maximum cosine distance of 2.
        prev_distance = distance
        distance = 2 * degree * len(ids) - np.sum(1 + links.cosines, dtype=float)
        if distance >= prev_distance * (1 - MIN_GAIN):
            break
    return pa.table(
        {
            "id": ids,
            "members": pa.ListArray.from_arrays(graph.offsets, ids[graph.values]),
        }
    )


def _refine_links(
    links: _Links, graph: pa.ListArray, vectors: np.ndarray, degree: int
) -> _Links:
    """Return the links after one NN-descent round. Candidates are pruned incrementally to bound memory use."""
    batch_starts, candidates = range(0, len(graph), _NEIGHBOURHOOD_BATCH_SIZE), []
    for start in batch_starts:
        if not candidates:
            farthest = links.take(
                positions_in_runs(np.bincount(links.nodes)) == degree - 1
            )
            thresholds = np.full(len(vectors), -2, np.float32)
            thresholds[farthest.nodes] = farthest.cosines
        candidates += _propose_links(
            graph.slice(start, _NEIGHBOURHOOD_BATCH_SIZE), vectors, thresholds
        )
        if (
            start == batch_starts[-1]
            or sum(len(batch.nodes) for batch in candidates) > _LINK_BATCH_SIZE
        ):
            links, candidates = _select_nearest_links([links, *candidates], degree), []
    return links


def _propose_links(
    neighbourhoods: pa.ListArray, vectors: np.ndarray, thresholds: np.ndarray
) -> Iterator[_Links]:
    """Yield links from each member to its nearest in the neighbourhood, if closer than its farthest current link."""
    sizes = neighbourhoods.value_lengths().to_numpy()
    is_member = np.arange(sizes.max()) < sizes[:, None]
    members = np.zeros(is_member.shape, np.int32)
    members[is_member] = neighbourhoods.flatten().to_numpy()
    member_vectors = vectors[members]
    min_cosines = np.where(is_member, thresholds[members], np.inf)
    cosines = member_vectors @ member_vectors.transpose(0, 2, 1)
    cosines[~is_member[:, None, :] | np.eye(sizes.max(), dtype=bool)] = -np.inf
    for _ in range(_CANDIDATES_PER_MEMBER):
        nearest = cosines.argmax(axis=2, keepdims=True)
        cosine = np.take_along_axis(cosines, nearest, 2)[..., 0]
        np.put_along_axis(cosines, nearest, -np.inf, 2)
        yield _Links(
            members, np.take_along_axis(members, nearest[..., 0], 1), cosine
        ).take(cosine > min_cosines)


def _select_nearest_links(batches: list[_Links], degree: int) -> _Links:
    """Return each node's ``degree`` nearest distinct links, sorted by node and then by descending similarity."""
    links = _Links(*map(np.concatenate, zip(*batches)))
    distinct = links.take(
        np.unique(
            links.nodes.astype(np.int64) << 32 | links.partners, return_index=True
        )[1]
    )
    # Cosines span less than 4, so a single sort key orders by node and then by cosine.
    ordered = distinct.take(
        np.argsort(4.0 * distinct.nodes - distinct.cosines, kind="stable")
    )
    return ordered.take(positions_in_runs(np.bincount(ordered.nodes)) < degree)


def _neighbourhoods(links: _Links, n_nodes: int, degree: int) -> pa.ListArray:
    """Return each node's neighbourhood: itself, its neighbours and its ``degree`` nearest reverse neighbours."""
    reverse = _select_nearest_links(
        [_Links(links.partners, links.nodes, links.cosines)], degree
    )
    ids = np.arange(n_nodes)
    nodes = np.hstack([ids, links.nodes, reverse.nodes])
    neighbours = np.hstack([ids, links.partners, reverse.partners])
    edge_keys = np.sort(nodes * n_nodes + neighbours)
    nodes, members = np.divmod(edge_keys[np.diff(edge_keys, prepend=-1) > 0], n_nodes)
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(np.bincount(nodes)), pa.int32()), members
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, beam_width: int, fetch_k: int
) -> pa.Table:
    """Search one shard for each query, keeping the beam nodes that may be among the ``fetch_k`` nearest."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
    if len(queries) and len(shard):
        ids = shard["id"].to_numpy()
        vectors = _as_matrix(shard["unit"])
        graph = _adjacency(shard)
        entry_points = np.arange(min(beam_width // 2, len(ids)))
        self_indices = pc.index_in(queries["id"], shard["id"])
        for query_id, self_index, query in zip(
            queries["id"].to_numpy(), self_indices, _as_matrix(queries["unit"])
        ):
            start_nodes = (
                np.union1d(entry_points, self_index.as_py())
                if self_index.is_valid
                else entry_points
            )
            beam, distances = _beam_search(
                graph, vectors, query, start_nodes, beam_width
            )
            is_candidate = (
                distances <= np.sort(distances)[:fetch_k][-1] + _DISTANCE_TOLERANCE
            )
            results.append(
                (
                    np.full(is_candidate.sum(), query_id),
                    ids[beam[is_candidate]],
                    distances[is_candidate],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["id", "node", "distance"]
    )


def _adjacency(shard: pa.Table) -> np.ndarray:
    """Return one row per node with the indices of its ``members``, padded with the node's own index."""
    sizes = pc.list_value_length(shard["members"]).to_numpy()
    graph = np.repeat(
        np.arange(len(shard), dtype=np.int32)[:, None], sizes.max(), axis=1
    )
    graph[np.arange(sizes.max()) < sizes[:, None]] = pc.index_in(
        pc.list_flatten(shard["members"]), shard["id"]
    )
    return graph


def _beam_search(
    graph: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    start_nodes: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search greedily from ``start_nodes`` and return the final beam and its distances. No node is scored twice."""
    unseen = np.ones(len(vectors), bool)
    frontier = start_nodes
    beam = start_nodes[:0]
    sq_dist = np.empty(0, np.float32)
    while len(frontier):
        unseen[frontier], n_expanded = False, len(beam)
        # Euclidean distance separates nearly identical vectors whose single-precision cosines would all be 1.
        diff = vectors.take(frontier, axis=0)
        diff -= query
        beam = np.concatenate([beam, frontier])
        sq_dist = np.concatenate([sq_dist, np.einsum("ij,ij->i", diff, diff)])
        top_indices = sq_dist.argpartition(min(beam_width, len(beam)) - 1)[:beam_width]
        beam = beam[top_indices]
        sq_dist = sq_dist[top_indices]
        neighbours = graph.take(beam[top_indices >= n_expanded], axis=0).ravel()
        neighbours = np.sort(neighbours.compress(unseen.take(neighbours)))
        frontier = np.concatenate(
            [neighbours[:1], neighbours[1:].compress(neighbours[1:] != neighbours[:-1])]
        )
    return beam, np.sqrt(sq_dist)
