"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import join_lookup
from starmart.sources.scratch import IterationCheckpoint, stage


def components_by_shared_key(df: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Find the components of nodes that are transitively connected through shared keys.

    Returns ``node_col`` and ``component``, the minimum node in its component. The minimum node itself is
    omitted, as are nodes that share no key. Nodes are linked to the minimum node of each key rather than
    pairwise, so there are never more edges than input rows.
    """
    node_keys = stage(df.select(node_col, key_col).distinct())
    min_nodes = (
        node_keys.groupBy(key_col)
        .agg(F.min(node_col).alias("low"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )
    edges = node_keys.join(min_nodes, key_col).select(
        F.col(node_col).alias("high"), "low"
    )
    return connected_components(edges).withColumnRenamed("node", node_col)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as a two-column edge list.

    Returns ``node`` and ``component``, the minimum node in its component. The minimum node itself is omitted.
    """
    checkpoint = IterationCheckpoint()
    endpoints = [edges[name] for name in edges.columns]
    edges = checkpoint.stage(
        _deduplicate_edges(
            edges.select(
                F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
            )
        )
    )
    # An iteration never increases the edge count, and the iteration count is logarithmic in the component size.
    while not _is_star_forest(edges):
        edges = checkpoint.stage(_small_star(checkpoint.stage(_large_star(edges))))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(
        F.min("low").alias("lowest"), F.count("*").alias("n_links")
    )
    new_edges = join_lookup(
        edges, min_neighbours, ["high"], "inner", size="n_links"
    ).select(
        F.when(F.col("low") == F.col("lowest"), F.col("high"))
        .otherwise(F.col("low"))
        .alias("high"),
        F.col("lowest").alias("low"),
    )
    return _deduplicate_edges(new_edges)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("high") != F.col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_inner = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )
