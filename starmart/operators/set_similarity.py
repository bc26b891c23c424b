"""Exact top-k Jaccard set similarity join that avoids scoring every pair.

Cheap seed pairs give each set a lower bound on the similarity of its top matches. Prefix and positional
filtering against that threshold (Xiao et al., WWW 2008) then leaves few candidate pairs to score.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import top_n_per_group
from starmart.operators.skew import (
    TILE_ROWS,
    join_lookup,
    repartition_for_fanout,
    tiled_join,
)
from starmart.sources.scratch import stage

# Sets are intersected in chunks of about this many items, so that no row holds an unbounded array.
PART_ITEMS = 4_096

# Shared prefix items required before a pair is scored. Higher values mean a larger join but fewer pairs to score.
PREFIX_OVERLAP = 4

_SET_KEYS = ["scope", "owner"]
_ITEM_KEYS = ["scope", "item"]
_PAIR_KEYS = ["scope", "owner", "peer"]


def find_most_similar_sets(
    memberships: DataFrame, k: int, chunk_size: int = PART_ITEMS
) -> DataFrame:
    """Find each owner's ``k`` most similar peers among those in the same scope that share at least one item.

    ``memberships`` has the non-null columns ``scope``, ``owner`` and ``item``. The result has ``scope``, ``owner``,
    ``peer``, ``position``, ``n_shared`` and ``similarity``; ties are broken by ascending peer.
    """
    set_items = stage(memberships.select(*_SET_KEYS, "item").distinct())
    owners = stage(_with_representatives(set_items))
    item_counts = stage(
        set_items.groupBy(*_ITEM_KEYS)
        .agg(F.count("*").alias("n_owners"))
        .where(F.col("n_owners") > 1)
    )
    # Deduplicate identical sets: match one representative, then expand its matches to the others at the end.
    representatives = owners.where(F.col("owner") == F.col("representative")).drop(
        "representative"
    )
    representative_items = join_lookup(
        set_items, representatives, _SET_KEYS, "inner", size="size"
    )

    max_set_size = owners.agg(F.max("size")).first()[0] or 1
    chunk_id = F.pmod(F.xxhash64("item"), F.lit(ceil(max_set_size / chunk_size)))
    shared_items = stage(
        _rank_items_by_rarity(
            join_lookup(
                representative_items, item_counts, _ITEM_KEYS, "inner", size="n_owners"
            ).withColumn("part", chunk_id)
        )
    )
    chunks = stage(
        shared_items.groupBy(*_SET_KEYS, "size", "part").agg(
            F.collect_list("item").alias("items")
        )
    )

    seed_matches = _top_k_matches(
        _score_pairs(_find_seed_pairs(shared_items, k), chunks), k
    )
    thresholds = stage(
        seed_matches.where(F.col("position") == k).select(
            *_SET_KEYS, F.col("similarity").alias("bar")
        )
    )
    matches = _top_k_matches(
        _score_pairs(_generate_candidate_pairs(shared_items, thresholds), chunks), k
    )
    return _expand_matches_to_owners(matches, owners, k)


def with_size_neighbours(
    shared_items: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``neighbours``: the ``k`` preceding and ``k`` following owners of the item by set size, padded with nulls.

    Owners of a frequent item are hashed into tiles so that no single task sorts them all. This slightly lowers
    the quality of the seed pairs but never changes the final matches.
    """
    tile = F.pmod(F.xxhash64("owner"), F.ceil(F.col("n_owners") / tile_rows))
    window = Window.partitionBy(*_ITEM_KEYS, tile).orderBy("size", "owner")
    offsets = [offset for offset in range(-k, k + 1) if offset]
    return shared_items.withColumn(
        "neighbours",
        F.array(*(F.lead("owner", offset).over(window) for offset in offsets)),
    )


def _rank_items_by_rarity(shared_items: DataFrame) -> DataFrame:
    """Add ``n_left``, the number of items in the set from the current item onward, ordered rarest first.

    Items are numbered within buckets of the same chunk and frequency, so the per-set window only sums bucket sizes.
    """
    bucket_keys = [*_SET_KEYS, "n_owners", "part"]
    offset = F.sum("count").over(
        Window.partitionBy(*_SET_KEYS).orderBy(F.desc("n_owners"), "part")
    ) - F.col("count")
    bucket_offsets = (
        shared_items.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, offset.alias("n_commoner"))
    )
    n_remaining = F.col("n_commoner") + F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("item")
    )
    return (
        shared_items.join(bucket_offsets, bucket_keys)
        .withColumn("n_left", n_remaining)
        .drop("n_commoner")
    )


def _with_representatives(set_items: DataFrame) -> DataFrame:
    """Map each owner to the minimum owner with an identical set, compared by a 128-bit fingerprint."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"print_{seed}")
        for seed in (1, 2)
    ]
    fingerprints = set_items.groupBy(*_SET_KEYS).agg(
        F.count("*").alias("size"), *hashes
    )
    fingerprint_keys = ["scope", "size", "print_1", "print_2"]
    representatives = fingerprints.groupBy(*fingerprint_keys).agg(
        F.min("owner").alias("representative")
    )
    return fingerprints.join(representatives, fingerprint_keys).select(
        *_SET_KEYS, "size", "representative"
    )


def _find_seed_pairs(shared_items: DataFrame, k: int) -> DataFrame:
    """Select up to ``2 * k`` likely matches per set: its most frequent size neighbours across its items."""
    neighbour_counts = (
        with_size_neighbours(shared_items, k)
        .select(*_SET_KEYS, F.explode("neighbours").alias("peer"))
        .where(F.isnotnull("peer"))
        .groupBy(*_PAIR_KEYS)
        .count()
    )
    return top_n_per_group(
        neighbour_counts, _SET_KEYS, [F.desc("count"), "peer"], 2 * k
    ).select(*_PAIR_KEYS)


def _generate_candidate_pairs(
    shared_items: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return the pairs that could meet the owner's similarity threshold.

    If two sets overlap enough, their first ``PREFIX_OVERLAP`` shared items fall within a prefix of each set.
    Only prefix items are joined, and a pair must share that many unless fewer already meet the threshold.
    """
    threshold = F.coalesce("bar", F.lit(0.0))
    overlap_bounds = shared_items.withColumn(
        "at_most", F.least(F.col("n_left") + (PREFIX_OVERLAP - 1), "size")
    ).drop("n_left")
    probes = overlap_bounds.join(thresholds, _SET_KEYS, "left").where(
        F.col("at_most") / F.col("size") >= threshold
    )
    indexed = overlap_bounds.withColumnsRenamed(
        {"owner": "peer", "size": "peer_size", "at_most": "peer_at_most"}
    )
    return (
        tiled_join(probes, indexed, _ITEM_KEYS, size="n_owners", salt="peer")
        .where(
            (F.col("owner") != F.col("peer"))
            & (_jaccard(F.least("at_most", "peer_at_most")) >= threshold)
        )
        .groupBy(*_PAIR_KEYS, "size", "peer_size", "bar")
        .count()
        .where(
            (F.col("count") >= PREFIX_OVERLAP) | (_jaccard(F.col("count")) >= threshold)
        )
        .select(*_PAIR_KEYS)
    )


def _score_pairs(pairs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute the exact ``n_shared`` and ``similarity`` of each pair."""
    peer_chunks = chunks.withColumnsRenamed(
        {"owner": "peer", "size": "peer_size", "items": "peer_items"}
    )
    return (
        repartition_for_fanout(pairs, *_PAIR_KEYS)
        .join(chunks, _SET_KEYS)
        .join(peer_chunks, ["scope", "peer", "part"])
        .groupBy(*_PAIR_KEYS, "size", "peer_size")
        .agg(F.sum(F.size(F.array_intersect("items", "peer_items"))).alias("n_shared"))
        .select(
            *_PAIR_KEYS, "n_shared", _jaccard(F.col("n_shared")).alias("similarity")
        )
    )


def _expand_matches_to_owners(
    matches: DataFrame, owners: DataFrame, k: int
) -> DataFrame:
    """Expand matches between representatives into matches between owners. Identical sets have similarity 1."""
    self_matches = owners.where(F.col("owner") == F.col("representative")).select(
        *_SET_KEYS,
        F.col("owner").alias("peer"),
        F.col("size").alias("n_shared"),
        F.lit(1.0).alias("similarity"),
    )
    set_matches = matches.drop("position").unionByName(self_matches)
    # Ties are broken by name, so only a set's first k owners can qualify. Keep one extra as self-pairs are dropped.
    eligible_peers = top_n_per_group(
        owners, ["scope", "representative"], ["owner"], k + 1
    ).select(
        "scope", F.col("representative").alias("matched"), F.col("owner").alias("peer")
    )
    pairs = (
        set_matches.withColumnsRenamed({"owner": "representative", "peer": "matched"})
        .join(eligible_peers, ["scope", "matched"])
        .join(owners, ["scope", "representative"])
        .where(F.col("owner") != F.col("peer"))
    )
    return _top_k_matches(pairs, k).select(
        *_PAIR_KEYS, "position", "n_shared", "similarity"
    )


def _top_k_matches(scored_pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(scored_pairs, _SET_KEYS, [F.desc("similarity"), "peer"], k)


def _jaccard(n_shared: Column) -> Column:
    return n_shared / (F.col("size") + F.col("peer_size") - n_shared)
