"""Exact co-occurrence counts for item pairs that share multiple baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import top_n_per_group
from starmart.operators.skew import TILE_ROWS, join_lookup, repartition_for_fanout
from starmart.sources.scratch import stage

LARGE_BASKET = 64

_PAIR_KEYS = ["item_a", "item_b"]


def find_frequent_pairs(
    df: DataFrame,
    basket_keys: Sequence[str],
    item_col: str,
    min_shared: int,
    large_basket: int = LARGE_BASKET,
) -> DataFrame:
    """Find the pairs ``item_a`` < ``item_b`` that co-occur in ``n_both`` >= ``min_shared`` baskets.

    ``df`` must be materialised, with one row per basket and item. Two lossless pruning rules limit the
    candidate pairs:

    * An item in fewer than ``min_shared`` baskets cannot be in a qualifying pair.
    * A qualifying pair still co-occurs at least once when each item is excluded from its ``min_shared - 1``
      largest baskets (prefix filtering). Those with more than ``large_basket`` items are therefore skipped during
      pair generation and only probed for pairs found elsewhere. A basket containing the whole catalogue thus
      generates no pairs but still contributes to the counts.
    """
    df = df.select(*basket_keys, F.col(item_col).alias("item"))
    frequent_items = stage(
        df.groupBy("item").count().where(F.col("count") >= min_shared)
    )
    filtered = join_lookup(df, frequent_items, ["item"], "left_semi", size="count")
    basket_sizes = stage(
        filtered.groupBy(*basket_keys)
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    entries = stage(
        join_lookup(filtered, basket_sizes, basket_keys, "inner", size="size")
    )

    large_basket_entries = entries.where(F.col("size") > large_basket)
    if large_basket_entries.isEmpty():
        pairs = _count_cooccurrences(entries, basket_keys)
    else:
        skipped = stage(
            top_n_per_group(
                large_basket_entries,
                ["item"],
                [F.desc("size"), *basket_keys],
                min_shared - 1,
            )
        )
        candidates = stage(
            _count_cooccurrences(
                entries.join(skipped, [*basket_keys, "item"], "left_anti"), basket_keys
            )
        )
        pairs = candidates.unionByName(
            _find_missed_cooccurrences(
                candidates, skipped, large_basket_entries, basket_keys
            )
        )
        pairs = pairs.groupBy(*_PAIR_KEYS).agg(F.sum("n_both").alias("n_both"))
    return pairs.where(F.col("n_both") >= min_shared)


def _count_cooccurrences(entries: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    """Count the baskets shared by each item pair. Each co-occurrence is generated once and aggregated map-side."""
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    same_tile_pairs = (
        _split_into_tiles(entries, basket_keys)
        .select("items", F.posexplode("items").alias("place", "item_a"))
        .select("item_a", F.explode(later_items).alias("item_b"))
    )
    cross_tile_pairs = _generate_cross_tile_pairs(
        _split_into_tiles(entries.where(F.col("size") > TILE_ROWS), basket_keys),
        basket_keys,
    )
    return (
        same_tile_pairs.union(cross_tile_pairs)
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("n_both"))
    )


def _split_into_tiles(entries: DataFrame, basket_keys: Sequence[str]) -> DataFrame:
    """Hash each basket into tiles of about ``TILE_ROWS`` sorted ``items``, so no task holds a whole large basket."""
    tile = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / TILE_ROWS))
    partitioned = repartition_for_fanout(
        entries.dropna(subset=list(basket_keys)).select(
            *basket_keys, tile.alias("tile"), "item"
        ),
        *basket_keys,
        "tile",
    )
    return partitioned.groupBy(*basket_keys, "tile").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _generate_cross_tile_pairs(
    tiles: DataFrame, basket_keys: Sequence[str]
) -> DataFrame:
    """Generate the item pairs that span two tiles of a basket. Each tile is joined only to lower-numbered tiles."""
    earlier_tile = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tile") - 1))
    probes = tiles.where(F.col("tile") > 0).select(
        *basket_keys, earlier_tile.alias("tile"), F.col("items").alias("visitors")
    )
    return (
        repartition_for_fanout(probes, *basket_keys, "tile")
        .join(tiles.hint("merge"), [*basket_keys, "tile"])
        .select("items", F.explode("visitors").alias("visitor"))
        .select("visitor", F.explode("items").alias("host"))
        .select(F.least("visitor", "host"), F.greatest("visitor", "host"))
    )


def _find_missed_cooccurrences(
    candidates: DataFrame,
    skipped: DataFrame,
    large_basket_entries: DataFrame,
    basket_keys: Sequence[str],
) -> DataFrame:
    """Return one row per candidate pair and shared basket in which prefix filtering skipped either item."""
    other_item = F.when(F.col("item") == F.col("item_a"), F.col("item_b")).otherwise(
        F.col("item_a")
    )
    probes = (
        candidates.select(*_PAIR_KEYS, F.explode(F.array(*_PAIR_KEYS)).alias("item"))
        .join(skipped, "item")
        .select(*_PAIR_KEYS, *basket_keys, other_item.alias("item"))
    )
    matched = join_lookup(
        probes, large_basket_entries.drop("size"), [*basket_keys, "item"], "left_semi"
    )
    return (
        matched.select(*_PAIR_KEYS, *basket_keys)
        .distinct()
        .select(*_PAIR_KEYS, F.lit(1).alias("n_both"))
    )
