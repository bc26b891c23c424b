"""Sales count vectors by trade group. The number of groups is bounded by the size of the channel lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.columns import N_SALES


def count_sales_by_group(counts: DataFrame) -> dict[str, int]:
    """Return the number of sales in each trade group, sorted by group name."""
    return dict(sorted(counts.groupBy("trade_group").agg(F.sum(N_SALES)).collect()))


def build_sales_vectors(
    counts: DataFrame, keys: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Pivot one row per key and trade group into one row per key, with a ``counts`` array ordered like ``groups``."""
    entries = F.collect_list(F.struct("trade_group", N_SALES))
    by_key = counts.groupBy(*keys).agg(
        F.map_from_entries(entries).alias("by_group"), F.sum(N_SALES).alias(N_SALES)
    )
    vector = F.transform(
        group_names(groups),
        lambda name: F.zeroifnull(F.try_element_at("by_group", name)),
    )
    return by_key.select(*keys, N_SALES, vector.alias("counts"))


def group_names(groups: Sequence[str]) -> Column:
    """Return the group names as an array literal."""
    return F.lit(list(groups)).cast("array<string>")
