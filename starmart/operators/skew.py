"""Join and repartitioning helpers that mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import join_null_safe, unique_column_name

# Compressed size on disk. A lookup table can be up to ten times larger in memory.
BROADCAST_BYTES = 10 * 2**20
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 100_000
KEY_SAMPLE = 0.001
TILE_ROWS = 256


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a high-fanout step.

    The partition count is explicit because adaptive query execution would otherwise coalesce them by byte size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a stored table, this is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_largest_scan_bytes(df: DataFrame) -> int:
    """Return the size of the largest stored table that ``df`` scans, or 0 if it reads no files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    return max((scan.relation().sizeInBytes() for scan in scans), default=0)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    size: str | None = None,
) -> DataFrame:
    """Join a large batch or streaming DataFrame to a lookup table with one row per key, using null-safe equality.

    The lookup is broadcast to avoid shuffling ``df`` if ``estimate_plan_bytes`` is at most ``BROADCAST_BYTES``.
    The estimate ignores row fanout, so stage any lookup built with ``explode`` first. Larger lookups fall back
    to ``join_salted``. ``how`` must be ``inner`` or one of the left join types.
    """
    if estimate_plan_bytes(lookup) <= BROADCAST_BYTES:
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    return join_salted(df, lookup, keys, how, size)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Perform a null-safe join, salting each hot key of ``df`` in proportion to its row count.

    Only the lookup rows of hot keys are replicated. ``size`` names the lookup column holding each key's row count;
    if omitted, the counts are estimated from a sample.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    # A stream cannot be sampled. Its micro-batch size limits how many rows a hot key can send to one task.
    hot_key_salts = (
        {}
        if df.isStreaming and not size
        else _compute_hot_key_salts(df, lookup, key_hash, size)
    )
    if not hot_key_salts:
        return join_null_safe(df, lookup, keys, how)
    salt_counts = F.map_from_arrays(
        F.lit(list(hot_key_salts)).cast("array<bigint>"),
        F.lit(list(hot_key_salts.values())),
    )
    n_salts = F.when(key_hash.isin(*hot_key_salts), salt_counts[key_hash]).otherwise(1)
    salt_col = unique_column_name(df, "_salt")
    # Salting by input partition ID also spreads duplicate rows, and is stable across task retries.
    salted = df.withColumn(salt_col, F.spark_partition_id() % n_salts)
    replicated_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_null_safe(salted, replicated_lookup, [*keys, salt_col], how).drop(
        salt_col
    )


def _compute_hot_key_salts(
    df: DataFrame, lookup: DataFrame, key_hash: Column, size: str | None
) -> dict[int, int]:
    """Map up to ``MAX_HOT_KEYS`` hot key hashes to salt counts. Keys past the cap have under 1/cap of the rows each."""
    if size:
        key_counts = lookup.select(key_hash.alias("key"), F.col(size).alias("n_rows"))
    else:
        sample = df.select(key_hash.alias("key")).sample(KEY_SAMPLE, seed=0)
        key_counts = sample.groupBy("key").agg(
            (F.count("*") / KEY_SAMPLE).alias("n_rows")
        )
    hot_keys = (
        key_counts.where(F.col("n_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"))
        .limit(MAX_HOT_KEYS)
    )
    return {
        key: math.ceil(n_rows / ROWS_PER_SALT) for key, n_rows in hot_keys.collect()
    }


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size: str,
    salt: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform a many-to-many inner join on ``keys``, salting each key in proportion to its row count.

    ``size`` names a column on both sides holding the key's row count. Right rows are hashed by the ``salt``
    column into tiles of about ``tile_rows`` rows, and each left row is replicated to every tile of its key.
    Small keys have a single tile and are not replicated.
    """
    n_tiles = F.ceil(F.col(size) / tile_rows)
    replicated_left = left.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0).cast("long"), n_tiles - 1))
    )
    salted_right = right.withColumn("_tile", F.pmod(F.xxhash64(salt), n_tiles)).drop(
        size
    )
    join_keys = [*keys, "_tile"]
    # Force a sort-merge join: the optimizer underestimates the replicated side and must not broadcast it.
    return (
        repartition_for_fanout(replicated_left, *join_keys)
        .join(repartition_for_fanout(salted_right, *join_keys).hint("merge"), join_keys)
        .drop("_tile")
    )
