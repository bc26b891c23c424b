"""Sequence numbers for exact duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import repartition_for_fanout

COPIES_PER_SLICE = 10_000


def number_duplicates(df: DataFrame, slice_size: int = COPIES_PER_SLICE) -> DataFrame:
    """Add ``copy_no``, a 1-based sequence number within each group of identical rows, independent of row order.

    Duplicates are counted before the shuffle and exploded again after it, so no task receives a whole group.
    Groups of more than ``slice_size`` rows are exploded in slices across multiple tasks.
    """
    # Both branches below read the same shuffle, so Spark reuses the exchange.
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    n_copies = F.col("_copies")
    slice_start = F.col("_first")
    one = F.lit(1).cast("long")
    # The first branch of a union keeps aliases that are dropped from the second. Re-aliasing its columns keeps
    # the two plans identical up to the shuffle.
    small_groups = (
        counts.where(n_copies <= slice_size)
        .toDF(*counts.columns)
        .withColumn("_first", one)
    )
    starts = F.explode(F.sequence(one, n_copies, one * slice_size))
    slices = repartition_for_fanout(
        counts.where(n_copies > slice_size).withColumn("_first", starts),
        *df.columns,
        "_first",
    )
    copy_numbers = F.sequence(
        slice_start, F.least(n_copies, slice_start + (slice_size - 1))
    )
    return small_groups.unionByName(slices).select(
        *df.columns, F.explode(copy_numbers).alias("copy_no")
    )
