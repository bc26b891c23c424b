"""Ranking and running totals."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import MAX_PREC, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starmart.operators.frames import unique_column_name
from starmart.sources.scratch import stage


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``n`` rows per task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``, with all its columns."""
    rank_col = unique_column_name(df, "position")
    return top_n_per_group(df, keys, order_by, 1, rank_col).drop(rank_col)


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add a global ``position`` and the ``running_total`` and ``grand_total`` of ``weight``, following ``order_by``.

    An unpartitioned window would sort all rows in a single task. Instead, rows are range-partitioned and summed
    in parallel, and only one subtotal per shuffle partition is collected to compute the partition offsets.
    """
    partitioned = stage(
        df.repartitionByRange(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight}
        )
    )
    subtotals = partitioned.groupBy("_range").agg(
        F.count("*").alias("n_rows"), F.sum("_weight").alias("weight")
    )
    by_partition = {row["_range"]: row for row in subtotals.collect()}
    partition_ids = range(max(by_partition, default=0) + 1)

    def compute_offsets(measure: str) -> Column:
        with localcontext(prec=MAX_PREC):
            offsets = list(
                accumulate(
                    (
                        by_partition[i][measure] if i in by_partition else 0
                        for i in partition_ids
                    ),
                    initial=0,
                )
            )
        return F.lit(offsets).cast(ArrayType(subtotals.schema[measure].dataType))

    row_offsets = compute_offsets("n_rows")
    weight_offsets = compute_offsets("weight")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns,
        (row_offsets[F.col("_range")] + F.row_number().over(window)).alias("position"),
        (weight_offsets[F.col("_range")] + F.sum("_weight").over(window)).alias(
            "running_total"
        ),
        weight_offsets[len(partition_ids)].alias("grand_total"),
    )


def add_global_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number as ``position``, without a single-partition sort."""
    return running_total(df, order_by, F.lit(1)).drop("running_total", "grand_total")
