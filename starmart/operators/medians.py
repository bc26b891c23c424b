"""Exact medians for groups of any size.

Spark's ``median`` buffers all values of a group in a single task's memory and returns a floating-point result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.operators.frames import join_null_safe, union_all
from starmart.operators.skew import join_lookup
from starmart.operators.tasks import small_tasks
from starmart.sources.scratch import IterationCheckpoint, stage

# Maximum distinct values per group to sort in one task, and the number of histogram bins for larger groups.
SORT_LIMIT = 100_000
N_BINS = 4_096


def median_and_deviation(
    df: DataFrame, keys: Sequence[str], value_col: str, sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Compute the row count ``n``, ``median`` and median absolute deviation ``mad`` of each group.

    ``value_col`` must be a non-null decimal column; the results are exact, with two extra decimal places. The input
    is scanned once to count values per group. Groups with up to ``sort_limit`` distinct values are then sorted.
    Larger groups use iterative histogram refinement, so they are never shuffled to a single task.
    """
    input_type = df.schema[value_col].dataType
    result_type = DecimalType(input_type.precision + 3, input_type.scale + 2)
    counts = df.groupBy(*keys, F.col(value_col).cast(result_type).alias("_value")).agg(
        F.count("*").alias("_weight")
    )
    with small_tasks(df):
        return stage(
            _median_mad_from_counts(stage(counts), keys, result_type, sort_limit)
        )


def _median_mad_from_counts(
    counts: DataFrame, keys: Sequence[str], result_type: DecimalType, sort_limit: int
) -> DataFrame:
    large_groups = stage(
        counts.groupBy(*keys).count().where(F.col("count") > sort_limit)
    )
    if large_groups.isEmpty():
        return _median_mad_by_sorting(counts, keys, result_type)
    return _median_mad_by_sorting(
        join_lookup(counts, large_groups, keys, "left_anti"), keys, result_type
    ).unionByName(
        _median_mad_by_histogram(
            join_lookup(counts, large_groups, keys, "left_semi"),
            keys,
            result_type,
            sort_limit,
        )
    )


def _median_mad_by_sorting(
    counts: DataFrame, keys: Sequence[str], result_type: DecimalType
) -> DataFrame:
    window = Window.partitionBy(*keys)
    n = F.col("n")
    middle = F.col("_middle")

    def mark_middle_values(df: DataFrame) -> DataFrame:
        """Copy each group's one or two middle values to ``_middle``, leaving it null on other rows."""
        cumulative_count = F.sum("_weight").over(
            window.orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
        )
        is_middle = (F.col("_through") * 2 >= n) & (
            (F.col("_through") - F.col("_weight")) * 2 <= n
        )
        return df.withColumn("_through", cumulative_count).withColumn(
            "_middle", F.when(is_middle, F.col("_value"))
        )

    with_median = mark_middle_values(
        counts.withColumn("n", F.sum("_weight").over(window))
    ).withColumn(
        "median",
        _midpoint(F.min(middle).over(window), F.max(middle).over(window), result_type),
    )
    deviations = mark_middle_values(
        with_median.withColumn("_value", F.abs(F.col("_value") - F.col("median")))
    )
    return deviations.groupBy(*keys, "n", "median").agg(
        _midpoint(F.min(middle), F.max(middle), result_type).alias("mad")
    )


def _median_mad_by_histogram(
    counts: DataFrame, keys: Sequence[str], result_type: DecimalType, sort_limit: int
) -> DataFrame:
    midpoint = _midpoint(F.col("lower"), F.col("upper"), result_type)
    medians = _find_middle_values(counts, keys, sort_limit).select(
        *keys, "n", midpoint.alias("median")
    )
    deviations = join_lookup(counts, medians, keys).select(
        *keys, F.abs(F.col("_value") - F.col("median")).alias("_value"), "_weight"
    )
    mads = _find_middle_values(deviations, keys, sort_limit).select(
        *keys, midpoint.alias("mad")
    )
    return join_null_safe(medians, mads, keys)


def _midpoint(lower: Column, upper: Column, result_type: DecimalType) -> Column:
    return ((lower + upper) / 2).cast(result_type)


def _find_middle_values(
    counts: DataFrame, keys: Sequence[str], sort_limit: int
) -> DataFrame:
    """Return each group's ``n`` and its middle values ``lower`` and ``upper``, which are equal if ``n`` is odd."""
    checkpoint = IterationCheckpoint()
    ranges = checkpoint.stage(
        counts.groupBy(*keys).agg(
            F.sum("_weight").alias("n"),
            F.lit(0).cast("long").alias("n_below"),
            F.count("*").alias("n_inside"),
            F.min("_value").alias("floor"),
            F.max("_value").alias("ceiling"),
            F.lit(False).alias("is_settled"),
        )
    )
    while not (pending_ranges := ranges.where(~F.col("is_settled"))).isEmpty():
        ranges = checkpoint.stage(
            union_all(
                [
                    ranges.where("is_settled"),
                    _narrow_median_ranges(counts, pending_ranges, keys, sort_limit),
                ]
            )
        )
    return ranges.select(*keys, "n", "lower", "upper")


def _narrow_median_ranges(
    counts: DataFrame, ranges: DataFrame, keys: Sequence[str], sort_limit: int
) -> DataFrame:
    """Split each group's search range into bins and keep the one or two bins containing its middle ranks."""
    value = F.col("_value")
    range_min = F.col("floor")
    range_max = F.col("ceiling")
    n = F.col("n")
    fraction = F.try_divide(
        (value - range_min).cast("double"), (range_max - range_min).cast("double")
    )
    bin_key = F.when(F.col("n_inside") <= sort_limit, value).otherwise(
        F.floor(fraction * N_BINS).cast("int")
    )
    histogram = (
        join_lookup(counts, ranges, keys, "inner")
        .where(value.between(range_min, range_max))
        .groupBy(*keys, "n", "n_below", bin_key.alias("slot"))
        .agg(
            F.sum("_weight").alias("n_slot"),
            F.count("*").alias("n_values"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
    )
    cumulative_count = F.col("n_below") + F.sum("n_slot").over(
        Window.partitionBy(*keys).orderBy("slot")
    )
    preceding_count = F.col("through") - F.col("n_slot")
    return (
        histogram.withColumn("through", cumulative_count)
        .where((F.col("through") * 2 >= n) & (preceding_count * 2 <= n))
        .groupBy(*keys, "n")
        .agg(
            F.min(preceding_count).alias("n_below"),
            F.sum("n_values").alias("n_inside"),
            F.min("least").alias("floor"),
            F.max("greatest").alias("ceiling"),
            # With two bins, the middle values are the maximum of the first and the minimum of the second.
            F.min("greatest").alias("lower"),
            F.max("least").alias("upper"),
        )
        .withColumn("is_settled", F.col("lower") <= F.col("upper"))
    )
