"""Outlier detection for sale amounts, to catch errors such as misplaced decimal points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import AMOUNT, CODE, DATE, DISTRIBUTOR, PACKAGE
from starmart.operators.frames import filter_without_pushdown
from starmart.operators.medians import median_and_deviation
from starmart.operators.skew import join_lookup
from starmart.sources.scratch import stage

MIN_GROUP_SALES = 10
MAX_DEVIATIONS = 10

_GROUP_KEYS = [CODE, PACKAGE]


def amount_outliers(sales: DataFrame) -> DataFrame:
    """Find positive amounts more than ten median absolute deviations (MAD) from their product and package median.

    Unlike the mean and standard deviation, the median and MAD are robust to outliers. Groups are skipped
    if they are too small to give a baseline or have a MAD of 0, as with flat-rate pricing.
    """
    positive_sales = filter_without_pushdown(sales, F.col(AMOUNT) > 0)
    group_stats = median_and_deviation(positive_sales, _GROUP_KEYS, AMOUNT)
    baselines = stage(
        filter_without_pushdown(
            group_stats, (F.col("n") >= MIN_GROUP_SALES) & (F.col("mad") > 0)
        )
    )
    is_outlier = F.abs(F.col(AMOUNT) - F.col("median")) > F.col("mad") * MAX_DEVIATIONS
    return (
        join_lookup(positive_sales, baselines, _GROUP_KEYS, "inner")
        .where(is_outlier)
        .select(
            DATE,
            F.col(DISTRIBUTOR).alias("distributor"),
            *_GROUP_KEYS,
            AMOUNT,
            F.col("median").alias("median_usd"),
            F.col("mad").alias("mad_usd"),
        )
    )
