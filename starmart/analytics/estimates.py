"""Single-pass sales aggregates that shuffle only sketches or counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import AMOUNT, CODE, N_SALES
from starmart.functions.dates import month_label
from starmart.plans.mart import SalesMart
from starmart.sources.scratch import stage

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PERCENTILES = (50, 90, 99)

# A product is frequent if it appears on at least 1 in this many sales lines (0.5%).
FREQUENCY_THRESHOLD_DENOMINATOR = 200


def listing_counts(mart: SalesMart) -> DataFrame:
    """Estimate the number of distinct (distributor, product) pairs per month, per year and overall (``ALL``).

    HyperLogLog sketches are built per month in one pass, then merged for the longer periods.
    """
    monthly_sketches = mart.sales.groupBy("year", "month").agg(
        F.count("*").alias(N_SALES),
        F.hll_sketch_agg(F.xxhash64("distributor", CODE), HLL_PRECISION).alias(
            "listings"
        ),
    )
    period_counts = monthly_sketches.rollup("year", "month").agg(
        F.sum(N_SALES).alias(N_SALES),
        F.hll_sketch_estimate(F.hll_union_agg("listings")).alias("approx_listings"),
    )
    year, month = F.col("year"), F.col("month")
    period = F.when(year.isNull(), "ALL").when(month.isNull(), year.cast("string"))
    return period_counts.select(
        period.otherwise(month_label(year, month)).alias("period"),
        N_SALES,
        "approx_listings",
    )


def amount_quantiles(mart: SalesMart) -> DataFrame:
    """Estimate each distributor's median and upper percentile amounts. Values are observed, not interpolated."""
    fractions = [percent / 100 for percent in PERCENTILES]
    distributor_stats = mart.sales.groupBy("distributor").agg(
        F.count("*").alias(N_SALES),
        F.percentile_approx(
            F.col(AMOUNT).cast("double"), fractions, QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = (
        F.col("quantiles")[i].alias(f"p{percent}_usd")
        for i, percent in enumerate(PERCENTILES)
    )
    return distributor_stats.select("distributor", N_SALES, *quantiles)


def frequent_products(mart: SalesMart) -> DataFrame:
    """Return the products that appear on at least 0.5% of all sales lines.

    The counts are exact in this implementation. Map-side aggregation by product code is as cheap as a
    sketch and avoids merging all partial results in a single task.
    """
    product_counts = stage(
        mart.totals(CODE).select(CODE, F.col(N_SALES).alias("approx_sales"))
    )
    with_total = product_counts.withColumn(
        "n_all_sales", product_counts.select(F.sum("approx_sales")).scalar()
    )
    return with_total.where(
        F.col("approx_sales") * FREQUENCY_THRESHOLD_DENOMINATOR >= F.col("n_all_sales")
    )
