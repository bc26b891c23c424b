"""A three-month sales forecast for every brand, fitted in closed form with a single aggregation.

A brand's sales are modelled as its distinct line count times its median amount per line. Unlike totals, these are
robust to misplaced decimal points and duplicate lines, while still capturing real peaks. The line count is the
product of a recency-weighted level, market growth and per-brand seasonality. Seasonality is shrunk towards a smooth
annual harmonic for small brands, and follows each calendar month's history more closely as the line count grows.
"""

from __future__ import annotations

import math
import statistics
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.columns import AMOUNT, CHANNEL, DATE, DISTRIBUTOR, N_SALES, TOTAL
from starmart.functions.amounts import ratio
from starmart.functions.dates import month_index
from starmart.operators.tasks import stage_in_small_tasks
from starmart.plans.mart import SalesMart

HORIZON = 3

# Exponential decay for a brand's level: the weight of each month relative to the next.
LEVEL_DECAY = 0.6

# Pseudo-count of uniformly distributed lines that damps a brand's annual harmonic.
FLAT_PRIOR_WEIGHT = 20

# Approximate pseudo-count of lines per calendar month that shrinks seasonality towards the harmonic.
HARMONIC_PRIOR_WEIGHT = 100

_MONTH_ANGLE = math.tau / 12


def forecast_brand_months(
    mart: SalesMart, first_month: date, n_training_months: int
) -> DataFrame:
    """Forecast ``HORIZON`` months starting at ``first_month``, training only on the preceding ``n_training_months``.

    Returns ``forecast_usd`` and ``actual_usd`` (0 without sales) for each brand with a sale in the training window.
    """
    start = F.lit(first_month)
    offset = month_index(F.col("year"), F.col("month")) - month_index(
        F.year(start), F.month(start)
    )
    distinct_lines = F.count_distinct(F.xxhash64(DISTRIBUTOR, CHANNEL, DATE, AMOUNT))
    totals = mart.totals("brand_name", "year", "month", lines=distinct_lines)
    monthly_totals = stage_in_small_tasks(
        totals.withColumn("offset", offset).drop("year", "month")
    )
    training = monthly_totals.where(F.col("offset").between(-n_training_months, -1))
    growth = _estimate_monthly_growth(training)

    month = F.add_months(start, F.col("offset"))
    return (
        _fit_brands(training, n_training_months, growth)
        .withColumn("offset", F.explode(F.lit(list(range(HORIZON)))))
        .join(monthly_totals, ["brand_name", "offset"], "left")
        .select(
            "brand_name",
            F.year(month).alias("year"),
            F.month(month).alias("month"),
            (
                F.col("level")
                * _trend_seasonal_factor(F.col("offset"), growth)
                * F.col("line_usd")
            ).alias("forecast_usd"),
            F.zeroifnull(TOTAL).alias("actual_usd"),
        )
    )


def _estimate_monthly_growth(training: DataFrame) -> float:
    """Estimate the monthly growth factor of the total line count from the median year-over-year ratio."""
    line_counts = dict(training.groupBy("offset").sum("lines").collect())
    yoy_ratios = [
        line_counts[offset] / line_counts[offset - 12]
        for offset in line_counts
        if offset - 12 in line_counts
    ]
    return statistics.median(yoy_ratios or [1.0]) ** (1 / 12)


def _fit_brands(training: DataFrame, n_months: int, growth: float) -> DataFrame:
    """Fit each brand's ``level``, ``line_usd`` and seasonal parameters.

    ``_trend_seasonal_factor`` uses the harmonic coefficients ``cos`` and ``sin`` and the line counts ``by_month``.
    Months without sales contribute nothing to the sums, so they need no rows.
    """
    # Fit seasonality on whole years only, as a partial year would confound the harmonic with the mean.
    in_whole_years = F.col("offset") >= -(n_months // 12 * 12)
    detrended = F.when(
        in_whole_years, F.col("lines") / F.pow(growth, "offset")
    ).otherwise(0.0)
    brand_params = training.groupBy("brand_name").agg(
        (
            2
            * F.sum(detrended * F.cos(_seasonal_angle()))
            / (F.sum(detrended) + FLAT_PRIOR_WEIGHT)
        ).alias("cos"),
        (
            2
            * F.sum(detrended * F.sin(_seasonal_angle()))
            / (F.sum(detrended) + FLAT_PRIOR_WEIGHT)
        ).alias("sin"),
        F.array(
            *(
                F.sum(detrended * (F.pmod("offset", 12) == n).cast("int"))
                for n in range(12)
            )
        ).alias("by_month"),
        F.sum(F.col("lines") * F.pow(LEVEL_DECAY, -F.col("offset"))).alias(
            "recent_lines"
        ),
        F.median(ratio(F.col(TOTAL), F.col(N_SALES))).alias("line_usd"),
    )
    # The level is the recency-weighted line count divided by what trend and seasonality predict at a level of 1.
    offsets = F.sequence(F.lit(-n_months), F.lit(-1))
    expected = F.aggregate(
        offsets,
        F.lit(0.0),
        lambda acc, t: acc + F.pow(LEVEL_DECAY, -t) * _trend_seasonal_factor(t, growth),
    )
    return brand_params.withColumn("level", F.col("recent_lines") / expected)


def _trend_seasonal_factor(offset: Column, growth: float) -> Column:
    """Return trend times seasonality. The harmonic is exponentiated so it stays positive at any amplitude."""
    angle = offset * _MONTH_ANGLE
    harmonic = F.exp(F.col("cos") * F.cos(angle) + F.col("sin") * F.sin(angle))
    return F.pow(growth, offset) * (
        F.col("by_month")[F.pmod(offset, 12)] + HARMONIC_PRIOR_WEIGHT * harmonic
    )


def _seasonal_angle() -> Column:
    return F.col("offset") * _MONTH_ANGLE
