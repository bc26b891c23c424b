"""Sales time series. Sales with the default placeholder date are excluded.

Windows run over daily, monthly or yearly totals, so the date range bounds the size of every window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.columns import CODE, N_SALES, TOTAL
from starmart.functions.amounts import growth, sum_if
from starmart.functions.dates import month_index
from starmart.plans.mart import SalesMart, summed_totals
from starmart.sources.scratch import stage

DAYS_PER_WEEK = 7
DAYS_IN_FOUR_WEEKS = 28


def brand_year_to_date(mart: SalesMart) -> DataFrame:
    """Compare each brand's year-to-date sales with the same period of the prior year, for each month with sales."""
    ytd_window = Window.partitionBy("brand_name", "year").orderBy("month")
    brand_window = Window.partitionBy("brand_name").orderBy(
        month_index(F.col("year"), F.col("month"))
    )
    prior_ytd = F.last(F.struct("year", "ytd_usd")).over(
        brand_window.rangeBetween(Window.unboundedPreceding, -12)
    )
    return (
        mart.dated()
        .totals("brand_name", "year", "month")
        .drop(N_SALES)
        .withColumn("ytd_usd", F.sum(TOTAL).over(ytd_window))
        .withColumn(
            "prior_ytd_usd",
            F.when(prior_ytd["year"] == F.col("year") - 1, prior_ytd["ytd_usd"]),
        )
        .withColumn("ytd_growth", growth(F.col("ytd_usd"), F.col("prior_ytd_usd")))
    )


def rolling_distributor_sales(mart: SalesMart) -> DataFrame:
    """Return each distributor's daily sales with trailing 7- and 28-day totals and a 28-day distinct product count.

    A sale keeps its product active for 28 days. Emitting +1 at the start of each active interval and -1 at its
    end turns the rolling distinct count into a running sum, which avoids collecting sets of products.
    """
    day = F.col("day")
    product_window = Window.partitionBy("distributor", CODE).orderBy(day)

    def exceeds_max_gap(later: Column, earlier: Column) -> Column:
        return F.coalesce(F.datediff(later, earlier) > DAYS_IN_FOUR_WEEKS, F.lit(True))

    sale = F.struct(day, F.col(TOTAL), F.col("begins").cast("int").alias("step"))
    expiry = F.struct(
        F.date_add(day, DAYS_IN_FOUR_WEEKS).alias("day"),
        F.lit(None).alias(TOTAL),
        F.lit(-1).alias("step"),
    )
    daily_totals = (
        mart.dated()
        .totals("distributor", CODE, "day")
        .withColumn("begins", exceeds_max_gap(day, F.lag(day).over(product_window)))
        .withColumn("ends", exceeds_max_gap(F.lead(day).over(product_window), day))
        .select(
            "distributor",
            F.inline(
                F.when(F.col("ends"), F.array(sale, expiry)).otherwise(F.array(sale))
            ),
        )
        .groupBy("distributor", day)
        .agg(F.sum(TOTAL).alias("day_usd"), F.sum("step").alias("step"))
    )
    distributor_window = Window.partitionBy("distributor").orderBy(F.unix_date(day))
    return daily_totals.select(
        "distributor",
        day,
        "day_usd",
        F.sum("day_usd")
        .over(distributor_window.rangeBetween(1 - DAYS_PER_WEEK, 0))
        .alias("usd_7d"),
        F.sum("day_usd")
        .over(distributor_window.rangeBetween(1 - DAYS_IN_FOUR_WEEKS, 0))
        .alias("usd_28d"),
        F.sum("step").over(distributor_window).alias("n_products_28d"),
    ).where(F.isnotnull("day_usd"))


def weekly_trade_type_sales(mart: SalesMart) -> DataFrame:
    """Return sales per trade type and ISO week, zero-filling missing weeks across the full date range."""
    daily_totals = mart.dated().totals("trade_type", "day")
    weekly_totals = stage(
        daily_totals.groupBy(
            "trade_type", F.trunc("day", "week").alias("week_start")
        ).agg(*summed_totals())
    )
    first_week, last_week = (
        weekly_totals.select(agg_fn("week_start")).scalar() for agg_fn in (F.min, F.max)
    )
    week_starts = F.sequence(first_week, last_week, F.make_interval(weeks=F.lit(1)))
    date_spine = (
        weekly_totals.select("trade_type").distinct().withColumn("mondays", week_starts)
    )
    return (
        date_spine.select("trade_type", F.explode("mondays").alias("week_start"))
        .join(weekly_totals, ["trade_type", "week_start"], "left")
        .select(
            "trade_type",
            "week_start",
            F.extract(F.lit("YEAROFWEEK"), "week_start").alias("iso_year"),
            F.weekofyear("week_start").alias("iso_week"),
            *(F.zeroifnull(name).alias(name) for name in (N_SALES, TOTAL)),
        )
    )


def distributor_sales_bridge(mart: SalesMart) -> DataFrame:
    """Break down each distributor's year-over-year sales change by new, dropped and continuing products."""

    def prior_year_total(*keys: str) -> Column:
        return F.max(TOTAL).over(
            Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)
        )

    product_totals = mart.dated().totals("distributor", CODE, "year")
    is_new = F.isnull("previous")
    yearly_totals = (
        product_totals.withColumn("previous", prior_year_total("distributor", CODE))
        .groupBy("distributor", "year")
        .agg(
            F.sum(TOTAL).alias(TOTAL),
            sum_if(is_new, TOTAL).alias("new_usd"),
            sum_if(~is_new, "previous").alias("continued_usd"),
        )
        .withColumn("prev_sales_usd", F.zeroifnull(prior_year_total("distributor")))
    )
    return yearly_totals.select(
        "distributor",
        "year",
        "prev_sales_usd",
        "new_usd",
        (F.col("prev_sales_usd") - F.col("continued_usd")).alias("dropped_usd"),
        (F.col(TOTAL) - F.col("new_usd") - F.col("continued_usd")).alias(
            "continuing_change_usd"
        ),
        TOTAL,
    )
