"""Distributor data quality checks: duplicate rows, misparsed dates and amounts, reporting gaps and lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.columns import (
    AMOUNT,
    DATE,
    DISTRIBUTOR,
    N_SALES,
    SALE_DATE,
    TOTAL,
    UNKNOWN,
    VOLUME,
)
from starmart.functions.amounts import parse_amount, sum_if
from starmart.functions.dates import SLASHED_DATE, split_slashed_date, utc_day
from starmart.operators.frames import drop_empty_rows
from starmart.operators.tasks import stage_in_small_tasks
from starmart.plans.bronze import (
    BAD_DATE,
    dated_sales,
    fill_null_keys,
    parse_date_and_amount,
)
from starmart.plans.mart import count_and_total
from starmart.sources.scratch import stage

MIN_GAP_DAYS = 7

_DECIMAL_COMMA = r"^-?\d++(?:\.\d{3})*+,\d\d?\z"
_BRACKETS = r"^\(\d[\d,]*+(?:\.\d++)?\)\z"


def summarize_duplicate_sales(raw_sales: DataFrame) -> DataFrame:
    """Return each distributor's count and total amount of duplicate rows, matching on all raw columns."""
    copies = F.col("copies")
    distinct_sales = (
        drop_empty_rows(raw_sales)
        .groupBy(*raw_sales.columns)
        .agg(F.count("*").alias("copies"))
    )
    parsed_sales = parse_date_and_amount(fill_null_keys(distinct_sales)).withColumn(
        "extra_usd", (copies - 1) * F.col(AMOUNT)
    )
    report = parsed_sales.groupBy(_distributor_column()).agg(
        F.sum(copies).alias(N_SALES),
        F.count_if(copies > 1).alias("n_repeated_groups"),
        F.sum(copies - 1).alias("n_extra_rows"),
        sum_if(copies > 1, "extra_usd").alias("extra_usd"),
        F.max(copies).alias("max_copies"),
    )
    return stage_in_small_tasks(report)


def classify_date_format() -> Column:
    """Classify a parsed sale's raw date string by its day and month order.

    ``month_first`` and ``day_first`` dates are valid only in that order, while an ``ambiguous`` date gives a
    different valid date when day and month are swapped. The rest are ``unreadable`` or ``other``.
    """
    date_text = F.trim(SALE_DATE)
    first, second, _ = (part.try_cast("int") for part in split_slashed_date(date_text))
    return (
        F.when(F.col(BAD_DATE), "unreadable")
        .when(~date_text.rlike(SLASHED_DATE), "other")
        .when(second > 12, "month_first")
        .when(first > 12, "day_first")
        .when(first != second, "ambiguous")
        .otherwise("other")
    )


def profile_date_formats(sales: DataFrame) -> DataFrame:
    """Count each distributor's sales by ``classify_date_format``, and flag likely day-first distributors."""
    format_totals = sales.groupBy(
        _distributor_column(), classify_date_format().alias("style")
    ).agg(*count_and_total())
    date_format = F.col("style")
    format_names = ("month_first", "day_first", "ambiguous", "other", "unreadable")
    profile = format_totals.groupBy("distributor").agg(
        F.sum(N_SALES).alias(N_SALES),
        *(
            sum_if(date_format == name, N_SALES).alias(f"n_{name}")
            for name in format_names
        ),
        sum_if(date_format == "ambiguous", TOTAL).alias("ambiguous_usd"),
    )
    return profile.withColumn(
        "likely_day_first", F.col("n_day_first") > F.col("n_month_first")
    )


def day_first_month_shift(sales: DataFrame) -> DataFrame:
    """Compare booked monthly sales with the totals after correcting day-first distributors' ambiguous dates."""
    totals = stage(
        sales.groupBy(
            _distributor_column(),
            classify_date_format().alias("style"),
            F.year(DATE).alias("year"),
            F.month(DATE).alias("month"),
            F.when(classify_date_format() == "ambiguous", F.dayofmonth(DATE)).alias(
                "swapped_month"
            ),
        ).agg(*count_and_total())
    )
    n_day_first, n_month_first = (
        sum_if(F.col("style") == name, N_SALES) for name in ("day_first", "month_first")
    )
    distributor_formats = totals.groupBy("distributor").agg(
        (n_day_first > n_month_first).alias("writes_day_first")
    )
    corrected_month = F.coalesce(
        F.when(F.col("writes_day_first"), F.col("swapped_month")), "month"
    )
    unpivoted = totals.join(distributor_formats, "distributor").unpivot(
        ["year", TOTAL],
        [F.col("month").alias("booked"), corrected_month.alias("corrected")],
        "reading",
        "month",
    )
    monthly_totals = unpivoted.groupBy("year", "month").agg(
        *(
            sum_if(F.col("reading") == name, TOTAL).alias(f"{name}_usd")
            for name in ("booked", "corrected")
        )
    )
    return monthly_totals.withColumn(
        "shift_usd", F.col("corrected_usd") - F.col("booked_usd")
    )


def classify_amount_notation() -> Column:
    """Return the notation of a raw amount that cleaning misparses, or null for any other amount.

    Cleaning treats a ``decimal_comma`` (``12,50``) as a thousands separator. Accounting ``brackets``
    (``(5.00)``), which denote a refund, fail to parse and default to 0.
    """
    amount_text = _amount_without_currency()
    return F.when(amount_text.rlike(_BRACKETS), "brackets").when(
        amount_text.rlike(_DECIMAL_COMMA), "decimal_comma"
    )


def corrected_amount() -> Column:
    """Return the likely intended value of an amount flagged by ``classify_amount_notation``, otherwise null."""
    amount_text = _amount_without_currency()
    return F.when(
        amount_text.rlike(_BRACKETS), -parse_amount(F.translate(amount_text, "()", ""))
    ).when(
        amount_text.rlike(_DECIMAL_COMMA),
        parse_amount(F.translate(amount_text, ",.", ".")),
    )


def summarize_misparsed_amounts(sales: DataFrame) -> DataFrame:
    """Sum the booked and likely intended values of misparsed amounts by distributor and ``notation``."""
    amount_sums = F.sum(AMOUNT).alias("booked_usd"), F.sum(corrected_amount()).alias(
        "meant_usd"
    )
    misparsed = sales.where(classify_amount_notation().isNotNull())
    return misparsed.groupBy(
        _distributor_column(), classify_amount_notation().alias("notation")
    ).agg(F.count("*").alias(N_SALES), *amount_sums)


def compute_reporting_lag(feed_sales: DataFrame) -> DataFrame:
    """Measure sales completeness by reporting lag, to determine when a period can be closed.

    Returns one row per ``sent_month`` and ``lag_days``, with the cumulative share of that month's dated sales.
    """
    sent_date = utc_day(F.col("sent_at"))
    lag_totals = (
        dated_sales(feed_sales)
        .groupBy(
            F.trunc(sent_date, "month").alias("sent_month"),
            F.datediff(sent_date, DATE).alias("lag_days"),
        )
        .agg(*count_and_total())
    )
    month_window = Window.partitionBy("sent_month")
    cumulative_count = F.sum(N_SALES).over(month_window.orderBy("lag_days"))
    return lag_totals.withColumn(
        "share_received", cumulative_count / F.sum(N_SALES).over(month_window)
    )


def find_reporting_gaps(sales: DataFrame, min_days: int = MIN_GAP_DAYS) -> DataFrame:
    """Find gaps of at least ``min_days`` without a sale between consecutive sales of each known distributor."""
    known_distributor_sales = dated_sales(sales.where(F.col(DISTRIBUTOR) != UNKNOWN))
    sale_days = known_distributor_sales.select(
        _distributor_column(), F.col(DATE).cast("date").alias("day")
    ).distinct()
    previous_day = F.lag("day").over(Window.partitionBy("distributor").orderBy("day"))
    gaps = sale_days.select(
        "distributor",
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", previous_day) - 1).alias("n_days"),
    )
    return gaps.where(F.col("n_days") >= min_days)


def _distributor_column() -> Column:
    return F.col(DISTRIBUTOR).alias("distributor")


def _amount_without_currency() -> Column:
    return F.trim(F.replace(VOLUME, F.lit("$")))
