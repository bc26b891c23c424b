"""Channel lookup history. Each ``issued_on`` date in the input is a full snapshot of the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.columns import CHANNEL, CHANNEL_COLUMNS, N_SALES, TRADE_GROUP, UNLISTED
from starmart.operators.frames import union_all
from starmart.plans.mart import SalesMart, summed_totals
from starmart.plans.silver import deduplicate_channels


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the latest lookup snapshot, without cleaning or deduplication."""
    latest_date = snapshots.select(F.max("issued_on")).scalar()
    return snapshots.where(F.col("issued_on") == latest_date).select(*CHANNEL_COLUMNS)


def channel_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per channel and run of snapshots with the same trade group and type.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for current rows.
    """
    attribute_window = Window.partitionBy(*CHANNEL_COLUMNS).orderBy("issued_on")
    starts_run = (
        ~F.lag("next_issue").over(attribute_window).eqNullSafe(F.col("issued_on"))
    )
    return (
        _channel_snapshots(snapshots)
        .withColumn("starts_run", starts_run)
        .withColumn(
            "valid_from",
            F.max(F.when(F.col("starts_run"), F.col("issued_on"))).over(
                attribute_window
            ),
        )
        .groupBy(*CHANNEL_COLUMNS, "valid_from")
        .agg(F.max_by("next_issue", "issued_on").alias("valid_to"))
        .withColumn("is_current", F.isnull("valid_to"))
    )


def monthly_sales_by_group_as_of(mart: SalesMart, snapshots: DataFrame) -> DataFrame:
    """Aggregate monthly sales by each channel's trade group as of the sale date, defaulting to ``UNLISTED``.

    The as-of join unions daily totals with lookup rows and forward-fills the latest lookup row per channel.
    Each window partition has at most two rows per calendar day, regardless of sales volume.
    """
    lookup_rows = _channel_snapshots(snapshots).select(
        F.col(CHANNEL).alias("channel"),
        F.col("issued_on").alias("day"),
        F.struct(TRADE_GROUP, "next_issue").alias("listing"),
    )
    channel_window = Window.partitionBy("channel").orderBy("day")
    is_expired = F.col("listing.next_issue") <= F.col("day")
    trade_group = F.when(F.isnull("listing") | is_expired, UNLISTED).otherwise(
        F.col("listing")[TRADE_GROUP]
    )
    return (
        union_all([mart.totals("channel", "day"), lookup_rows])
        .withColumn("listing", F.last("listing", ignorenulls=True).over(channel_window))
        .where(F.isnotnull(N_SALES))
        .groupBy(
            F.year("day").alias("year"),
            F.month("day").alias("month"),
            trade_group.alias("trade_group"),
        )
        .agg(*summed_totals())
    )


def _channel_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and channel, with the next snapshot's date as ``next_issue``."""
    # The collected array stays small because there is at most one snapshot per day.
    dates = snapshots.agg(F.sort_array(F.collect_set("issued_on")).alias("dates"))
    snapshot_intervals = dates.select(
        "dates", F.posexplode("dates").alias("index", "issued_on")
    ).select("issued_on", F.get("dates", F.col("index") + 1).alias("next_issue"))
    return deduplicate_channels(snapshots, within=["issued_on"]).join(
        snapshot_intervals, "issued_on"
    )
