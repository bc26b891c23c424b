"""Streaming jobs that incrementally maintain tables from the live sales feed.

The feed has at-least-once delivery, records can arrive weeks late, and no sale may be dropped, so these jobs use
no watermark: all line IDs remain in state, evenly partitioned by ID. Partial aggregation runs in each task before
state is updated, and sinks write absolute values rather than increments, so batch replays are idempotent. Each
micro-batch writes only the rows it changes and does not shuffle stored data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import (
    CHANNEL,
    CODE,
    DATE,
    DISTRIBUTOR,
    N_SALES,
    SALES_COLUMNS,
    TOTAL,
    UNKNOWN,
)
from starmart.functions.amounts import to_cents
from starmart.functions.dates import month_id, utc_day, utc_hour
from starmart.operators.frames import any_not_null
from starmart.operators.skew import join_lookup
from starmart.plans import silver
from starmart.plans.bronze import (
    BAD_AMOUNT,
    BAD_DATE,
    fill_null_keys,
    parse_sales,
    parse_date_and_amount,
)
from starmart.plans.gold import best_sellers
from starmart.plans.mart import Dimension, count_and_total, summed_totals
from starmart.sources.inputs import FEED_ENVELOPE, deduplicate_feed
from starmart.sources.scratch import stage
from starmart.sources.tables import Table, log_stored
from starmart.streaming.job import StreamJob, cached

# A sale counts as late if it is sent more than this many days after the sale date.
LATE_AFTER_DAYS = 7


def fact_job(feed: DataFrame, channel_dim: DataFrame, location: str) -> StreamJob:
    """Build a job that appends deduplicated records to a sales fact table partitioned by ``sent_month``."""
    fact = silver.fact_sales(
        _parse_feed_sales(feed), channel_dim, keep=FEED_ENVELOPE
    ).drop("created_at")
    fact = fact.withColumn("sent_month", month_id(utc_day(F.col("sent_at"))))
    spark = feed.sparkSession
    path = f"{location}/fact_sales"
    writer = (
        fact.writeStream.format("parquet")
        .partitionBy("sent_month")
        .option("path", path)
    )
    return StreamJob(
        spark,
        location,
        writer,
        lambda: spark.read.schema(fact.schema).parquet(path).drop("sent_month"),
    )


def brand_month_job(feed: DataFrame, products: Dimension, location: str) -> StreamJob:
    """Build a job that maintains monthly sales by brand. Late records update the month of their sale date.

    State is keyed by product code, so the product dimension is joined after aggregation, avoiding hot-key skew.
    """
    products = products.staged()
    keys = [CODE, F.year(DATE).alias("year"), F.month(DATE).alias("month")]
    totals = _parse_feed_sales(feed).groupBy(*keys).agg(*count_and_total())
    detail, summary = (
        Table(feed.sparkSession, location, name)
        for name in ("product_months", "sales_by_brand_month")
    )
    month_keys = ["year", "month"]
    summary_keys = ["brand_name", "year", "month"]

    def upsert_batch(updates: DataFrame) -> None:
        _upsert(detail, updates, [CODE, *month_keys])
        product_totals = products.describe(
            _filter_by_changed_keys(detail.read(), updates, month_keys)
        )
        brand_totals = (
            product_totals.groupBy(*summary_keys)
            .agg(*summed_totals())
            .withColumn(TOTAL, to_cents(TOTAL))
        )
        _upsert(
            summary,
            brand_totals.join(products.describe(updates), summary_keys, "left_semi"),
            summary_keys,
        )

    return _update_mode_job(totals, upsert_batch, summary)


def top_channels_job(
    feed: DataFrame, channel_dim: DataFrame, location: str
) -> StreamJob:
    """Build a job that maintains each distributor's top three channels among those in ``channel_dim``.

    Totals are retained for every channel, since a refund can move one back into the top three.
    """
    keys = [F.col(DISTRIBUTOR).alias("region"), F.col(CHANNEL).alias("trade_group")]
    sales = silver.with_channel_id(_parse_feed_sales(feed), channel_dim).where(
        F.isnotnull("channel_id")
    )
    totals = sales.groupBy(*keys).agg(*count_and_total())
    detail, ranking = (
        Table(feed.sparkSession, location, name)
        for name in ("channel_totals", "top_channels")
    )

    def upsert_batch(updates: DataFrame) -> None:
        _upsert(detail, updates, ["region", "trade_group"])
        top_channels = best_sellers(
            _filter_by_changed_keys(detail.read(), updates, ["region"]),
            "region",
            "trade_group",
        )
        # A distributor's channel count never decreases, so the upsert leaves no stale positions.
        _upsert(
            ranking,
            top_channels.select("region", "trade_group", "position", TOTAL),
            ["region", "position"],
        )

    return _update_mode_job(totals, upsert_batch, ranking)


def feed_quality_job(
    feed: DataFrame, channel_dim: DataFrame, location: str
) -> StreamJob:
    """Build a job that counts empty records, invalid values, unmatched channels and late sales per UTC hour sent."""
    is_sale = F.col("is_sale")
    records = parse_date_and_amount(
        fill_null_keys(
            deduplicate_feed(feed).withColumn("is_sale", any_not_null(SALES_COLUMNS))
        )
    )
    is_late = ~F.col(BAD_DATE) & (
        F.datediff(utc_day(F.col("sent_at")), DATE) > LATE_AFTER_DAYS
    )
    hourly_metrics = (
        silver.with_channel_id(records, channel_dim)
        .groupBy(utc_hour(F.col("sent_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(~is_sale).alias("n_empty"),
            F.count_if(is_sale & F.col(BAD_DATE)).alias("n_bad_dates"),
            F.count_if(is_sale & F.col(BAD_AMOUNT)).alias("n_bad_amounts"),
            F.count_if(is_sale & F.isnull("channel_id")).alias("n_unlisted"),
            F.count_if(is_late).alias("n_late"),
        )
    )
    table = Table(feed.sparkSession, location, "feed_quality")

    def upsert_batch(updates: DataFrame) -> None:
        _upsert(table, updates, ["hour_start"])

    return _update_mode_job(hourly_metrics, upsert_batch, table)


def new_listings_job(feed: DataFrame, history: DataFrame, location: str) -> StreamJob:
    """Build a job that maintains one row per distributor-product pair found in the feed but not in ``history``."""
    keys = ["distributor", CODE]
    key_columns = [F.col(DISTRIBUTOR).alias("distributor"), CODE]
    existing_pairs = stage(history.select(*key_columns).distinct())
    first_record = F.struct(
        F.col("sent_at").alias("first_sent_at"), F.col("line_id").alias("first_line_id")
    )
    listings = (
        _parse_feed_sales(feed)
        .where((F.col(DISTRIBUTOR) != UNKNOWN) & (F.col(CODE) != UNKNOWN))
        .groupBy(*key_columns)
        .agg(F.min(first_record).alias("first"), *count_and_total())
        .select(*keys, "first.*", N_SALES, TOTAL)
    )
    table = Table(feed.sparkSession, location, "new_listings")

    def upsert_batch(updates: DataFrame) -> None:
        _upsert(
            table,
            updates.join(
                _filter_by_changed_keys(existing_pairs, updates, keys),
                keys,
                "left_anti",
            ),
            keys,
        )

    return _update_mode_job(listings, upsert_batch, table)


def _parse_feed_sales(feed: DataFrame) -> DataFrame:
    return parse_sales(deduplicate_feed(feed), FEED_ENVELOPE)


def _filter_by_changed_keys(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``existing`` to the keys in ``updates``. The key set is broadcast unless it is too large."""
    return join_lookup(existing, updates.select(*keys).distinct(), keys, "left_semi")


def _upsert(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    log_stored(table.upsert(df, keys))
    table.compact()


def _update_mode_job(
    aggregate: DataFrame, write_updates: Callable[[DataFrame], None], target: Table
) -> StreamJob:
    """Build an update-mode job that passes each micro-batch's changed ``aggregate`` rows to ``write_updates``."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch) as updates:
            write_updates(updates)

    writer = aggregate.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamJob(target.spark, target.location, writer, target.read)
