"""Jobs that apply corrections, feed batches and lookup snapshots from a directory of input tables.

Jobs write their tables under ``location`` (a scratch directory by default) and return the stored result.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.changes import brand_months, channels, products, restatements
from starmart.columns import AMOUNT, CHANNEL, CODE, DATE, DISTRIBUTOR
from starmart.operators.frames import cast_to_report_types
from starmart.plans.bronze import parse_sales
from starmart.plans.loading import load_mart, load_sales
from starmart.plans.silver import dim_brand
from starmart.sources.inputs import FEED_ENVELOPE, RESTATED_ENVELOPE, read_input
from starmart.sources.scratch import create_scratch_location
from starmart.sources.tables import Table, log_stored

# Month-end close cutoffs at which a point-in-time version of the sales is stored.
CLOSE_TIMESTAMPS = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (1, 2, 3))


def merge_restated_days(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the corrections into the stored sales, replacing whole distributor-days."""
    store = restatements.CorrectedSales(
        spark, location or create_scratch_location(spark)
    )
    if not store.sales.exists():
        log_stored(store.load(load_sales(spark, data_dir)))
    log_stored(store.merge(_read_restated_sales(spark, data_dir)))
    return cast_to_report_types(
        store.sales.read().select(
            DATE, CODE, DISTRIBUTOR, CHANNEL, AMOUNT, "delivery_id"
        )
    )


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the corrections would change for each distributor and day."""
    sales = load_sales(spark, data_dir, having=DISTRIBUTOR)
    return cast_to_report_types(
        restatements.restatement_diff(sales, _read_restated_sales(spark, data_dir))
    )


def sales_versions_as_of(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the sales as of each close and as of now, and report each version's distributor totals."""
    history = restatements.SalesHistory(
        spark, location or create_scratch_location(spark)
    )
    log_stored(history.load(load_sales(spark, data_dir)))
    restated = _read_restated_sales(spark, data_dir)
    restated_by_cutoff = [
        *(restated.where(F.col("sent_at") < cutoff) for cutoff in CLOSE_TIMESTAMPS),
        restated,
    ]
    return cast_to_report_types(
        history.distributor_totals(
            [history.record(lines) for lines in restated_by_cutoff]
        )
    )


def upsert_dim_brand(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert new and renamed products from the feed into the stored product dimension."""
    dimension = Table(spark, location or create_scratch_location(spark), "dim_brand")
    if not dimension.exists():
        dimension.replace(dim_brand(load_sales(spark, data_dir)))
    feed_sales = parse_sales(read_input(spark, data_dir, "sales_feed"), FEED_ENVELOPE)
    log_stored(products.upsert_products(dimension, feed_sales))
    return dimension.read()


def incremental_brand_month(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update the stored monthly brand sales by merging the feed in monthly batches."""
    monthly_sales = brand_months.MonthlyBrandSales(
        spark, location or create_scratch_location(spark)
    )
    monthly_sales.apply(brand_months.Batch("extract", load_sales(spark, data_dir)))
    for batch in brand_months.monthly_batches(
        read_input(spark, data_dir, "sales_feed")
    ):
        monthly_sales.apply(batch)
    return cast_to_report_types(monthly_sales.read())


def channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 dimension from the channel lookup snapshots."""
    return channels.channel_history(read_input(spark, data_dir, "channel_versions"))


def trade_group_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by each channel's trade group as of the sale date."""
    snapshots = read_input(spark, data_dir, "channel_versions")
    return cast_to_report_types(
        channels.monthly_sales_by_group_as_of(load_mart(spark, data_dir), snapshots)
    )


def _read_restated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sales(read_input(spark, data_dir, "sales_restated"), RESTATED_ENVELOPE)
