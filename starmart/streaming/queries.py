"""Entry points that run each streaming job until it has processed all available input in a data directory.

Rerunning a job with the same ``location`` processes only new input files. If ``location`` is omitted, the job
starts from the beginning in a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.columns import CODE, PRODUCT_NAME
from starmart.operators.frames import cast_to_report_types
from starmart.plans.loading import load_sales
from starmart.plans.mart import product_dimension
from starmart.plans.silver import dim_channel
from starmart.sources.inputs import read_input, stream_input
from starmart.sources.scratch import create_scratch_location
from starmart.streaming import feed, landing


def stream_landing_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest uploaded sales files into bronze and return the ledger of loaded and rejected files."""
    uploads = stream_input(spark, data_dir, "landing_files")
    return cast_to_report_types(
        landing.landing_job(
            uploads, location or create_scratch_location(spark)
        ).catch_up()
    )


def stream_fact_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate and clean the feed, add dimension keys, and append it to the sales fact table."""
    job = feed.fact_job(
        _stream_feed(spark, data_dir),
        _load_channel_dimension(spark, data_dir),
        location or create_scratch_location(spark),
    )
    return cast_to_report_types(job.catch_up())


def stream_brand_month(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update monthly sales by brand from the feed, using brand names from the extract."""
    products = product_dimension(load_sales(spark, data_dir, having=PRODUCT_NAME))
    job = feed.brand_month_job(
        _stream_feed(spark, data_dir),
        products,
        location or create_scratch_location(spark),
    )
    return cast_to_report_types(job.catch_up())


def stream_top_three_channels(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update each distributor's top three channels from the feed."""
    channel_dim = _load_channel_dimension(spark, data_dir)
    job = feed.top_channels_job(
        _stream_feed(spark, data_dir),
        channel_dim,
        location or create_scratch_location(spark),
    )
    return cast_to_report_types(job.catch_up())


def stream_feed_quality(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the feed's hourly counts of empty records, invalid values, unmatched channels and late sales."""
    channel_dim = _load_channel_dimension(spark, data_dir)
    return feed.feed_quality_job(
        _stream_feed(spark, data_dir),
        channel_dim,
        location or create_scratch_location(spark),
    ).catch_up()


def stream_new_listings(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Detect distributor-product pairs that appear in the feed but not in the extract."""
    history = load_sales(spark, data_dir, having=CODE)
    job = feed.new_listings_job(
        _stream_feed(spark, data_dir),
        history,
        location or create_scratch_location(spark),
    )
    return cast_to_report_types(job.catch_up())


def _stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "sales_feed")


def _load_channel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_channel(read_input(spark, data_dir, "channel_raw"))
