"""Schemas and readers for the six input tables, stored as ``<name>.parquet`` files or directories in ``data_dir``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starmart.columns import CHANNEL_COLUMNS, SALES_COLUMNS

_SALES_SCHEMA = ", ".join(f"{name} string" for name in SALES_COLUMNS)
_CHANNELS_SCHEMA = ", ".join(f"{name} string" for name in CHANNEL_COLUMNS)

SCHEMAS = {
    "sales_raw": _SALES_SCHEMA,
    "sales_feed": f"line_id bigint, sent_at timestamp, {_SALES_SCHEMA}",
    "sales_restated": f"delivery_id bigint, sent_at timestamp, {_SALES_SCHEMA}",
    "channel_raw": _CHANNELS_SCHEMA,
    "channel_versions": f"issued_on date, {_CHANNELS_SCHEMA}",
    "landing_files": (
        "file_id bigint, bucket_name string, object_name string, uploaded_at timestamp, file_bytes binary"
    ),
}

# Metadata columns that the producer adds to each sales record.
FEED_ENVELOPE = ("line_id", "sent_at")
RESTATED_ENVELOPE = ("delivery_id", "sent_at")

# Approximate input size of each micro-batch when a stream processes a backlog.
BATCH_BYTES = 64 * 2**30


class Extract(NamedTuple):
    """Raw sales and the corresponding raw channel lookup."""

    sales: DataFrame
    channels: DataFrame


def read_extract(spark: SparkSession, data_dir: str) -> Extract:
    """Read the sales extract and the current channel lookup."""
    return Extract(
        read_input(spark, data_dir, "sales_raw"),
        read_input(spark, data_dir, "channel_raw"),
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a stream that processes each file once, as it arrives."""
    # The file source accepts a directory or glob but not a file path. This glob matches a file or a directory.
    return file_stream_reader(spark, SCHEMAS[name], batch_bytes).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def file_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader, overriding Spark's default of skipping files more than a week old."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop redelivered records. Records with the same ``line_id`` are identical, so any one can be kept."""
    return feed.dropDuplicates(["line_id"]) if feed.isStreaming else feed.distinct()


def feed_as_extract(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed and project it to the sales extract schema."""
    return deduplicate_feed(feed).select(*SALES_COLUMNS)
