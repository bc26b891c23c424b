"""Classify uploads as sales or channel files and select the files to load for each bucket.

An *upload* is a row of ``file_id``, ``bucket_name``, ``object_name``, ``uploaded_at`` and ``file_bytes``. A
*bucket* is the landing area of one delivery. Routing uses object names only and never reads file contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import first_per_group

RAW_FOLDER = "raw/"
SUFFIX = ".csv"

# File kinds, matched as substrings of the object name. Sales takes precedence if both match.
SALES_FILE = "sales"
CHANNEL_FILE = "channel"


def file_kind(object_name: Column) -> Column:
    """Classify an object as ``sales`` or ``channel``; return null if it is neither."""
    lower_name = F.lower(object_name)
    kind = F.when(lower_name.contains(SALES_FILE), SALES_FILE).when(
        lower_name.contains(CHANNEL_FILE), CHANNEL_FILE
    )
    return F.when(_is_raw_csv(object_name), kind)


def raw_files(uploads: DataFrame, kind: str | None = None) -> DataFrame:
    """Filter uploads to sales and channel files, or to the given kind, and add a ``kind`` column."""
    name = F.col("object_name")
    # Apply the folder and suffix filter separately so that it is pushed down to the scan.
    files = uploads.where(_is_raw_csv(name)).withColumn("kind", file_kind(name))
    return files.where(F.col("kind") == kind if kind else F.col("kind").isNotNull())


def selected_file_ids(uploads: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the file whose name sorts last for each bucket and kind."""
    files = raw_files(uploads).select("file_id", "bucket_name", "kind", "object_name")
    return first_per_group(
        files, ["bucket_name", "kind"], [F.desc("object_name"), "file_id"]
    ).select("file_id")


def route_buckets(uploads: DataFrame) -> DataFrame:
    """Return each bucket's selected sales and channel file, with a ``status`` that reports missing files."""
    name = F.col("object_name")
    kind = file_kind(name)
    buckets = uploads.groupBy("bucket_name").agg(
        F.count_if(name.startswith(RAW_FOLDER)).alias("n_raw_objects"),
        F.max(F.when(kind == SALES_FILE, name)).alias("sales_file"),
        F.max(F.when(kind == CHANNEL_FILE, name)).alias("channel_file"),
    )
    return buckets.withColumn(
        "status",
        F.when(F.col("n_raw_objects") == 0, "no_objects")
        .when(F.isnull("sales_file"), "no_sales")
        .when(F.isnull("channel_file"), "no_channel")
        .otherwise("ok"),
    )


def _is_raw_csv(object_name: Column) -> Column:
    return object_name.startswith(RAW_FOLDER) & object_name.endswith(SUFFIX)
