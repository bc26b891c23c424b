"""Bucket validation and loading. Loads are all-or-nothing per bucket and never fall back to an older file."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.ingest.large_files import large_file_blocks, without_large_files
from starmart.ingest.records import (
    channel_records,
    open_files,
    read_blocks,
    sales_records,
)
from starmart.ingest.routing import (
    CHANNEL_FILE,
    SALES_FILE,
    selected_file_ids,
    route_buckets,
)
from starmart.operators.frames import union_all
from starmart.operators.skew import join_lookup
from starmart.sources.inputs import Extract
from starmart.sources.scratch import stage

LOADED = "loaded"
FAILED = "failed"


class BucketLoadResult(NamedTuple):
    """A landing area's ``check_buckets`` report and the blocks of the selected files in its valid buckets."""

    report: DataFrame
    blocks: DataFrame

    def records(self) -> Extract:
        return Extract(sales_records(self.blocks), channel_records(self.blocks))


def read_buckets(uploads: DataFrame) -> BucketLoadResult:
    """Validate all buckets and read the valid ones. Only names and statuses are staged, never file contents."""
    selected_files = selected_uploads(uploads)
    small_files = without_large_files(selected_files)
    large_block_dfs = large_file_blocks(selected_files)
    file_checks = union_all(
        [
            df.select("bucket_name", "kind", "problem")
            for df in (open_files(small_files), *large_block_dfs)
        ]
    )
    report = stage(check_buckets(uploads, file_checks))
    failed_buckets = report.where(F.col("status") == FAILED).select("bucket_name")
    blocks = union_all([read_blocks(small_files), *large_block_dfs])
    return BucketLoadResult(
        report, join_lookup(blocks, failed_buckets, ["bucket_name"], "left_anti")
    )


def selected_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads selected for loading. Selection happens up front, using only file names."""
    return uploads.join(stage(selected_file_ids(uploads)), "file_id", "left_semi")


def unselected_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads not selected for loading."""
    return uploads.join(stage(selected_file_ids(uploads)), "file_id", "left_anti")


def check_buckets(uploads: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Return one row per bucket with its selected files, ``status`` (loaded or failed) and failure ``reason``.

    ``selected_files`` holds either opened files or their blocks. The reason is ``no_objects``, ``no_sales`` or
    ``no_channel`` for a missing input. Otherwise it combines the unreadable file's kind and problem, such as
    ``sales_bad_encoding``. If both files are unreadable, the sales file takes precedence.
    """
    problem = F.concat("kind", F.lit("_"), "problem")
    problems_by_kind = (
        F.min(F.when(F.col("kind") == kind, problem))
        for kind in (SALES_FILE, CHANNEL_FILE)
    )
    bucket_problems = selected_files.groupBy("bucket_name").agg(
        F.coalesce(*problems_by_kind).alias("problem")
    )
    reason = F.coalesce(F.nullif("status", F.lit("ok")), "problem")
    status = F.when(reason.isNull(), LOADED).otherwise(FAILED)
    return (
        route_buckets(uploads)
        .join(bucket_problems, "bucket_name", "left")
        .select(
            "bucket_name",
            "sales_file",
            "channel_file",
            status.alias("status"),
            reason.alias("reason"),
        )
    )
