"""Read raw files from a file system or object store into a DataFrame of uploads.

Spark ignores names starting with ``_`` or ``.``, so those files are treated as missing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.ingest.large_files import LARGE_PATH
from starmart.operators.frames import union_all
from starmart.sources import filesystem
from starmart.sources.inputs import file_stream_reader

# Larger files are referenced by path, and the bronze job reads them in splits using the same parsing rules.
WHOLE_FILE_BYTES = 128 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST = r"^[^:]+:(?://[^/]*)?"


def read_landing_area(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read the files under ``path`` as a batch or stream of uploads. Each immediate subfolder is a bucket."""
    parts = F.split("relative_path", "/", 2)
    return _as_uploads(
        _read_files_recursively(spark, path, streaming).where(F.size(parts) == 2),
        parts[0],
        F.get(parts, 1),
    )


def read_bucket(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as the uploads of a single bucket named after the folder."""
    bucket_name = filesystem.qualify_path(spark, path).rpartition("/")[2]
    return _as_uploads(
        _read_files_recursively(spark, path), F.lit(bucket_name), F.col("relative_path")
    )


def _as_uploads(
    files: DataFrame, bucket_name: Column, object_name: Column
) -> DataFrame:
    return files.select(
        F.xxhash64(F.concat_ws("/", bucket_name, object_name)).alias("file_id"),
        bucket_name.alias("bucket_name"),
        object_name.alias("object_name"),
        F.col("modificationTime").alias("uploaded_at"),
        F.col("content").alias("file_bytes"),
        *([] if files.isStreaming else [LARGE_PATH]),
    )


def _read_files_recursively(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    reader = file_stream_reader(spark, _BINARY_FILE_SCHEMA) if streaming else spark.read
    scan_df = reader.format("binaryFile").option("recursiveFileLookup", True).load(path)
    root = filesystem.qualify_path(spark, path).rstrip("/") + "/"
    files = scan_df.withColumn("relative_path", F.substr("path", F.lit(len(root) + 1)))
    if streaming:
        return files

    # Spark lists empty files but returns no rows for them. Add them back so an older file is not selected instead.
    decoded_path = F.url_decode(
        F.replace(
            F.regexp_replace("uri", _SCHEME_AND_HOST, ""), F.lit("+"), F.lit("%2B")
        )
    )
    relative_path = F.substr(
        decoded_path, F.lit(len(re.sub(_SCHEME_AND_HOST, "", root)) + 1)
    )
    listed_files = filesystem.list_scan_files(scan_df).select(
        relative_path.alias("relative_path"), F.lit(b"").alias("content")
    )
    is_large = F.col("length") > WHOLE_FILE_BYTES
    large_files = (
        files.where(is_large).drop("content").withColumn(LARGE_PATH, F.col("path"))
    )
    return union_all(
        [
            files.where(~is_large),
            large_files,
            listed_files.join(files, "relative_path", "left_anti"),
        ]
    )
