"""Read files too large for one task in byte-range splits, producing the same block format as other uploads.

Spark's text source is only used to split the bytes on line feeds. Decoding, header and field parsing come from
``starmart.ingest.records``, so a file's size does not affect its rows or its bucket's status.
"""

from __future__ import annotations

import codecs
import re

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.ingest.records import decode_bytes, with_header
from starmart.ingest.routing import SALES_FILE, raw_files
from starmart.sources import filesystem

# Column that holds a large upload's path instead of its contents.
LARGE_PATH = "large_path"

# Line feed bytes for each UTF-16 byte-order mark (BOM).
_LINE_FEEDS = {codecs.BOM_UTF16_LE: "\n\0", codecs.BOM_UTF16_BE: "\0\n"}


def without_large_files(uploads: DataFrame) -> DataFrame:
    """Return the uploads whose contents are stored inline."""
    return (
        uploads.where(F.isnull(LARGE_PATH))
        if LARGE_PATH in uploads.columns
        else uploads
    )


def large_file_blocks(uploads: DataFrame) -> list[DataFrame]:
    """Return a DataFrame of blocks for each large upload.

    Collecting the file names to the driver is safe because there are fewer files than read tasks.
    """
    if LARGE_PATH not in uploads.columns:
        return []
    files = raw_files(uploads.where(F.isnotnull(LARGE_PATH))).select(
        "file_id", "bucket_name", "kind", LARGE_PATH
    )
    return [_read_file_blocks(uploads.sparkSession, file) for file in files.collect()]


def _read_file_blocks(spark: SparkSession, file: Row) -> DataFrame:
    """Read one block per line. Only the header is block 0, and undecodable lines are flagged in ``problem``."""
    is_sales = file.kind == SALES_FILE
    bom = (
        filesystem.read_leading_bytes(spark, file[LARGE_PATH], 2)
        if is_sales
        else codecs.BOM_UTF8
    )
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file[LARGE_PATH])
    # The low 33 bits of this ID are the row index within a partition, and the file's first split starts a partition.
    is_header = (F.col("_metadata.file_block_start") == 0) & (
        F.monotonically_increasing_id() % 2**33 == 0
    )
    raw_lines = spark.read.text(
        escaped_path, lineSep=_LINE_FEEDS.get(bom, "\n")
    ).select(
        F.lit(file.file_id).cast("long").alias("file_id"),
        F.lit(file.bucket_name).alias("bucket_name"),
        F.lit(file.kind).alias("kind"),
        F.col("value").cast("binary").alias("data"),
        (~is_header).cast("int").alias("block_no"),
    )
    lines = raw_lines.withColumn(
        "text",
        _decode_line(F.when(F.col("block_no") > 0, F.lit(bom)).otherwise(F.lit(b""))),
    )
    header_row = (
        with_header(lines.where(F.col("block_no") == 0))
        .select("header", "problem")
        .first()
    )
    problem = F.when(F.isnull("text"), "bad_encoding").otherwise(
        F.lit(header_row.problem).cast("string")
    )
    header = F.lit(header_row.header).cast("array<string>")
    return lines.withColumns(
        {"header": header, "problem": problem, "block": F.array("text")}
    ).drop("data", "text")


def _decode_line(bom: Column) -> Column:
    return F.regexp_replace(decode_bytes(F.concat(bom, "data")), r"\r\z", "")
