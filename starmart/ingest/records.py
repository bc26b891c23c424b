"""Parse the raw bytes of files with varying layouts into a single table of records.

Sales files are tab-separated UTF-16 and channel files are comma-separated UTF-8. Unreadable files are
flagged and do not block the remaining files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.columns import (
    CHANNEL,
    CHANNEL_COLUMNS,
    CODE,
    DISTRIBUTOR,
    HAS_REGION,
    PRODUCT_NAME,
    SALE_DATE,
    VOLUME,
)
from starmart.functions import delimited
from starmart.functions.headers import normalized_name, resolve_role_expressions
from starmart.ingest.routing import CHANNEL_FILE, SALES_FILE, raw_files
from starmart.operators.frames import filter_without_pushdown
from starmart.operators.skew import estimate_plan_bytes, repartition_for_fanout

SEPARATORS = {SALES_FILE: "\t", CHANNEL_FILE: ","}

# The columns that a sales file is expected to have under exactly these names.
REQUIRED_SALES_COLUMNS = (CODE, PRODUCT_NAME, DISTRIBUTOR, CHANNEL)
_SALES_FIELDS = (SALE_DATE, *REQUIRED_SALES_COLUMNS, "region", VOLUME)

# Map column (normalised name to value) holding any additional columns in a file's header.
EXTRA_COLUMNS = "extra_columns"

# Sales files above this size are repartitioned in blocks of BLOCK_LINES lines. Others are parsed without a shuffle.
SHARED_FILE_BYTES = 16 * 2**20
BLOCK_LINES = 2_000


def decode_bytes(data: Column) -> Column:
    """Decode bytes using the encoding for the row's file ``kind``; return null if they are malformed."""
    return F.when(_is_sales(), delimited.try_decode_utf16(data)).otherwise(
        delimited.try_decode_utf8(data)
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add ``raw_header`` and ``header``, the original and normalised column names from the first line of ``text``.

    Also adds ``problem``: ``bad_encoding``, ``bad_header``, or null for a readable file.
    """
    header = F.col("header")
    is_bad_header = F.array_contains(header, "") | (
        F.size(F.array_distinct(header)) < F.size(header)
    )
    return (
        files.withColumn("line", delimited.first_line(F.col("text")))
        .withColumn("raw_header", _fields(F.col("line")))
        .withColumn("header", F.transform("raw_header", normalized_name))
        .withColumn(
            "problem",
            F.when(F.isnull("text"), "bad_encoding").when(is_bad_header, "bad_header"),
        )
        .drop("line")
    )


def open_files(uploads: DataFrame, kind: str | None = None) -> DataFrame:
    """Return sales and channel files with their ``text``, ``n_bytes`` and header, optionally filtered by ``kind``."""
    data = F.col("file_bytes")
    content_cols = decode_bytes(data).alias("text"), F.length(data).alias("n_bytes")
    return with_header(
        raw_files(uploads, kind).select("file_id", "bucket_name", "kind", *content_cols)
    )


def read_blocks(uploads: DataFrame, kind: str | None = None) -> DataFrame:
    """Split each file from ``open_files`` into blocks of lines. An unreadable file has one row with a null ``block``.

    Only the blocks of large sales files are shuffled, to parse them in parallel. The exception is an input of at
    most ``SHARED_FILE_BYTES``, which is repartitioned in full because it has too few splits to use all cores.
    """
    lines = F.col("lines")
    starts = F.sequence(F.lit(1), F.array_size(lines), F.lit(BLOCK_LINES))
    slices = F.transform(starts, lambda start: F.slice(lines, start, BLOCK_LINES))
    blocks = (
        open_files(uploads, kind)
        .withColumn(
            "lines", F.when(F.isnull("problem"), F.split("text", delimited.LINE_END))
        )
        .select("*", F.posexplode_outer(slices).alias("block_no", "block"))
        .drop("text", "lines", "raw_header")
    )
    if estimate_plan_bytes(uploads) <= SHARED_FILE_BYTES:
        return repartition_for_fanout(blocks.drop("n_bytes"), "file_id", "block_no")
    is_large = _is_sales() & (F.zeroifnull("n_bytes") > SHARED_FILE_BYTES)
    return (
        blocks.where(~is_large)
        .union(repartition_for_fanout(blocks.where(is_large), "file_id", "block_no"))
        .drop("n_bytes")
    )


def file_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line, with ``line_no``, ``line``, ``fields`` and the file-level columns.

    The header is line 1. An unreadable file yields a single line 0 with null text.
    """
    line_no = F.zeroifnull(
        F.col("block_no").cast("long") * BLOCK_LINES + F.col("offset") + 1
    )
    return (
        blocks.select("*", F.posexplode_outer("block").alias("offset", "line"))
        .withColumns({"line_no": line_no, "fields": _fields(F.col("line"))})
        .drop("block", "block_no", "offset")
    )


def mark_records(lines: DataFrame) -> DataFrame:
    """Add ``values`` (the fields with missing-value markers replaced by null) and the ``is_record`` flag.

    Headers, empty lines, lines with more fields than their header and all-null sales lines
    are not records.
    """
    is_data_line = (
        (F.col("line_no") > 1)
        & (F.col("line") != "")
        & (F.size("fields") <= F.size("header"))
    )
    return lines.withColumn(
        "values", F.transform("fields", delimited.null_if_missing)
    ).withColumn(
        "is_record", is_data_line & (~_is_sales() | F.exists("values", F.isnotnull))
    )


def lines_as_sales(blocks: DataFrame) -> DataFrame:
    """Return all lines, flagged by ``mark_records``, with the ``sales_records`` columns resolved from the header."""
    roles = resolve_role_expressions(F.col("header"))
    names = [
        roles["date"],
        *(F.lit(name.upper()) for name in REQUIRED_SALES_COLUMNS),
        roles["region"],
        roles["volume"],
    ]
    return _project_fields(
        blocks.withColumn(HAS_REGION, roles["region"].isNotNull()),
        dict(zip(_SALES_FIELDS, names)),
    )


def sales_records(blocks: DataFrame) -> DataFrame:
    """Return the records of all readable sales files in a common schema, without trimming or parsing values."""
    return _select_records(
        lines_as_sales(blocks.where(_is_sales())), *_SALES_FIELDS, HAS_REGION
    )


def channel_records(blocks: DataFrame) -> DataFrame:
    """Return the records of all readable channel files in a common schema, including all-null records."""
    column_mapping = {name: F.lit(name.upper()) for name in CHANNEL_COLUMNS}
    return _select_records(
        _project_fields(blocks.where(~_is_sales()), column_mapping), *column_mapping
    )


def _select_records(lines: DataFrame, *columns: str) -> DataFrame:
    return filter_without_pushdown(lines, F.col("is_record")).select(
        "file_id", "bucket_name", *columns, EXTRA_COLUMNS
    )


def _project_fields(
    blocks: DataFrame, column_mapping: Mapping[str, Column]
) -> DataFrame:
    """Return lines with one column per entry of ``column_mapping``, which maps output names to header names.

    Field positions are resolved once per block. A value is null if the header lacks the name or the line is too short.
    """

    def get_position(name: Column) -> Column:
        return (F.array_position("header", name) - 1).cast("int")

    def get_value(index: Column) -> Column:
        return F.get("values", index)

    indexed_blocks = (
        blocks.withColumn(
            "wanted_at", F.transform(F.array(*column_mapping.values()), get_position)
        )
        .withColumn(
            "extra", F.array_except("header", F.array(*column_mapping.values()))
        )
        .withColumn("extra_at", F.transform("extra", get_position))
    )
    return (
        mark_records(file_lines(indexed_blocks))
        .withColumns(
            {
                name: get_value(F.col("wanted_at")[index])
                for index, name in enumerate(column_mapping)
            }
        )
        .withColumn(
            EXTRA_COLUMNS,
            F.map_from_arrays("extra", F.transform("extra_at", get_value)),
        )
    )


def _is_sales() -> Column:
    return F.col("kind") == SALES_FILE


def _fields(line: Column) -> Column:
    sales, channel = (
        delimited.split_fields(line, SEPARATORS[kind])
        for kind in (SALES_FILE, CHANNEL_FILE)
    )
    return F.when(_is_sales(), sales).otherwise(channel)
