"""Schema profiling for uploaded files: headers, column types and malformed input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.headers import resolve_role_expressions
from starmart.ingest.records import (
    REQUIRED_SALES_COLUMNS,
    file_lines,
    mark_records,
    open_files,
    read_blocks,
)
from starmart.ingest.routing import SALES_FILE
from starmart.ingest.typed_columns import inferred_type
from starmart.operators.frames import filter_without_pushdown


def header_names(uploads: DataFrame) -> DataFrame:
    """List the header fields of each decodable file with their normalised names and validation status."""
    clean_name = F.col("clean_name")
    n_occurrences = F.size("header") - F.size(F.array_remove("header", clean_name))
    status = (
        F.when(clean_name == "", "empty_name")
        .when(n_occurrences > 1, "duplicate_name")
        .otherwise("ok")
    )
    fields = open_files(uploads).select(
        "file_id",
        "header",
        F.posexplode(F.arrays_zip("raw_header", "header")).alias("index", "names"),
    )
    return fields.withColumn("clean_name", F.col("names.header")).select(
        "file_id",
        (F.col("index") + 1).alias("position"),
        F.col("names.raw_header").alias("raw_name"),
        "clean_name",
        status.alias("status"),
    )


def column_roles(uploads: DataFrame) -> DataFrame:
    """Return each readable sales file's date, amount and region columns, and any missing required columns."""
    header = F.col("header")
    required_columns = F.lit([name.upper() for name in REQUIRED_SALES_COLUMNS])
    return filter_without_pushdown(
        open_files(uploads, SALES_FILE), F.isnull("problem")
    ).select(
        "file_id",
        *(
            name.alias(f"{role}_column")
            for role, name in resolve_role_expressions(header).items()
        ),
        F.array_join(F.array_except(required_columns, header), ",").alias(
            "missing_columns"
        ),
    )


def distinct_layouts(uploads: DataFrame) -> DataFrame:
    """Count readable files and their buckets by ``kind`` and normalised header."""
    files = filter_without_pushdown(open_files(uploads), F.isnull("problem"))
    return files.groupBy("kind", F.array_join("header", ",").alias("layout")).agg(
        F.count("*").alias("n_files"),
        F.count_distinct("bucket_name").alias("n_buckets"),
        F.min("file_id").alias("example_file_id"),
    )


def column_types(uploads: DataFrame) -> DataFrame:
    """Return the ``inferred_type`` of every column in each readable sales file."""
    is_record = F.col("is_record")
    value = F.col("value")
    # Keep the header line, with null values, so that files with no records are still reported.
    cells = (
        mark_records(file_lines(read_blocks(uploads, SALES_FILE)))
        .select(
            "file_id",
            "is_record",
            "values",
            F.posexplode(F.when(F.isnull("problem"), F.col("header"))),
        )
        .withColumn("value", F.when(is_record, F.get("values", "pos")))
    )
    n_records = F.count_if(is_record)
    n_values = F.count(value)
    return cells.groupBy("file_id", F.col("col").alias("column_name")).agg(
        inferred_type(value, is_record).alias("inferred_type"),
        n_values.alias("n_values"),
        (n_records - n_values).alias("n_nulls"),
    )


def find_malformed_input(uploads: DataFrame) -> DataFrame:
    """Find unreadable files (reported as line 0) and non-empty lines whose field count differs from the header's."""
    field_count_diff = F.size("fields") - F.size("header")
    mismatch_reason = F.when(field_count_diff > 0, "too_many_fields").when(
        field_count_diff < 0, "too_few_fields"
    )
    checked_lines = file_lines(read_blocks(uploads)).select(
        "file_id",
        "line_no",
        F.coalesce("problem", F.when(F.col("line") != "", mismatch_reason)).alias(
            "reason"
        ),
        F.col("line").alias("line_text"),
    )
    return filter_without_pushdown(checked_lines, F.isnotnull("reason"))
