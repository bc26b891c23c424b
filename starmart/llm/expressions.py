"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import unique_column_name


def with_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the struct ``result`` as columns, computing it once."""
    temp_col = unique_column_name(df, "result")
    temp_df = df.withColumn(temp_col, result)
    return temp_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def valid_text(column: str) -> Column:
    """Make text safe to decode in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column))


def text_digest(column: str) -> Column:
    """Return a 128-bit digest to shuffle in place of the full text. Null is hashed as the empty string."""
    return F.unhex(F.md5(text_or_empty(column)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indexes(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` (exclusive), which is empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def running_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums by doubling strides; appending to an array would take quadratic time."""

    def add_stride(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return let(
            stride,
            lambda offset: F.transform(
                sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - offset))
            ),
        )

    return let(
        numbers,
        lambda values: F.aggregate(
            indexes(F.length(F.bin(F.size(values)))), values, add_stride
        ),
    )


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of structs with ``start`` and ``end``.

    Once both arrays are sorted, a gap occurs exactly where a start is greater than the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.sort_array(starts),
        lambda starts: let(F.sort_array(ends), lambda ends: merge_sorted(starts, ends)),
    )
