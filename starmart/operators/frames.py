"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from starmart.functions.headers import normalize_name

_REPORT_TYPES = {DecimalType: "double", IntegerType: "bigint"}


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Normalise and lowercase all column names. Raise ``ValueError`` if any become empty or duplicated."""
    names = [normalize_name(name).lower() for name in rows.columns]
    name_counts = Counter(names)
    invalid_columns = [
        raw
        for raw, name in zip(rows.columns, names)
        if not name or name_counts[name] > 1
    ]
    if invalid_columns:
        raise ValueError(
            f"These columns have an empty or repeated normalised name: {invalid_columns}"
        )
    return rows.toDF(*names)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def any_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when at least one of ``columns`` is not null."""
    return reduce(or_, map(F.isnotnull, columns))


def drop_empty_rows(rows: DataFrame, ignoring: Sequence[str] = ()) -> DataFrame:
    """Drop rows in which all columns are null, excluding the columns in ``ignoring`` from the check."""
    return rows.where(
        any_not_null([name for name in rows.columns if name not in ignoring])
    )


def fill_nulls(
    rows: DataFrame, fill_value: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast ``columns`` (default: all) to string and replace nulls with ``fill_value``. Missing columns are ignored."""
    names = [name for name in rows.columns if columns is None or name in columns]
    return rows.withColumns(
        {
            name: F.coalesce(F.col(name).cast("string"), F.lit(fill_value))
            for name in names
        }
    )


def run_timestamp(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a literal, since ``current_timestamp`` changes with every action."""
    return F.lit(timestamp or datetime.now(UTC))


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so that expensive columns are evaluated only once.

    Catalyst pushes an ordinary filter below the projection and inlines the expression, such as a parser, for each
    reference to its column. Exploding a one-element or null array keeps the same rows and is not pushed down.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def cast_to_report_types(rows: DataFrame) -> DataFrame:
    """Cast columns to the types that dashboards expect: decimal to double and int to bigint."""
    return rows.withColumns(
        {
            field.name: F.col(field.name).cast(_REPORT_TYPES[type(field.dataType)])
            for field in rows.schema
            if type(field.dataType) in _REPORT_TYPES
        }
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The result keeps the left side's join keys."""
    aliases = {key: unique_column_name(left, f"_right_{key}") for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
