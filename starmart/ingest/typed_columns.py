"""Infer column types from all values, and cast the extra columns of uploaded files to those types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import DECIMAL_NUMBER
from starmart.ingest.records import EXTRA_COLUMNS, lines_as_sales
from starmart.ingest.routing import SALES_FILE
from starmart.operators.frames import unique_column_name

TYPES = ("bigint", "double", "boolean", "string")

_INTEGER = r"^ *[+-]?[0-9]{1,18} *\z"
_BOOLEAN = r"^ *(?i:true|false) *\z"
# Column metadata key that marks an extra column and stores its normalised name.
_SOURCE_NAME = "source_name"


def inferred_type(value: Column, is_record: Column) -> Column:
    """Build an aggregate that infers the narrowest of ``TYPES`` for ``value``, which must be null on non-record rows.

    An integer column with nulls is inferred as double, and a column without records as string.
    """

    def all_match(pattern: str) -> Column:
        return F.count_if(~value.rlike(pattern)) == 0

    return (
        F.when(F.count_if(is_record) == 0, "string")
        .when((F.count(value) == F.count_if(is_record)) & all_match(_INTEGER), "bigint")
        .when(all_match(DECIMAL_NUMBER), "double")
        .when(all_match(_BOOLEAN), "boolean")
        .otherwise("string")
    )


def extra_column_types(blocks: DataFrame) -> dict[str, str]:
    """Infer each extra column's type across the sales files that contain it. Collects one row per column name."""
    lines = lines_as_sales(blocks.where(F.col("kind") == SALES_FILE))
    cells = lines.select("is_record", F.explode(EXTRA_COLUMNS).alias("name", "value"))
    is_record = F.col("is_record")
    types = cells.groupBy("name").agg(
        inferred_type(F.when(is_record, F.col("value")), is_record)
    )
    return dict(sorted(types.collect()))


def with_typed_extras(sales: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Expand the extra-columns map into typed columns with lowercase names. Conflicting names get a ``_`` prefix."""

    def cast_extra_column(name: str) -> Column:
        raw_value = F.col(EXTRA_COLUMNS)[name]
        value = (
            raw_value
            if types[name] == "string"
            else F.trim(raw_value).cast(types[name])
        )
        return value.alias(
            unique_column_name(sales, name.lower()), metadata={_SOURCE_NAME: name}
        )

    return sales.select("*", *map(cast_extra_column, types)).drop(EXTRA_COLUMNS)


def typed_extra_values(sales: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each sale's non-null extras into rows of ``column_name``, ``stored_type`` and a ``*_value`` per type."""

    def build_entry(name: str | None, stored_type: str, value: Column) -> Column:
        values = [
            (value if dtype == stored_type else F.lit(None))
            .cast(dtype)
            .alias(f"{dtype}_value")
            for dtype in TYPES
        ]
        metadata_cols = F.lit(name).cast("string").alias("column_name"), F.lit(
            stored_type
        ).alias("stored_type")
        return F.when(value.isNotNull(), F.struct(*metadata_cols, *values))

    extras = [field for field in sales.schema if _SOURCE_NAME in field.metadata]
    entries = [
        build_entry(f.metadata[_SOURCE_NAME], f.dataType.simpleString(), F.col(f.name))
        for f in extras
    ]
    return sales.select(
        *id_cols,
        F.inline(
            F.array_compact(F.array(*entries, build_entry(None, "string", F.lit(None))))
        ),
    )
