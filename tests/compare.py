"""Assertion helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.sources.inputs import SCHEMAS
from starmart.specs import prepend_spec_ctes

# These columns vary between runs, so they are only checked to be non-null and constant across rows.
RUN_TIMESTAMP_COLUMNS = ("loaded_at", "created_at")


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query that can reference the input tables and the library's SQL specs."""
    return _connect_duckdb(data_dir).sql(prepend_spec_ctes(query)).to_arrow_table()


def to_comparable_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples in order, converting decimals to floats and timezone-aware timestamps to epoch seconds."""

    def normalize_value(value: object) -> object:
        if isinstance(value, datetime) and value.tzinfo:
            return value.timestamp()
        return float(value) if isinstance(value, Decimal) else value

    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *(
                map(normalize_value, column.to_pylist())
                for column in arrow_table.columns
            )
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance of 1e-12."""

    def sort_key(row: Sequence) -> tuple:
        return repr([v for v in row if not isinstance(v, float)]), [
            v for v in row if isinstance(v, float)
        ]

    def is_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12)
        return left == right

    rows = sorted(to_comparable_rows(actual), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    diffs = [
        (a, b)
        for a, b in zip(rows, expected_rows)
        if len(a) != len(b) or not all(map(is_equal, a, b))
    ]
    assert (
        len(rows) == len(expected_rows) and not diffs
    ), f"{len(rows)} rows for {len(expected_rows)}: {diffs[:3]}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the column names, types and rows match the ``run_sql`` result for ``query``."""
    assert_matches_standalone_sql(actual_df, data_dir, prepend_spec_ctes(query))


def assert_matches_standalone_sql(
    actual_df: DataFrame, data_dir: str, query: str
) -> None:
    """Assert that the column names, types and rows match a query that references only the input tables."""
    actual = actual_df.toArrow()
    expected = _connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    timestamp_cols = [
        name for name in RUN_TIMESTAMP_COLUMNS if name in actual.column_names
    ]
    for name in timestamp_cols:
        assert actual[name].null_count == 0 and len(actual[name].unique()) <= 1
    assert_same_rows(
        actual.drop_columns(timestamp_cols),
        to_comparable_rows(expected.drop_columns(timestamp_cols)),
    )
