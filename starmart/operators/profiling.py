"""Null rates and value statistics, computed as DataFrames or collected as observed metrics during a write."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column containing nulls, with its null count and percentage, in a single scan."""
    counts = df.agg(F.count("*").alias("_rows"), *_null_counts(df))
    return (
        counts.unpivot("_rows", df.columns, "column_name", "n_nulls")
        .where(F.col("n_nulls") > 0)
        .select(
            "column_name",
            F.col("_rows").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            "n_nulls",
            (F.col("n_nulls") * 100 / F.col("_rows")).alias("null_pct"),
        )
    )


def amount_statistics(column: str) -> list[Column]:
    """Return the ``n_rows``, ``min_usd``, ``max_usd`` and ``mean_usd`` aggregates for an amount column."""
    return [
        F.count("*").alias("n_rows"),
        F.min(column).alias("min_usd"),
        F.max(column).alias("max_usd"),
        F.try_divide(F.sum(column).cast("double"), F.count(column)).alias("mean_usd"),
    ]


class NullCountObserver:
    """Collects null counts during the first action on its ``rows`` attribute, without an extra scan."""

    def __init__(self, df: DataFrame) -> None:
        self._observation = Observation()
        # Avoid ``count_if``: Spark would add a flag per column to every row, then copy the row again to drop them.
        non_null_counts = [F.count(name).alias(name) for name in df.columns]
        self.rows = df.observe(
            self._observation, F.count("*").alias("_rows"), *non_null_counts
        )

    def summary(self) -> str:
        """Format the row count, column count and null percentages as one line. Blocks until the action finishes."""
        try:
            metrics = dict(self._observation.get)
        except Py4JJavaError:
            # Adaptive query execution prunes empty stages, along with their observed metrics.
            return "no rows measured"
        n_rows = metrics.pop("_rows")
        null_counts = {name: n_rows - count for name, count in metrics.items()}
        rates = ", ".join(
            f"{name} {count / n_rows:.2%}"
            for name, count in null_counts.items()
            if count
        )
        return (
            f"{n_rows} rows, {len(self.rows.columns)} columns, nulls: {rates or 'none'}"
        )


def _null_counts(df: DataFrame) -> list[Column]:
    return [F.count_if(F.isnull(name)).alias(name) for name in df.columns]
