"""Per-file cleaning metrics for the bronze job: dropped rows, filled keys, invalid amounts and defaulted dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.columns import VOLUME
from starmart.functions.amounts import is_blank_amount
from starmart.ingest.records import lines_as_sales
from starmart.ingest.routing import SALES_FILE
from starmart.plans.bronze import (
    BAD_AMOUNT,
    BAD_DATE,
    KEY_COLUMNS,
    parse_date_and_amount,
)

_FILE_KEYS = ["kind", "bucket_name"]


def cleaning_counts(blocks: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and ``pct_of_input`` per file ``kind``, bucket and ``metric``, including zero counts.

    ``rows_in`` counts non-empty lines after the header. Each is dropped (too many fields, or no values) or counted in
    ``rows_out``. The remaining metrics count subsets of ``rows_out``, with one ``nulls_NAME`` per header column.
    """
    is_header = F.col("line_no") == 1
    is_record = F.col("is_record")
    has_extra_fields = F.size("fields") > F.size("header")
    is_data_line = ~is_header & (F.col("line") != "")
    defaulted_conditions = {
        **{f"filled_{name}": F.isnull(name) for name in KEY_COLUMNS},
        "invalid_amounts": F.col(BAD_AMOUNT) & ~is_blank_amount(F.col(VOLUME)),
        "defaulted_dates": F.col(BAD_DATE),
    }
    conditions = {
        "rows_in": is_data_line,
        "overlong_rows_dropped": has_extra_fields,
        "empty_rows_dropped": is_data_line & ~has_extra_fields & ~is_record,
        "rows_out": is_record,
        **{
            name: is_record & condition
            for name, condition in defaulted_conditions.items()
        },
    }
    # Pre-aggregate lines by their set of null columns. The header line lists every column, so each gets a metric.
    null_columns = F.filter(
        "header", lambda _, index: is_header | F.isnull(F.get("values", index))
    ).alias("nulls")
    null_pattern_counts = (
        parse_date_and_amount(lines_as_sales(blocks))
        .groupBy(*_FILE_KEYS, null_columns)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    metrics = F.map_from_arrays(
        F.concat(
            F.lit(list(conditions)),
            F.transform("nulls", lambda name: F.concat(F.lit("nulls_"), name)),
        ),
        F.concat(F.array(*conditions), F.array_repeat("rows_out", F.size("nulls"))),
    )
    counts = (
        null_pattern_counts.repartition(*_FILE_KEYS)
        .select(*_FILE_KEYS, F.explode(metrics).alias("metric", "n_rows"))
        .where(
            (F.col("kind") == SALES_FILE) | ~F.col("metric").isin(*defaulted_conditions)
        )
        .groupBy(*_FILE_KEYS, "metric")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    rows_in = F.max(F.when(F.col("metric") == "rows_in", F.col("n_rows"))).over(
        Window.partitionBy(*_FILE_KEYS)
    )
    return counts.withColumn(
        "pct_of_input", F.try_divide(F.col("n_rows") * 100, rows_in)
    )
