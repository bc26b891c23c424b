"""Audits of the cleaning step, and validation that quarantines invalid sales."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmart.columns import (
    CHANNEL,
    CHANNEL_COLUMNS,
    CODE,
    DATE,
    DISTRIBUTOR,
    N_SALES,
    SALE_DATE,
    VOLUME,
)
from starmart.functions.amounts import is_blank_amount
from starmart.functions.dates import or_default_date, parse_sale_date
from starmart.functions.free_dates import parse_free_form_date
from starmart.operators.frames import (
    any_not_null,
    drop_empty_rows,
    union_all,
    filter_without_pushdown,
)
from starmart.operators.profiling import profile_nulls
from starmart.operators.sampling import stratified_sample
from starmart.plans import bronze
from starmart.plans.bronze import BAD_AMOUNT, BAD_DATE
from starmart.plans.silver import dim_channel, with_channel_id
from starmart.sources.inputs import Extract
from starmart.sources.tables import Table, replace_tables

log = logging.getLogger(__name__)


class QuarantineResult(NamedTuple):
    """The stored valid and quarantined sales, and the violation count for each rule."""

    passed: DataFrame
    quarantined: DataFrame
    rule_counts: dict[str, int]


def compute_null_rates(extract: Extract) -> DataFrame:
    """Compute the null rate of each column that has nulls, for both inputs, before and after cleaning."""
    tables = {
        "sales_raw": extract.sales,
        "channel_raw": extract.channels,
        "sales_bronze": bronze.clean_sales(extract.sales),
        "channel_bronze": bronze.clean_channels(extract.channels),
    }
    return union_all(
        [
            profile_nulls(df).select(F.lit(name).alias("table_name"), "*")
            for name, df in tables.items()
        ]
    )


def audit_cleaning(extract: Extract) -> DataFrame:
    """Count the rows that cleaning drops, fills or defaults, in a single pass over each input."""
    is_non_empty = any_not_null(extract.sales.columns)
    is_invalid_amount = F.col(BAD_AMOUNT) & ~is_blank_amount(F.col(VOLUME))
    sales_metrics = {
        "rows_in": F.count("*"),
        "empty_rows_dropped": F.count_if(~is_non_empty),
        "rows_out": F.count_if(is_non_empty),
        **_fill_counts((SALE_DATE, *bronze.KEY_COLUMNS), is_non_empty),
        "invalid_amounts": F.count_if(is_invalid_amount),
        "defaulted_dates": F.count_if(is_non_empty & F.col(BAD_DATE)),
    }
    channel_input_count = F.zeroifnull(F.sum("count"))
    channel_metrics = {
        "rows_in": channel_input_count,
        "duplicates_removed": channel_input_count - F.count("*"),
        "rows_out": F.count("*"),
        **_fill_counts(CHANNEL_COLUMNS, F.lit(True)),
    }
    return _compute_metrics(
        "sales_raw", bronze.parse_date_and_amount(extract.sales), sales_metrics
    ).unionByName(
        _compute_metrics(
            "channel_raw",
            extract.channels.groupBy(*extract.channels.columns).count(),
            channel_metrics,
        )
    )


def validate_and_quarantine_sales(extract: Extract, location: str) -> QuarantineResult:
    """Clean and write the valid sales, and quarantine the rest as raw rows with their failure ``reasons``."""
    rules = {
        "bad_date": F.col(BAD_DATE),
        "bad_amount": F.col(BAD_AMOUNT),
        "no_code": F.isnull(CODE),
        "no_distributor": F.isnull(DISTRIBUTOR),
        "no_channel": F.isnull(CHANNEL),
        "unlisted_channel": F.isnotnull(CHANNEL) & F.isnull("channel_id"),
    }
    sales = with_channel_id(
        bronze.parse_date_and_amount(drop_empty_rows(extract.sales)),
        dim_channel(extract.channels),
    )
    validated = sales.withColumn(
        "reasons",
        F.concat_ws(
            ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
        ),
    )
    valid_sales = filter_without_pushdown(validated, F.col("reasons") == "")
    rule_counts = Observation()
    invalid_sales = filter_without_pushdown(validated, F.col("reasons") != "").observe(
        rule_counts,
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items()),
    )
    tables = {
        "sales_passed": bronze.add_audit_columns(
            valid_sales.drop(SALE_DATE, BAD_DATE, BAD_AMOUNT, "channel_id", "reasons"),
            "sales_raw",
        ),
        "sales_quarantine": invalid_sales.select(*extract.sales.columns, "reasons"),
    }
    replace_tables(location, tables)
    log.info("Sales that broke each rule: %s", rule_counts.get)
    return QuarantineResult(
        *(Table(extract.sales.sparkSession, location, name).read() for name in tables),
        rule_counts.get,
    )


def sample_for_audit(sales: DataFrame, one_in_n: int = 100, seed: int = 0) -> DataFrame:
    """Return a reproducible sample of parsed sales, stratified by distributor, with both raw and cleaned values."""
    raw_values = sales.select(
        F.col(DISTRIBUTOR).alias("distributor"), CODE, SALE_DATE, VOLUME
    )
    return bronze.parse_date_and_amount(
        stratified_sample(raw_values, "distributor", one_in_n, seed)
    ).drop(BAD_DATE, BAD_AMOUNT)


def compare_date_parsers(sales: DataFrame) -> DataFrame:
    """Return each raw date string with its sales count, its ``strict_date`` and the lenient parser's ``date``.

    ``outcome`` is ``standard`` if the strict parser succeeds, ``recovered`` if only the lenient parser
    does, and ``unreadable`` if both fall back to the default date.
    """
    date_counts = sales.groupBy(SALE_DATE).agg(F.count("*").alias(N_SALES))
    parsed_dates = date_counts.withColumns(
        {
            "strict_date": parse_sale_date(F.col(SALE_DATE)),
            DATE: parse_free_form_date(F.col(SALE_DATE)),
        }
    )
    outcome = F.when(F.isnotnull("strict_date"), "standard").when(
        F.isnotnull(DATE), "recovered"
    )
    return parsed_dates.withColumns(
        {
            "strict_date": or_default_date(F.col("strict_date")),
            DATE: or_default_date(F.col(DATE)),
            "outcome": outcome.otherwise("unreadable"),
        }
    )


def _fill_counts(columns: Sequence[str], row_filter: Column) -> dict[str, Column]:
    return {
        f"filled_{name}": F.count_if(F.isnull(name) & row_filter) for name in columns
    }


def _compute_metrics(
    table_name: str, df: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    wide_metrics = df.agg(*(metric.alias(name) for name, metric in metrics.items()))
    return wide_metrics.unpivot(
        F.col("rows_in").alias("n_input"), list(metrics), "metric", "n_rows"
    ).select(
        F.lit(table_name).alias("table_name"),
        "metric",
        "n_rows",
        F.try_divide(F.col("n_rows") * 100, "n_input").alias("pct_of_input"),
    )
