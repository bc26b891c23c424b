"""Bronze layer: clean raw rows without dropping any sales.

Duplicate sales and extra columns are preserved. Unparseable values are replaced with defaults; the audits in
``starmart.quality`` report how often. Cleaning sales is a filter and a projection, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.columns import (
    AMOUNT,
    CHANNEL,
    CHANNEL_COLUMNS,
    CODE,
    DATE,
    DISTRIBUTOR,
    UNKNOWN,
)
from starmart.functions.amounts import MONEY, parse_amount
from starmart.functions.dates import is_dated, or_default_date, parse_sale_date
from starmart.functions.headers import resolve_roles
from starmart.ingest.records import EXTRA_COLUMNS
from starmart.operators.frames import (
    drop_empty_rows,
    fill_nulls,
    normalize_columns,
    run_timestamp,
    filter_without_pushdown,
)

KEY_COLUMNS = (CODE, DISTRIBUTOR, CHANNEL)

# Flag columns: true where a null or unparseable value was replaced with the default date or a zero amount.
BAD_DATE = "bad_date"
BAD_AMOUNT = "bad_amount"

DateParser = Callable[[Column], Column]


def parse_date_and_amount(
    df: DataFrame, read_date: DateParser = parse_sale_date
) -> DataFrame:
    """Add parsed ``date`` and ``usd_volume`` columns with flags for defaulted values, keeping all other columns.

    Source columns are resolved by name. If one is missing, neither its parsed column nor its flag is added.
    """
    roles = resolve_roles(df.columns)
    parsed_columns = {}
    if roles.date:
        date = read_date(F.col(roles.date).cast("string"))
        parsed_columns |= {DATE: or_default_date(date), BAD_DATE: F.isnull(date)}
    if roles.volume:
        amount = parse_amount(F.col(roles.volume).cast("string"))
        parsed_columns |= {
            AMOUNT: F.coalesce(amount, F.lit(0).cast(MONEY)),
            BAD_AMOUNT: F.isnull(amount),
        }
    return df.withColumns(parsed_columns)


def fill_null_keys(df: DataFrame) -> DataFrame:
    """Fill null product codes, distributors and channels with ``UNKNOWN``."""
    return fill_nulls(df, UNKNOWN, KEY_COLUMNS)


def parse_sales(raw: DataFrame, metadata_columns: Sequence[str] = ()) -> DataFrame:
    """Parse non-empty raw rows as sales, adding cleaned values and their flags alongside the raw text.

    ``metadata_columns``, such as a line ID, are ignored when checking whether a row is empty.
    """
    return parse_date_and_amount(
        fill_null_keys(drop_empty_rows(raw, ignoring=metadata_columns))
    )


def dated_sales(sales: DataFrame) -> DataFrame:
    """Filter out sales with the default date, for reports that need real dates."""
    return filter_without_pushdown(sales, is_dated(F.col(DATE)))


def clean_sales(
    raw: DataFrame,
    loaded_at: datetime | None = None,
    read_date: DateParser = parse_sale_date,
) -> DataFrame:
    """Build the bronze sales table from a raw extract, normalizing its column names."""
    return clean_sales_records(
        drop_empty_rows(normalize_columns(raw)), loaded_at, read_date
    )


def clean_sales_records(
    records: DataFrame,
    loaded_at: datetime | None = None,
    read_date: DateParser = parse_sale_date,
) -> DataFrame:
    """Build the bronze sales table from non-empty rows with normalized column names. ``date`` replaces the raw date."""
    raw_date_col = resolve_roles(records.columns).date
    sales = parse_date_and_amount(fill_null_keys(records), read_date)
    columns = [DATE if name == raw_date_col else name for name in sales.columns]
    output_columns = [
        name for name in dict.fromkeys(columns) if name not in (BAD_DATE, BAD_AMOUNT)
    ]
    return add_audit_columns(sales.select(*output_columns), "sales_raw", loaded_at)


def clean_channels(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Build the bronze channel table. Nulls are filled after deduplication, which may introduce new duplicates."""
    return add_audit_columns(
        fill_nulls(normalize_columns(raw).distinct(), UNKNOWN), "channel_raw", loaded_at
    )


def clean_channel_records(
    records: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Clean records from multiple files like ``clean_channels``, deduplicating within each file."""
    # Spark cannot compare maps, so convert the extra columns to an array of entries for ``distinct``.
    deduplicated = records.withColumn(
        EXTRA_COLUMNS, F.map_entries(EXTRA_COLUMNS)
    ).distinct()
    extras = F.transform_values(
        F.map_from_entries(EXTRA_COLUMNS), lambda _, v: F.coalesce(v, F.lit(UNKNOWN))
    )
    filled = fill_nulls(deduplicated, UNKNOWN, CHANNEL_COLUMNS).withColumn(
        EXTRA_COLUMNS, extras
    )
    return add_audit_columns(filled, "channel_raw", loaded_at)


def add_audit_columns(
    df: DataFrame, source: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the ``loaded_at`` and ``source_file`` audit columns."""
    return df.withColumns(
        {"loaded_at": run_timestamp(loaded_at), "source_file": F.lit(source)}
    )
