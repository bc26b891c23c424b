"""Bronze, silver and gold jobs. Each reads only the previous layer's output and can run independently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.columns import AMOUNT
from starmart.functions.dates import parse_sale_date
from starmart.ingest.buckets import FAILED, BucketLoadResult, read_buckets
from starmart.ingest.typed_columns import extra_column_types, with_typed_extras
from starmart.operators.frames import cast_to_report_types, normalize_columns
from starmart.operators.profiling import NullCountObserver, amount_statistics
from starmart.plans import bronze as cleaning
from starmart.plans.gold import ALL_KPIS, CORE_KPIS, Kpi
from starmart.plans.intake_report import cleaning_counts
from starmart.plans.mart import SalesMart
from starmart.plans.silver import (
    StarSchema,
    build_star,
    build_fact_from_dimensions,
    log_key_collisions,
    read_star,
)
from starmart.session import default_settings, run_concurrently
from starmart.sources import filesystem
from starmart.sources.inputs import Extract
from starmart.sources.tables import (
    OnStoredCallback,
    Stored,
    Table,
    log_stored,
    read_consistent_snapshot,
    replace_tables,
    list_stored_tables,
)

log = logging.getLogger(__name__)

BRONZE_TABLES = ("sales_bronze", "channel_bronze")

# By default Spark splits a table into about one task per core, so a single extra task doubles the write time.
TASKS_PER_CORE = 4

Cleaner = Callable[[DataFrame], DataFrame]

_STATEMENTS_DIR = "_statements"


class NoLoadableInput(FileNotFoundError):
    """Raised when no bucket in a landing area can be loaded. Not retryable with the same files."""


def run_bronze(
    source: DataFrame | Extract,
    bronze: str,
    read_date: cleaning.DateParser = parse_sale_date,
    on_stored: OnStoredCallback = log_stored,
    *,
    typed: bool = False,
    may_start_empty: bool = False,
) -> list[Stored]:
    """Clean ``source`` and overwrite ``sales_bronze`` and ``channel_bronze`` at ``bronze``.

    The source is either a landing area (a DataFrame of uploads) or a single extract. Null rates before and
    after cleaning are logged. For a landing area, ``bucket_report_table`` lists the skipped buckets and
    ``cleaning_report_table`` holds cleaning metrics for the rest. With ``typed``, extra columns in its sales
    files are stored as separate columns with inferred types instead of a single string map.

    If no bucket loads, the job raises ``NoLoadableInput`` and leaves both tables unchanged. With
    ``may_start_empty``, it writes empty tables instead, provided the sales table does not exist yet.
    """
    if isinstance(source, Extract):
        raw = Extract(*map(normalize_columns, source))
        clean_sales = partial(cleaning.clean_sales, read_date=read_date)
        return _write_cleaned_tables(
            raw, clean_sales, cleaning.clean_channels, bronze, on_stored
        )

    load_result = _read_loadable_buckets(source, bronze, may_start_empty)
    extra_types = extra_column_types(load_result.blocks) if typed else None

    def clean_records(records: DataFrame, loaded_at: datetime) -> DataFrame:
        sales = cleaning.clean_sales_records(records, loaded_at, read_date)
        return with_typed_extras(sales, extra_types) if typed else sales

    write_tables = partial(
        _write_cleaned_tables,
        load_result.records(),
        clean_records,
        cleaning.clean_channel_records,
        bronze,
        on_stored,
    )
    return run_concurrently(
        source.sparkSession,
        write_tables,
        partial(_write_cleaning_report, load_result.blocks, bronze),
    )[0]


def bucket_report_table(spark: SparkSession, bronze: str) -> Table:
    """Return the table of bucket statuses and failure reasons, which ``run_bronze`` writes even if it fails."""
    return Table(spark, f"{bronze}/reports", "bucket_loads")


def cleaning_report_table(spark: SparkSession, bronze: str) -> Table:
    """Return the table where ``run_bronze`` writes the ``cleaning_counts`` of the loaded files."""
    return Table(spark, f"{bronze}/reports", "cleaning_counts")


def run_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    on_stored: OnStoredCallback = log_stored,
) -> list[Stored]:
    """Build the star schema from the two tables at ``bronze`` and overwrite its six tables at ``silver``.

    A missing bronze table or date column fails the job before anything is written. The fact table is written
    last. Until it completes, ``read_star`` and the registered tables return the previous run's snapshot.
    """
    sales, channels = read_consistent_snapshot(spark, bronze, BRONZE_TABLES)
    star = build_star(sales, channels)
    amount_metrics = Observation()

    def build_fact(dimensions: Mapping[str, DataFrame]) -> DataFrame:
        return build_fact_from_dimensions(sales, dimensions).observe(
            amount_metrics, *amount_statistics(AMOUNT)
        )

    with _sales_write_settings(spark):
        stored = replace_tables(
            silver, star.dimensions(), on_stored, lastly={"fact_sales": build_fact}
        )
    log.info(
        "fact_sales: %s",
        ", ".join(f"{name} {value}" for name, value in amount_metrics.get.items()),
    )
    log_key_collisions(StarSchema(*(table.read(spark) for table in stored)))
    return stored


def run_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    kpis: Mapping[str, Kpi] = CORE_KPIS,
    on_stored: OnStoredCallback = log_stored,
) -> list[Stored]:
    """Compute ``kpis`` from the latest complete snapshot at ``silver`` and overwrite their tables at ``gold``.

    Other built-in KPI tables and ``materialize_sql`` tables already at ``gold`` are also refreshed to avoid stale data.
    """
    existing_kpis = {
        table.name: ALL_KPIS[table.name]
        for table in list_stored_tables(spark, gold)
        if table.name in ALL_KPIS
    }
    star = read_star(spark, silver)
    mart = SalesMart.from_star(star)
    tables = {
        name: cast_to_report_types(kpi(mart))
        for name, kpi in {**existing_kpis, **kpis}.items()
    }
    for filename in filesystem.list_child_names(spark, f"{gold}/{_STATEMENTS_DIR}"):
        query = filesystem.read_text(spark, f"{gold}/{_STATEMENTS_DIR}/{filename}")
        tables[filename.removesuffix(".sql")] = _query_star(spark, star, query)
    return replace_tables(gold, tables, on_stored)


def materialize_sql(
    spark: SparkSession, silver: str, gold: str, name: str, query: str
) -> Stored:
    """Materialize a star schema query as the gold table ``name`` and save the SQL for ``run_gold`` to rerun.

    Reference tables by placeholder, as in ``{fact_sales}``, or by their registered names. Dimensions referenced
    by placeholder are deduplicated by key, so joining to them never duplicates sales.
    """
    if not name.isidentifier() or name in ALL_KPIS:
        raise ValueError(f"{name!r} is not a plain name, or is that of a built-in KPI")
    [stored] = replace_tables(
        gold, {name: _query_star(spark, read_star(spark, silver), query)}
    )
    filesystem.write_text(spark, f"{gold}/{_STATEMENTS_DIR}/{name}.sql", query)
    return stored


def _sales_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure sale-grain writes with enough partitions to use all cores and with INT64 timestamps."""
    settings = {
        "spark.sql.files.minPartitionNum": str(
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    return default_settings(spark, settings)


def _query_star(spark: SparkSession, star: StarSchema, query: str) -> DataFrame:
    return spark.sql(query, **star.with_unique_keys()._asdict())


def _read_loadable_buckets(
    uploads: DataFrame, bronze: str, may_start_empty: bool
) -> BucketLoadResult:
    spark = uploads.sparkSession
    load_result = read_buckets(uploads)
    observation = Observation()
    report = load_result.report.observe(
        observation, F.count_if(F.col("status") == FAILED).alias("n_failed")
    )
    stored = bucket_report_table(spark, bronze).replace(report)
    n_failed = observation.get["n_failed"]
    if n_failed:
        log.warning(
            "%d of %d buckets failed, see %s", n_failed, stored.n_rows, stored.path
        )
    if n_failed == stored.n_rows and (
        not may_start_empty or Table(spark, bronze, "sales_bronze").exists()
    ):
        raise NoLoadableInput(
            f"None of {stored.n_rows} buckets could be loaded, see {stored.path}"
        )
    return load_result


def _write_cleaned_tables(
    raw: Extract,
    clean_sales: Callable[..., DataFrame],
    clean_channels: Callable[..., DataFrame],
    bronze: str,
    on_stored: OnStoredCallback,
) -> list[Stored]:
    loaded_at = datetime.now(UTC)
    observers = {
        **_observe_cleaning_nulls(
            "sales", raw.sales, partial(clean_sales, loaded_at=loaded_at)
        ),
        **_observe_cleaning_nulls(
            "channel", raw.channels, partial(clean_channels, loaded_at=loaded_at)
        ),
    }
    with _sales_write_settings(raw.sales.sparkSession):
        stored = replace_tables(
            bronze, {name: observers[name].rows for name in BRONZE_TABLES}, on_stored
        )
    for name, observer in observers.items():
        log.info("%s: %s", name, observer.summary())
    return stored


def _write_cleaning_report(blocks: DataFrame, bronze: str) -> None:
    stored = cleaning_report_table(blocks.sparkSession, bronze).replace(
        cleaning_counts(blocks)
    )
    if log.isEnabledFor(logging.INFO):
        totals = (
            stored.read(blocks.sparkSession).groupBy("kind", "metric").sum("n_rows")
        )
        for kind, metric, n_rows in sorted(totals.collect()):
            log.info("%s files: %s %d", kind, metric, n_rows)


def _observe_cleaning_nulls(
    kind: str, raw: DataFrame, clean: Cleaner
) -> dict[str, NullCountObserver]:
    raw_observer = NullCountObserver(raw)
    return {
        f"{kind}_raw": raw_observer,
        f"{kind}_bronze": NullCountObserver(clean(raw_observer.rows)),
    }
