"""Orchestrate the bronze, silver and gold layers under a single root directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.columns import AMOUNT, TOTAL
from starmart.functions.dates import month_label, parse_sale_date
from starmart.operators.frames import union_all
from starmart.plans.bronze import DateParser
from starmart.plans.catalog import publish_star, register_tables
from starmart.plans.gold import CORE_KPIS, Kpi
from starmart.plans.jobs import (
    NoLoadableInput,
    materialize_sql,
    run_bronze,
    run_gold,
    run_silver,
)
from starmart.plans.silver import read_star
from starmart.sources.inputs import Extract
from starmart.sources.tables import (
    OnStoredCallback,
    Stored,
    Table,
    log_stored,
    list_stored_tables,
)

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
# Directory for the consumer-facing star schema, once it has been published.
CATALOG = "catalog"


class LayerAttempt(NamedTuple):
    """The result of one attempt to run a layer. ``error`` is None on success."""

    layer: str
    error: Exception | None


@dataclass(frozen=True)
class Warehouse:
    """A warehouse stored in the ``bronze``, ``silver`` and ``gold`` directories under ``root``."""

    spark: SparkSession
    root: str

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def read(self, layer: str, name: str) -> DataFrame:
        return Table(self.spark, self.location(layer), name).read()

    def refresh(
        self,
        source: DataFrame | Extract,
        *,
        kpis: Mapping[str, Kpi] = CORE_KPIS,
        read_date: DateParser = parse_sale_date,
        typed: bool = False,
        may_start_empty: bool = False,
        retries: int = 1,
        on_stored: OnStoredCallback = log_stored,
    ) -> list[LayerAttempt]:
        """Run a full refresh, layer by layer, from ``source`` (a DataFrame of uploads or an extract).

        Each layer overwrites all its tables from stored input, so a partial run can be retried without
        cleanup. Once ``retries`` is exhausted, the error is raised and downstream layers keep their existing
        tables. A landing area with no loadable bucket raises ``NoLoadableInput`` without retrying and leaves
        the layer tables unchanged. See ``run_bronze`` for ``typed`` and ``may_start_empty``.
        """
        bronze, silver, gold = map(self.location, LAYERS)
        jobs = {
            "bronze": partial(
                run_bronze,
                source,
                bronze,
                read_date,
                on_stored,
                typed=typed,
                may_start_empty=may_start_empty,
            ),
            "silver": partial(run_silver, self.spark, bronze, silver, on_stored),
            "gold": partial(run_gold, self.spark, silver, gold, kpis, on_stored),
        }
        if list_stored_tables(self.spark, self.location(CATALOG)):
            jobs[CATALOG] = self._store_catalog
        return [
            attempt
            for layer, job in jobs.items()
            for attempt in _run_layer(layer, job, retries)
        ]

    def name_tables(self, database: str) -> None:
        """Register every layer's tables as ``database.table``. Later runs keep the registrations up to date."""
        for layer in LAYERS:
            register_tables(self.spark, self.location(layer), database)

    def publish_catalog(self, database: str) -> None:
        """Write the catalog star schema and register it and the gold tables in ``database``. Refreshes update both."""
        self._store_catalog()
        for layer in (CATALOG, "gold"):
            register_tables(self.spark, self.location(layer), database)

    def define_table(self, name: str, query: str) -> Stored:
        """Create a gold table from a SQL query over the star schema. It is rebuilt on every refresh."""
        return materialize_sql(
            self.spark, self.location("silver"), self.location("gold"), name, query
        )

    def inventory(self) -> DataFrame:
        """List every stored table with its row count and, if it has an amount column, its total."""
        tables = [
            (layer, table)
            for layer in LAYERS
            for table in list_stored_tables(self.spark, self.location(layer))
        ]
        empty_df = _summarize_table("", "", self.spark.range(0)).limit(0)
        return union_all(
            [
                empty_df,
                *(
                    _summarize_table(layer, table.name, table.read())
                    for layer, table in tables
                ),
            ]
        )

    def core_kpi_rows(self) -> DataFrame:
        """Union the three core KPI tables into rows of ``table_name``, ``group_name``, ``item`` and total."""
        label_columns: dict[str, tuple[str, Column]] = {
            "sales_top3_tradegroups_by_region": ("region", F.col("trade_group")),
            "sales_by_brand_month": (
                "brand_name",
                month_label(F.col("year"), F.col("month")),
            ),
            "lowest_brand_by_region": ("region", F.col("brand_name")),
        }
        return union_all(
            [
                self.read("gold", name).select(
                    F.lit(name).alias("table_name"),
                    F.col(group).alias("group_name"),
                    item.alias("item"),
                    TOTAL,
                )
                for name, (group, item) in label_columns.items()
            ]
        )

    def _store_catalog(self) -> None:
        publish_star(
            read_star(self.spark, self.location("silver")), self.location(CATALOG)
        )


def _run_layer(
    layer: str, job: Callable[[], object], retries: int
) -> list[LayerAttempt]:
    attempts: list[LayerAttempt] = []
    while True:
        try:
            job()
        except Exception as error:
            attempts.append(LayerAttempt(layer, error))
            log.error(
                "The %s layer failed on attempt %d of %d: %s",
                layer,
                len(attempts),
                retries + 1,
                error,
            )
            if len(attempts) > retries or isinstance(error, NoLoadableInput):
                raise
        else:
            return [*attempts, LayerAttempt(layer, None)]


def _summarize_table(layer: str, table_name: str, df: DataFrame) -> DataFrame:
    amount = next(
        (F.col(name) for name in (AMOUNT, TOTAL) if name in df.columns), F.lit(None)
    )
    return df.agg(
        F.lit(layer).alias("layer"),
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.sum(amount.cast("decimal(38,6)")).alias("total_usd"),
    )
