"""Rollup and cube subtotals. Sales are pre-aggregated to the finest grain, so only the aggregates fan out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import AREA, CODE, N_SALES, TOTAL, UNKNOWN, ZONE
from starmart.operators.tasks import stage_in_small_tasks
from starmart.plans.mart import SalesMart, summed_totals

HIERARCHY = ("zone", "area", "distributor")
DASHBOARD_FILTERS = ("year", "brand_name", "trade_group", "trade_type")


def org_rollup(mart: SalesMart) -> DataFrame:
    """Roll up sales and distinct product counts by ``level``: 0 grand total, 1 zone, 2 area, 3 distributor."""
    product_totals = (
        mart.totals(ZONE, AREA, "distributor", CODE)
        .withColumnsRenamed({ZONE: "zone", AREA: "area"})
        .fillna(UNKNOWN, ["zone", "area"])
    )
    subtotals = product_totals.rollup(*HIERARCHY).agg(
        (len(HIERARCHY) - F.bit_count(F.grouping_id())).alias("level"),
        F.count_distinct(CODE).alias("n_products"),
        *summed_totals(),
    )
    return subtotals.select("level", *HIERARCHY, N_SALES, "n_products", TOTAL)


def dashboard_cube(mart: SalesMart) -> DataFrame:
    """Return sales and distinct distributor counts per dashboard filter combination. Null means "not filtered"."""
    base_totals = mart.totals(*DASHBOARD_FILTERS, "distributor")
    # The cube expands each row 16x. Co-locating a distributor's rows lets partial aggregation merge them pre-shuffle.
    cube = (
        base_totals.hint("rebalance", "distributor")
        .cube(*DASHBOARD_FILTERS)
        .agg(F.count_distinct("distributor").alias("n_distributors"), *summed_totals())
    )
    return stage_in_small_tasks(
        cube.select(*DASHBOARD_FILTERS, N_SALES, "n_distributors", TOTAL)
    )
