"""Gold layer: KPI tables.

Output column names match the dashboards: ``region`` holds the distributor, and ``trade_group`` in the
top-three table holds the channel. Window functions run over aggregated totals, so a partition has at most
one row per brand, channel or month.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.columns import CODE, TOTAL
from starmart.functions.amounts import growth, ratio, to_cents
from starmart.functions.dates import month_index
from starmart.functions.members import region_key
from starmart.operators.ranking import first_per_group, top_n_per_group
from starmart.plans.mart import SalesMart

Kpi = Callable[[SalesMart], DataFrame]

TOP_N = 3


def best_sellers(
    totals: DataFrame, group_col: str, item_col: str, n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` items by total sales in each group, breaking ties by ascending name."""
    return top_n_per_group(totals, [group_col], [F.desc(TOTAL), item_col], n)


def top_channels_by_distributor(mart: SalesMart) -> DataFrame:
    """Return each distributor's three best-selling channels among those in the channel lookup."""
    top_channels = best_sellers(
        mart.listed_totals("distributor", "channel"), "distributor", "channel"
    )
    return top_channels.orderBy("distributor", "position").select(
        _region_column(), F.col("channel").alias("trade_group"), TOTAL
    )


def top_trade_groups_by_zone(mart: SalesMart) -> DataFrame:
    """Return the three best-selling trade groups per zone (``region_name``), for channels in the lookup."""
    top_groups = best_sellers(
        mart.listed_totals("region_name", "trade_group"), "region_name", "trade_group"
    )
    region_id = region_key(F.col("region_name")).alias("region_id")
    return top_groups.select(region_id, "region_name", "trade_group", "position", TOTAL)


def sales_by_brand_month(mart: SalesMart) -> DataFrame:
    """Compute monthly sales per brand, rounded to cents. Months without sales are omitted."""
    keys = ["brand_name", "year", "month"]
    return mart.totals(*keys).select(*keys, to_cents(TOTAL).alias(TOTAL)).orderBy(*keys)


def lowest_brand_by_distributor(mart: SalesMart) -> DataFrame:
    """Return each distributor's lowest-selling brand among those it sold."""
    lowest_brands = first_per_group(
        mart.totals("distributor", "brand_name"), ["distributor"], [TOTAL, "brand_name"]
    )
    return lowest_brands.select(_region_column(), "brand_name", TOTAL).orderBy("region")


def market_share_by_distributor(mart: SalesMart) -> DataFrame:
    """Compute each brand's share of each distributor's sales."""
    totals = mart.totals("distributor", "brand_name")
    return totals.select(
        _region_column(),
        "brand_name",
        TOTAL,
        _share_of_group_total(["distributor"]).alias("market_share"),
    )


def monthly_growth_by_brand(mart: SalesMart) -> DataFrame:
    """Compute month-over-month growth per brand. Growth is undefined if the previous calendar month had no sales."""
    window = Window.partitionBy("brand_name").orderBy(
        month_index(F.col("year"), F.col("month"))
    )
    prev_month_sales = F.max(TOTAL).over(window.rangeBetween(-1, -1))
    return (
        mart.totals("brand_name", "year", "month")
        .select(
            "brand_name",
            "year",
            "month",
            TOTAL,
            prev_month_sales.alias("prev_sales_usd"),
        )
        .withColumn("growth", growth(F.col(TOTAL), F.col("prev_sales_usd")))
    )


def channel_mix_by_month(mart: SalesMart) -> DataFrame:
    """Compute each channel's share of monthly sales, counting only channels in the lookup."""
    totals = mart.listed_totals("year", "month", "channel")
    return totals.select(
        "year",
        "month",
        "channel",
        TOTAL,
        _share_of_group_total(["year", "month"]).alias("channel_share"),
    )


def portfolio_diversity(mart: SalesMart) -> DataFrame:
    """Compute each distributor's product, brand and flavor counts and its Herfindahl index (HHI) over brands."""
    grouping_sets = [["distributor", "brand_name"], ["distributor", "flavor"]]
    brands_and_flavors = (
        mart.totals("distributor", CODE, "brand_name", "flavor")
        .groupingSets(grouping_sets, "distributor", "brand_name", "flavor")
        .agg(F.count("*").alias("n_products"), F.sum(TOTAL).alias(TOTAL))
    )
    is_brand = F.isnotnull("brand_name")
    brand_total = F.when(is_brand, F.col(TOTAL))
    return brands_and_flavors.groupBy("distributor").agg(
        F.sum(F.when(is_brand, F.col("n_products"))).alias("n_products"),
        F.count("brand_name").alias("n_brands"),
        F.count("flavor").alias("n_flavors"),
        ratio(F.sum(F.pow(brand_total, 2)), F.pow(F.sum(brand_total), 2)).alias(
            "brand_hhi"
        ),
    )


# The gold job writes CORE_KPIS by default; ALL_KPIS lists every table it supports.
CORE_KPIS: dict[str, Kpi] = {
    "sales_top3_tradegroups_by_region": top_channels_by_distributor,
    "sales_by_brand_month": sales_by_brand_month,
    "lowest_brand_by_region": lowest_brand_by_distributor,
}
ALL_KPIS: dict[str, Kpi] = CORE_KPIS | {
    "sales_market_share_by_region": market_share_by_distributor,
    "sales_growth_monthly_by_brand": monthly_growth_by_brand,
    "sales_channel_mix_over_time": channel_mix_by_month,
    "distributor_portfolio_diversity": portfolio_diversity,
}

# KPIs can also be defined in Spark SQL over the stored star schema and run with ``materialize_sql``.
REGION_WEEKDAY_SQL = """
    SELECT region_name, weekday, sum(n_sales) AS n_sales, CAST(sum(total) AS DOUBLE) AS total_sales_usd
    FROM (SELECT region_id, date, count(*) AS n_sales, sum(usd_volume) AS total FROM {fact_sales} GROUP BY ALL)
    JOIN {dim_region} USING (region_id)
    JOIN {dim_date} USING (date)
    GROUP BY ALL
"""
TRADE_GROUP_SQL = """
    SELECT trade_group_desc, CAST(sum(total) AS DOUBLE) AS total_sales_usd
    FROM (SELECT channel_id, sum(usd_volume) AS total FROM {fact_sales} GROUP BY ALL)
    JOIN {dim_channel} USING (channel_id)
    GROUP BY ALL
"""


def _region_column() -> Column:
    return F.col("distributor").alias("region")


def _share_of_group_total(keys: Sequence[str]) -> Column:
    return ratio(F.col(TOTAL), F.sum(TOTAL).over(Window.partitionBy(*keys)))
