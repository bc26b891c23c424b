"""Assortment analysis: ABC classification, product co-occurrence, distributor similarity and brand coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import AREA, CODE, TOTAL, UNKNOWN, ZONE
from starmart.functions.amounts import ratio
from starmart.operators.cooccurrence import find_frequent_pairs
from starmart.operators.ranking import running_total
from starmart.operators.set_similarity import find_most_similar_sets
from starmart.operators.skew import tiled_join
from starmart.plans.mart import SalesMart
from starmart.sources.scratch import stage

# Upper bounds of classes A and B, as cumulative percentages of total sales.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

MIN_SHARED_BASKETS = 3
N_PEERS = 3

_BASKET_KEY = ["distributor", "channel", "day"]


def product_abc_classes(mart: SalesMart) -> DataFrame:
    """Rank products with positive total sales and classify each by the cumulative share of higher-ranked products."""
    products = mart.totals(CODE).where(F.col(TOTAL) > 0).select(CODE, TOTAL)
    cumulative_total = F.col("running_total")
    grand_total = F.col("grand_total")
    scaled_preceding_total = (cumulative_total - F.col(TOTAL)) * 100
    abc_class = (
        F.when(scaled_preceding_total < grand_total * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_total < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return running_total(products, [F.desc(TOTAL), CODE], F.col(TOTAL)).select(
        CODE,
        TOTAL,
        "position",
        ratio(cumulative_total, grand_total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def products_sold_together(
    mart: SalesMart, min_shared: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_shared`` baskets, with their lift.

    A basket is the set of products sold by one distributor through one channel on one day.
    """
    sales = _known(mart.dated().sales, "distributor", "channel", CODE)
    basket_items = stage(sales.select(*_BASKET_KEY, CODE).distinct())
    n_baskets = basket_items.select(F.count_distinct(*_BASKET_KEY)).scalar()
    support = basket_items.groupBy(CODE).count()
    lift = (
        F.col("n_both").cast("double")
        * n_baskets
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return (
        find_frequent_pairs(basket_items, _BASKET_KEY, CODE, min_shared)
        .withColumnsRenamed({"item_a": "code_a", "item_b": "code_b"})
        .join(support.toDF("code_a", "n_a"), "code_a")
        .join(support.toDF("code_b", "n_b"), "code_b")
        .select("code_a", "code_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )


def similar_distributors(mart: SalesMart, n_peers: int = N_PEERS) -> DataFrame:
    """Return each distributor's most similar peers per zone, ranked by overlap of the products sold in that zone."""
    sales = _known(mart.sales, "distributor", CODE).where(F.isnotnull(ZONE))
    portfolios = sales.select(ZONE, "distributor", CODE).toDF("scope", "owner", "item")
    return find_most_similar_sets(portfolios, n_peers).withColumnsRenamed(
        {"scope": "zone", "owner": "distributor"}
    )


def brand_coverage_gaps(mart: SalesMart) -> DataFrame:
    """Find brands a distributor has never sold anywhere but at least half the distributors in its area sell there.

    Only these common brands are joined to an area's distributors. The join therefore emits at most twice as
    many rows as there are (area, distributor, brand) combinations with sales, so it is linear in its input.
    """
    totals = mart.totals(AREA, "distributor", "brand_name").withColumnRenamed(
        AREA, "area"
    )
    brand_sales = stage(
        _known(totals, "distributor", "brand_name").where(F.isnotnull("area"))
    )
    area_distributors = brand_sales.select("area", "distributor").distinct()
    area_counts = area_distributors.groupBy("area").agg(
        F.count("*").alias("n_distributors")
    )
    common_brands = (
        brand_sales.groupBy("area", "brand_name")
        .agg(F.count("*").alias("n_sellers"), F.sum(TOTAL).alias("area_brand_usd"))
        .join(area_counts, "area")
        .where(F.col("n_sellers") * 2 >= F.col("n_distributors"))
    )
    return (
        tiled_join(
            common_brands,
            area_distributors.join(area_counts, "area"),
            ["area"],
            size="n_distributors",
            salt="distributor",
        )
        .join(brand_sales, ["distributor", "brand_name"], "left_anti")
        .select(
            "area",
            "distributor",
            "brand_name",
            "n_sellers",
            "n_distributors",
            "area_brand_usd",
        )
    )


def _known(df: DataFrame, *columns: str) -> DataFrame:
    for name in columns:
        df = df.where(F.col(name) != UNKNOWN)
    return df
