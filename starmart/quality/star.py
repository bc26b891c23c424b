"""Star schema integrity checks and cross-layer reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.columns import AMOUNT, CHANNEL, CODE, DATE, DISTRIBUTOR, TOTAL
from starmart.functions.amounts import sum_if
from starmart.functions.members import region_key, surrogate_key
from starmart.operators.frames import union_all
from starmart.operators.profiling import amount_statistics
from starmart.operators.ranking import add_global_row_number
from starmart.plans.silver import DIMENSION_KEYS, StarSchema, resolve_region_columns
from starmart.plans.warehouse import Warehouse

PREVIEW_PRODUCTS = 5


def summarize_amounts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and the minimum, maximum and mean amount of each named table."""
    return union_all(
        [
            df.agg(F.lit(name).alias("table_name"), *amount_statistics(AMOUNT))
            for name, df in tables.items()
        ]
    )


def compute_key_usage_from_sales(
    sales: DataFrame, channel_dim: DataFrame, incremental_sales: DataFrame | None = None
) -> DataFrame:
    """Return the ``compute_key_usage`` result for parsed ``sales`` and ``channel_dim`` without building the star schema.

    Sales are counted by natural key in a single pass, and only the dimension members are hashed.
    ``incremental_sales`` count as fact rows but add no dimension members.
    """
    natural_keys = dict(
        zip(DIMENSION_KEYS, (CODE, DISTRIBUTOR, "region_name", CHANNEL, DATE))
    )
    key_dfs = [
        df.select(
            CODE,
            DISTRIBUTOR,
            resolve_region_columns(df)[0],
            CHANNEL,
            DATE,
            F.lit(df is sales).alias("adds_member"),
        )
        for df in (sales, incremental_sales)
        if df is not None
    ]
    key_counts = _count_by_dimension(
        union_all(key_dfs), natural_keys, F.bool_or("adds_member").alias("is_member")
    )
    channel_keys = channel_dim.select(
        F.lit("dim_channel").alias("dimension"),
        F.col(CHANNEL).alias("key"),
        "channel_id",
    )
    key = (
        F.when(_is_dimension("dim_date"), F.col("key"))
        .when(_is_dimension("dim_channel"), F.col("channel_id"))
        .when(_is_dimension("dim_region"), region_key(F.col("key")))
        .otherwise(surrogate_key(F.col("key")))
    )
    n_members = (F.col("is_member") & ~_is_dimension("dim_channel")).cast("int")
    sales_key_usage = key_counts.join(
        channel_keys, ["dimension", "key"], "left"
    ).withColumns({"key": key, "n_members": n_members})
    return _sum_key_usage(
        [sales_key_usage, _select_member_keys("dim_channel", channel_dim)]
    )


def compute_key_usage(star: StarSchema) -> DataFrame:
    """Compute ``n_members`` and ``n_sales`` per ``dimension`` and ``key``, scanning the fact table once."""
    member_keys = [
        _select_member_keys(name, df) for name, df in star.dimensions().items()
    ]
    return _sum_key_usage(
        [_count_by_dimension(star.fact_sales, DIMENSION_KEYS), *member_keys]
    )


def compute_cardinalities(key_usage: DataFrame) -> DataFrame:
    """Count the rows per table and the referenced keys per dimension from ``compute_key_usage`` output."""
    is_referenced = F.isnotnull("key") & (F.col("n_sales") > 0)
    rows = [
        (
            F.lit(name),
            sum_if(_is_dimension(name), "n_members"),
            F.count_if(_is_dimension(name) & is_referenced),
        )
        for name in DIMENSION_KEYS
    ]
    rows.append(
        (
            F.lit("fact_sales"),
            sum_if(_is_dimension("dim_date"), "n_sales"),
            F.lit(None).cast("long"),
        )
    )
    return _build_summary_table(key_usage, ["table_name", "n_rows", "n_used"], rows)


def count_key_violations(key_usage: DataFrame) -> DataFrame:
    """Count null or duplicate dimension keys and null or orphaned foreign keys from ``compute_key_usage`` output."""
    is_null_key = F.isnull("key")
    n_members = F.col("n_members")
    rows = []
    for dimension, key_column in DIMENSION_KEYS.items():
        rules = [
            (dimension, "null_key", is_null_key, "n_members"),
            (dimension, "duplicate_key", ~is_null_key & (n_members > 1), "n_surplus"),
            ("fact_sales", "null_key", is_null_key, "n_sales"),
            ("fact_sales", "orphan", ~is_null_key & (n_members == 0), "n_sales"),
        ]
        rows += [
            (
                F.lit(table),
                F.lit(key_column),
                F.lit(rule),
                sum_if(_is_dimension(dimension) & is_violated, count_column),
            )
            for table, rule, is_violated, count_column in rules
        ]
    key_usage = key_usage.withColumn("n_surplus", n_members - 1)
    return _build_summary_table(
        key_usage, ["table_name", "column_name", "rule", "violations"], rows
    )


def preview_members(products: DataFrame, regions: DataFrame) -> DataFrame:
    """Preview the first products by code and all regions by name, numbering each list from 1."""
    product_details = products.select(
        CODE, F.concat_ws(" ", "brand", "flavor").alias("detail")
    )
    first_products = (
        product_details.orderBy(CODE)
        .limit(PREVIEW_PRODUCTS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(F.col(CODE).alias("member"), "detail"))
            ).alias("members")
        )
        .select(F.posexplode("members").alias("index", "entry"))
        .select(
            F.lit("dim_brand").alias("dimension"),
            (F.col("index") + 1).alias("position"),
            "entry.*",
        )
    )
    all_regions = add_global_row_number(
        regions, [F.asc_nulls_last("region_name")]
    ).select(F.lit("dim_region"), "position", "region_name", "region_code")
    return first_products.union(all_regions)


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Compare monthly row counts and amounts across the stored layers, including the portion in unlisted channels.

    A month missing from a layer is reported as 0 for that layer, so it stays visible instead of being lost in a join.
    """
    month_keys = [F.year(DATE).alias("year"), F.month(DATE).alias("month")]
    is_unlisted = F.isnull("channel_id")
    bronze = warehouse.read("bronze", "sales_bronze")
    fact = warehouse.read("silver", "fact_sales")
    bronze_totals = bronze.groupBy(*month_keys).agg(
        F.count("*").alias("bronze_rows"), F.sum(AMOUNT).alias("bronze_usd")
    )
    fact_totals = fact.groupBy(*month_keys).agg(
        F.count("*").alias("fact_rows"),
        F.sum(AMOUNT).alias("fact_usd"),
        F.count_if(is_unlisted).alias("unlisted_rows"),
        sum_if(is_unlisted, AMOUNT).alias("unlisted_usd"),
    )
    gold_totals = warehouse.read("gold", "sales_by_brand_month").select(
        "year", "month", F.col(TOTAL).cast("decimal(38,2)").alias("gold_usd")
    )
    layer_totals = union_all([bronze_totals, fact_totals, gold_totals])
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in layer_totals.drop("year", "month").columns
    ]
    return layer_totals.groupBy("year", "month").agg(*sums)


def _count_by_dimension(
    sales: DataFrame, dimension_keys: Mapping[str, str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_sales`` and ``extra_aggs`` per ``dimension`` and key value, which is cast to a string ``key``."""
    keys = list(dimension_keys.values())
    dimension = F.coalesce(
        *(F.when(F.grouping(key) == 0, name) for name, key in dimension_keys.items())
    )
    return (
        sales.groupingSets([[key] for key in keys], *keys)
        .agg(dimension.alias("dimension"), F.count("*").alias("n_sales"), *extra_aggs)
        .withColumn("key", F.coalesce(*(F.col(key).cast("string") for key in keys)))
        .drop(*keys)
    )


def _select_member_keys(dimension: str, members: DataFrame) -> DataFrame:
    key = F.col(DIMENSION_KEYS[dimension]).cast("string")
    return members.select(
        F.lit(dimension).alias("dimension"),
        key.alias("key"),
        F.lit(1).alias("n_members"),
    )


def _sum_key_usage(partial_counts: Sequence[DataFrame]) -> DataFrame:
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in ("n_members", "n_sales"))
    return union_all(partial_counts).groupBy("dimension", "key").agg(*sums)


def _is_dimension(dimension: str) -> Column:
    return F.col("dimension") == dimension


def _build_summary_table(
    df: DataFrame, column_names: Sequence[str], rows: Sequence[Sequence[Column]]
) -> DataFrame:
    """Build a table from fixed rows of aggregate expressions over ``df``. All rows appear even if ``df`` is empty."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in zip(column_names, row)))
        for row in rows
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
