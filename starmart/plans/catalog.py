"""Publish the star schema in its documented public form and register its tables for SQL access."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.columns import AMOUNT, DATE, DISTRIBUTOR, TRADE_GROUP
from starmart.functions.dates import day_id
from starmart.operators.copies import number_duplicates
from starmart.operators.frames import cast_to_report_types, run_timestamp
from starmart.operators.tasks import small_tasks
from starmart.plans.silver import StarSchema, log_key_collisions
from starmart.sources.tables import Stored, publish, replace_tables
from starmart.sources.views import Publication

TABLE_DESCRIPTIONS = {
    "sales_bronze": "Sales as reported, with keys filled and dates and amounts parsed.",
    "channel_bronze": "The channel lookup as reported, without repeats and nulls.",
    "dim_brand": "Products, one row per product code.",
    "dim_distributor": "Distributors, one row per name as reported.",
    "dim_region": "The regions in which distributors sell.",
    "dim_channel": "The sales channels of the lookup.",
    "dim_date": "The calendar, for the dates with sales.",
    "fact_sales": "Sales, one row per reported line, repeats included.",
    "sales_top3_tradegroups_by_region": "The three best-selling channels of each distributor.",
    "sales_by_brand_month": "Monthly sales of each brand.",
    "lowest_brand_by_region": "The worst-selling brand of each distributor.",
    "sales_market_share_by_region": "The share of each brand in the sales of each distributor.",
    "sales_growth_monthly_by_brand": "Month-on-month growth of each brand.",
    "sales_channel_mix_over_time": "The share of each channel in the sales of each month.",
    "distributor_portfolio_diversity": "Breadth and concentration of what each distributor sells.",
}

COLUMN_DESCRIPTIONS = {
    "sale_id": "Unique key of the sale, the same whenever the same sales are loaded.",
    "brand_id": "Key of dim_brand, a hash of the product code.",
    "brand_name": "The first word of the product name.",
    "distributor_id": "Key of dim_distributor, a hash of the name.",
    "distributor_name": "The distributor as it spells itself in the sales.",
    "region_id": "Key of dim_region, a hash of the name.",
    "region_name": "The region; null for sales that state none.",
    "channel_id": "Key of dim_channel, a hash of the name; null on a sale in an unlisted channel.",
    "channel_group": "The trade group that the channel belongs to.",
    "date_id": "Key of dim_date, the day as YYYYMMDD; 20000101 stands for an unreadable date.",
    "year": "Calendar year.",
    "month": "Calendar month, 1 to 12.",
    "day": "Day of the month.",
    AMOUNT: "Value of the sale in US dollars; 0 where it was unreadable.",
    "created_at": "When the member was written.",
    "loaded_at": "When the sale was loaded.",
}


def to_catalog_schema(
    star: StarSchema, published_at: datetime | None = None
) -> StarSchema:
    """Convert to the catalog schema: readable column names, a daily date dimension and a unique key per sale."""
    star = star.with_unique_keys()
    run_ts = run_timestamp(published_at)
    day = F.col(DATE).cast("date")
    days = star.dim_date.select(
        day_id(day).alias("date_id"), "year", "month", F.dayofmonth(day).alias("day")
    )
    sales = star.fact_sales.select(
        "brand_id",
        "distributor_id",
        "region_id",
        "channel_id",
        day_id(day).alias("date_id"),
        AMOUNT,
    )
    # Column values plus ``copy_no`` identify a sale regardless of row order. Only ``channel_id`` can be null.
    sale_id = F.md5(F.concat_ws("|", *sales.columns, "copy_no"))
    return StarSchema(
        star.dim_brand.select(
            "brand_id", F.col("brand").alias("brand_name"), run_ts.alias("created_at")
        ),
        star.dim_distributor.withColumnRenamed(DISTRIBUTOR, "distributor_name"),
        star.dim_region.select("region_id", "region_name"),
        star.dim_channel.select(
            "channel_id", F.col(TRADE_GROUP).alias("channel_group")
        ),
        cast_to_report_types(days.distinct()),
        number_duplicates(sales).select(
            sale_id.alias("sale_id"), *sales.columns, run_ts.alias("loaded_at")
        ),
    )


def publish_star(star: StarSchema, location: str) -> list[Stored]:
    """Write the fact and dimension tables in the catalog schema, with table and column descriptions.

    Descriptions are stored in each table's Parquet schema as ``comment`` and ``table_comment`` metadata on every
    column, and are also listed in the ``data_dictionary`` table.
    """
    log_key_collisions(star)
    tables = {
        name: _with_descriptions(name, df)
        for name, df in to_catalog_schema(star)._asdict().items()
    }
    with small_tasks(star.fact_sales):
        return replace_tables(
            location, tables | {"data_dictionary": _build_data_dictionary(tables)}
        )


def register_tables(spark: SparkSession, location: str, database: str) -> None:
    """Register the tables at ``location`` as ``database.name``, with any available descriptions.

    This only needs to run once: later writes refresh their table's catalog entry and register new tables.
    """
    publish(
        spark, location, Publication(database, TABLE_DESCRIPTIONS, COLUMN_DESCRIPTIONS)
    )


def _with_descriptions(table_name: str, df: DataFrame) -> DataFrame:
    table_metadata = {"table_comment": TABLE_DESCRIPTIONS[table_name]}
    for name in df.columns:
        df = df.withMetadata(
            name, {"comment": COLUMN_DESCRIPTIONS[name]} | table_metadata
        )
    return df


def _build_data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    entries = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(TABLE_DESCRIPTIONS[name]).alias("table_description"),
            F.lit(column).alias("column_name"),
            F.lit(COLUMN_DESCRIPTIONS[column]).alias("column_description"),
        )
        for name, df in tables.items()
        for column in df.columns
    ]
    return tables["fact_sales"].sparkSession.tvf.inline(F.array(*entries))
