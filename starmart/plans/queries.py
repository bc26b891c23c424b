"""Entry points for building layer tables, computing KPIs and running jobs on a directory of input tables.

Each job writes its tables under ``location`` (a scratch directory by default) and returns the stored data.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.changes.channels import get_latest_snapshot
from starmart.columns import (
    AMOUNT,
    CHANNEL,
    CODE,
    DATE,
    DISTRIBUTOR,
    PRODUCT_NAME,
    TOTAL,
    TRADE_GROUP,
)
from starmart.ingest.routing import SALES_FILE
from starmart.ingest.typed_columns import typed_extra_values
from starmart.operators.frames import cast_to_report_types, union_all
from starmart.plans import bronze, catalog, gold, jobs, silver
from starmart.plans.loading import load_mart, load_sales, load_star
from starmart.plans.warehouse import Warehouse
from starmart.sources.inputs import Extract, feed_as_extract, read_extract, read_input
from starmart.sources.scratch import create_scratch_location
from starmart.sources.tables import Table


def sales_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales extract: drop empty rows, fill null keys, parse values and add audit columns."""
    return cast_to_report_types(
        bronze.clean_sales(read_input(spark, data_dir, "sales_raw"))
    )


def channel_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the channel lookup: drop exact duplicates, fill nulls and add audit columns."""
    return bronze.clean_channels(read_input(spark, data_dir, "channel_raw"))


def dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product code with its surrogate key, brand and flavor."""
    return silver.dim_brand(load_sales(spark, data_dir))


def dim_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distributor with its surrogate key."""
    return silver.dim_distributor(load_sales(spark, data_dir))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per region with its surrogate key and short code."""
    return silver.dim_region(load_sales(spark, data_dir))


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per channel in the lookup with its surrogate key, trade group and trade type."""
    return silver.dim_channel(read_input(spark, data_dir, "channel_raw"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct sale timestamp with its calendar attributes."""
    return silver.dim_date(load_sales(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale with its product, distributor, channel and region foreign keys."""
    return cast_to_report_types(
        silver.fact_sales(load_sales(spark, data_dir), dim_channel(spark, data_dir))
    )


def sales_top_three_tradegroups_by_region(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the top three channels by sales for each distributor."""
    return cast_to_report_types(
        gold.top_channels_by_distributor(load_mart(spark, data_dir, with_channels=True))
    )


def sales_by_brand_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of each brand."""
    return cast_to_report_types(gold.sales_by_brand_month(load_mart(spark, data_dir)))


def lowest_brand_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-selling brand for each distributor."""
    return cast_to_report_types(
        gold.lowest_brand_by_distributor(load_mart(spark, data_dir))
    )


def sales_market_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's share of sales per distributor."""
    return cast_to_report_types(
        gold.market_share_by_distributor(load_mart(spark, data_dir))
    )


def sales_growth_monthly_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month sales growth by brand."""
    return cast_to_report_types(
        gold.monthly_growth_by_brand(load_mart(spark, data_dir))
    )


def sales_channel_mix_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's share of monthly sales."""
    return cast_to_report_types(
        gold.channel_mix_by_month(load_mart(spark, data_dir, with_channels=True))
    )


def distributor_portfolio_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio breadth and concentration metrics for each distributor."""
    return gold.portfolio_diversity(load_mart(spark, data_dir))


def top_three_trade_groups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three trade groups by sales for each zone."""
    return cast_to_report_types(
        gold.top_trade_groups_by_zone(load_mart(spark, data_dir, with_channels=True))
    )


def run_bronze(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the uploaded files into the bronze layer and return the stored sales."""
    sales_columns = [DATE, CODE, PRODUCT_NAME, DISTRIBUTOR, CHANNEL, "region", AMOUNT]
    sales = _load_uploads(spark, data_dir, location).read("bronze", "sales_bronze")
    return cast_to_report_types(
        sales.select("bucket_name", *sales_columns, "source_file", "loaded_at")
    )


def typed_bronze(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load bronze, inferring numeric and boolean types for extra columns, and return each stored extra value."""
    sales = _load_uploads(spark, data_dir, location, typed=True).read(
        "bronze", "sales_bronze"
    )
    return cast_to_report_types(typed_extra_values(sales, "bucket_name", DATE, AMOUNT))


def bronze_cleaning_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load bronze and return the counts of dropped, filled and repaired data for each sales file."""
    report = jobs.cleaning_report_table(
        spark, _load_uploads(spark, data_dir, location).location("bronze")
    )
    return report.read().where(F.col("kind") == SALES_FILE).drop("kind")


def run_silver(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the extract through bronze and silver, and return the stored sales with their dimension attributes."""
    star = silver.read_star(
        spark, _load_through_silver(spark, data_dir, location).location("silver")
    )
    date_and_product_columns = [DATE, "week", "weekday", "brand", "flavor"]
    distribution_columns = [
        F.col(DISTRIBUTOR).alias("distributor"),
        "region_name",
        "region_code",
        CHANNEL,
        TRADE_GROUP,
    ]
    return cast_to_report_types(
        silver.flatten(star).select(
            *date_and_product_columns, *distribution_columns, AMOUNT
        )
    )


def run_gold(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the extract into the star schema, compute the KPI tables and return their stored rows."""
    warehouse = _load_through_silver(spark, data_dir, location)
    jobs.run_gold(spark, warehouse.location("silver"), warehouse.location("gold"))
    return warehouse.core_kpi_rows()


def run_custom_kpi(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Materialize and return sales by region and weekday, a KPI defined in SQL over the stored star schema."""
    warehouse = _load_through_silver(spark, data_dir, location)
    stored = warehouse.define_table("sales_by_region_weekday", gold.REGION_WEEKDAY_SQL)
    return warehouse.read("gold", stored.name)


def run_all_layers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Process the uploaded files through all three layers and return the stored KPI rows."""
    warehouse = _get_warehouse(spark, location)
    warehouse.refresh(
        read_input(spark, data_dir, "landing_files"), may_start_empty=True
    )
    return warehouse.core_kpi_rows()


def daily_full_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the extract, run a full refresh from the feed and the latest lookup, and return the table inventory."""
    warehouse = _get_warehouse(spark, location)
    warehouse.refresh(read_extract(spark, data_dir))
    warehouse.refresh(_read_next_extract(spark, data_dir))
    return cast_to_report_types(warehouse.inventory())


def refresh_named_tables(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register all tables, define one in SQL, refresh from the feed, and query per-member totals via the catalog."""
    warehouse, database = (
        _get_warehouse(spark, location),
        database or f"starmart_{uuid4().hex}",
    )
    warehouse.name_tables(database)
    warehouse.refresh(read_extract(spark, data_dir))
    qualified_names = {name: f"{database}.{name}" for name in silver.StarSchema._fields}
    warehouse.define_table(
        "sales_by_trade_group", gold.TRADE_GROUP_SQL.format(**qualified_names)
    )
    warehouse.refresh(_read_next_extract(spark, data_dir))

    def aggregate_by_member(
        table: str, member_column: str, amount_column: str
    ) -> DataFrame:
        grouped = spark.table(f"{database}.{table}").groupBy(
            F.col(member_column).alias("member")
        )
        aggs = F.count("*").alias("n_rows"), F.sum(
            F.col(amount_column).cast("decimal(38,6)")
        ).alias("total_usd")
        return grouped.agg(*aggs).select(F.lit(table).alias("table_name"), "*")

    summaries = [
        aggregate_by_member("sales_bronze", DISTRIBUTOR, AMOUNT),
        aggregate_by_member("fact_sales", "distributor_id", AMOUNT),
        aggregate_by_member("sales_by_brand_month", "brand_name", TOTAL),
        aggregate_by_member("sales_by_trade_group", TRADE_GROUP, TOTAL),
    ]
    return cast_to_report_types(union_all(summaries))


def catalog_star(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the star schema with daily date keys, a unique sale key and descriptions, and return the fact table."""
    location = location or create_scratch_location(spark)
    catalog.publish_star(load_star(spark, data_dir), location)
    return cast_to_report_types(Table(spark, location, "fact_sales").read())


def _get_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    return Warehouse(spark, location or create_scratch_location(spark))


def _read_next_extract(spark: SparkSession, data_dir: str) -> Extract:
    sales = feed_as_extract(read_input(spark, data_dir, "sales_feed"))
    return Extract(
        sales, get_latest_snapshot(read_input(spark, data_dir, "channel_versions"))
    )


def _load_uploads(
    spark: SparkSession, data_dir: str, location: str | None, typed: bool = False
) -> Warehouse:
    warehouse = _get_warehouse(spark, location)
    uploads = read_input(spark, data_dir, "landing_files")
    jobs.run_bronze(
        uploads, warehouse.location("bronze"), typed=typed, may_start_empty=True
    )
    return warehouse


def _load_through_silver(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    warehouse = _get_warehouse(spark, location)
    jobs.run_bronze(read_extract(spark, data_dir), warehouse.location("bronze"))
    jobs.run_silver(spark, warehouse.location("bronze"), warehouse.location("silver"))
    return warehouse
