"""Load the extract in an input directory as cleaned sales, a mart or a star schema, without writing any layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.columns import PRODUCT_NAME
from starmart.plans.bronze import fill_null_keys, parse_sales, parse_date_and_amount
from starmart.plans.mart import SalesMart
from starmart.plans.silver import StarSchema, build_star
from starmart.session import run_concurrently
from starmart.sources.inputs import read_input
from starmart.sources.scratch import stage


def load_sales(
    spark: SparkSession, data_dir: str, having: str | None = None
) -> DataFrame:
    """Load and parse sales, optionally keeping only rows where the raw column ``having`` is not null.

    Detecting empty rows requires all ten raw columns. A row with any non-null value is always a
    sale, so ``having`` skips that check and allows column pruning.
    """
    raw = read_input(spark, data_dir, "sales_raw")
    return (
        parse_date_and_amount(fill_null_keys(raw.where(F.isnotnull(having))))
        if having
        else parse_sales(raw)
    )


def load_mart(
    spark: SparkSession,
    data_dir: str,
    having: str | None = None,
    with_channels: bool = False,
) -> SalesMart:
    """Build a mart from ``load_sales``. Product names are resolved from all sales, regardless of ``having``."""
    channels = read_input(spark, data_dir, "channel_raw") if with_channels else None
    product_name_source = load_sales(spark, data_dir, having=PRODUCT_NAME)
    return SalesMart.from_bronze(
        load_sales(spark, data_dir, having), channels, product_name_source
    )


def load_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Build the star schema with materialized dimensions. The fact table stays lazy to avoid copying sales."""
    star = build_star(
        load_sales(spark, data_dir), read_input(spark, data_dir, "channel_raw")
    )
    dimensions = run_concurrently(
        spark, *(partial(stage, dim_df) for dim_df in star.dimensions().values())
    )
    return StarSchema(*dimensions, star.fact_sales)
