"""Incremental updates to the product dimension from the sales feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import CODE, PRODUCT_NAME
from starmart.functions.members import (
    split_brand_and_flavor,
    surrogate_key,
    clean_product_name,
)
from starmart.sources.tables import Stored, Table


def upsert_products(dimension: Table, feed_sales: DataFrame) -> Stored:
    """Upsert new and renamed products from the feed into a stored ``dim_brand``.

    Each code takes its latest valid name in the feed. Rows are never deleted and surrogate keys never change. The
    stored ``change`` column records this upsert's action on each row: ``inserted``, ``updated`` or ``unchanged``.
    """
    existing = dimension.read().select(
        "brand_id", CODE, F.struct("brand", "flavor").alias("held")
    )
    incoming_attributes = F.struct(*split_brand_and_flavor(F.col("name")))
    is_new = F.isnull("brand_id")
    is_renamed = F.isnotnull("name") & (incoming_attributes != F.col("held"))
    merged = existing.join(_latest_names(feed_sales), CODE, "full").select(
        F.coalesce("brand_id", surrogate_key(F.col(CODE))).alias("brand_id"),
        CODE,
        F.when(is_new | is_renamed, incoming_attributes)
        .otherwise(F.col("held"))
        .alias("product"),
        F.when(is_new, "inserted")
        .when(is_renamed, "updated")
        .otherwise("unchanged")
        .alias("change"),
    )
    return dimension.replace(merged.select("brand_id", CODE, "product.*", "change"))


def _latest_names(feed_sales: DataFrame) -> DataFrame:
    """Return each code's latest valid ``name`` by ``sent_at``, then ``line_id``, or null if it has none."""
    cleaned = feed_sales.withColumn(
        "name", clean_product_name(F.col(CODE), F.col(PRODUCT_NAME))
    )
    ordering_key = F.when(F.isnotnull("name"), F.struct("sent_at", "line_id"))
    return cleaned.groupBy(CODE).agg(F.max_by("name", ordering_key).alias("name"))
