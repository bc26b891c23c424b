"""Silver layer: model cleaned sales as a star schema with five dimensions and one fact table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.columns import (
    AMOUNT,
    CHANNEL,
    CHANNEL_COLUMNS,
    CODE,
    DATE,
    DISTRIBUTOR,
    HAS_REGION,
    PRODUCT_NAME,
    TRADE_GROUP,
    TRADE_TYPE,
    UNKNOWN,
)
from starmart.functions.amounts import MONEY
from starmart.functions.dates import calendar_parts
from starmart.functions.headers import resolve_roles
from starmart.functions.members import (
    split_brand_and_flavor,
    region_code,
    region_key,
    surrogate_key,
    clean_product_name,
)
from starmart.operators.frames import (
    fill_nulls,
    run_timestamp,
    union_all,
    unique_column_name,
)
from starmart.operators.ranking import first_per_group
from starmart.operators.skew import join_lookup, estimate_plan_bytes
from starmart.sources.tables import read_consistent_snapshot

log = logging.getLogger(__name__)

# Default dimension member for sales whose source has no region column.
DEFAULT_REGION = "DEFAULT_REGION"
DEFAULT_REGION_CODE = "DEFAULT"

# The fact table's foreign key column for each dimension.
DIMENSION_KEYS = {
    "dim_brand": "brand_id",
    "dim_distributor": "distributor_id",
    "dim_region": "region_id",
    "dim_channel": "channel_id",
    "dim_date": DATE,
}
_HASHED_DIMENSIONS = ("dim_brand", "dim_distributor", "dim_region", "dim_channel")

# Maximum stored size for broadcasting a dimension's keys. Above it, keys are hashed per row, which needs no memory.
KEY_LOOKUP_BYTES = 4 * 2**20


class StarSchema(NamedTuple):
    """The six silver tables. Field names match the stored table names."""

    dim_brand: DataFrame
    dim_distributor: DataFrame
    dim_region: DataFrame
    dim_channel: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DIMENSION_KEYS}

    def with_unique_keys(self) -> StarSchema:
        """Deduplicate dimensions by surrogate key to prevent join fan-out, keeping the member that sorts first.

        Keys are short hashes, so collisions are possible with millions of members. A region literally named
        ``None`` also shares the null region's key.
        """

        def deduplicate(name: str) -> DataFrame:
            dim_df = getattr(self, name)
            key = DIMENSION_KEYS[name]
            return first_per_group(dim_df, [key], dim_df.drop(key).columns)

        return self._replace(**{name: deduplicate(name) for name in _HASHED_DIMENSIONS})


def build_star(
    sales: DataFrame, channels: DataFrame, created_at: datetime | None = None
) -> StarSchema:
    """Build the star schema from bronze sales and a channel lookup. Sales are not read until a table is used."""
    channel_dim = dim_channel(channels)
    fact = fact_sales(sales, channel_dim, created_at)
    return StarSchema(
        dim_brand(sales),
        dim_distributor(sales),
        dim_region(sales),
        channel_dim,
        dim_date(sales),
        fact,
    )


def read_star(spark: SparkSession, silver: str) -> StarSchema:
    """Read the star schema from the latest run that wrote all six tables to ``silver``."""
    return StarSchema(*read_consistent_snapshot(spark, silver, StarSchema._fields))


def resolve_product_names(sales: DataFrame) -> DataFrame:
    """Return one ``name`` per product code: the valid variant that sorts first, or null if there is none."""
    # Unlike ``min``, ``min_by`` stops Catalyst from optimizing away the ``distinct``, so names are
    # trimmed and sorted once per variant instead of once per sale.
    name_variants = sales.select(CODE, PRODUCT_NAME).distinct()
    cleaned_names = name_variants.withColumn(
        "name", clean_product_name(F.col(CODE), F.col(PRODUCT_NAME))
    )
    return cleaned_names.groupBy(CODE).agg(F.min_by("name", "name").alias("name"))


def build_brand_members(products: DataFrame) -> DataFrame:
    """Build product dimension rows from product codes and their ``name``."""
    return products.select(
        surrogate_key(F.col(CODE)).alias("brand_id"),
        CODE,
        *split_brand_and_flavor(F.col("name")),
    )


def dim_brand(sales: DataFrame) -> DataFrame:
    """Return one row per product code, so codes with several name variants do not cause join fan-out."""
    return build_brand_members(resolve_product_names(sales))


def dim_distributor(sales: DataFrame) -> DataFrame:
    """Return one row per distributor name, deduplicated by exact match."""
    distributors = sales.select(DISTRIBUTOR).distinct()
    return distributors.select(
        surrogate_key(F.col(DISTRIBUTOR)).alias("distributor_id"), DISTRIBUTOR
    )


def dim_region(sales: DataFrame) -> DataFrame:
    """Return one row per region, including null, or only the default member if there is no region column."""
    if resolve_roles(sales.columns).region is None:
        sales = sales.sparkSession.range(1)
    return build_region_members(sales.select(*resolve_region_columns(sales)).distinct())


def build_region_members(regions: DataFrame) -> DataFrame:
    """Derive the region key, name and code from the output of ``resolve_region_columns``, keeping other columns."""
    name = F.col("region_name")
    code = F.when(F.col(HAS_REGION), region_code(name)).otherwise(DEFAULT_REGION_CODE)
    other_columns = [
        column
        for column in regions.columns
        if column not in ("region_name", HAS_REGION)
    ]
    return regions.select(
        region_key(name).alias("region_id"),
        name,
        code.alias("region_code"),
        *other_columns,
    )


def deduplicate_channels(channels: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the first row per channel and ``within`` group, ordered by trade group, then trade type."""
    filled = fill_nulls(channels, UNKNOWN, CHANNEL_COLUMNS).select(
        *within, *CHANNEL_COLUMNS
    )
    return first_per_group(filled, [*within, CHANNEL], [TRADE_GROUP, TRADE_TYPE])


def dim_channel(channels: DataFrame) -> DataFrame:
    """Return one row per channel in a raw or bronze lookup, including channels with no sales."""
    unique_channels = deduplicate_channels(channels)
    return unique_channels.select(
        surrogate_key(F.col(CHANNEL)).alias("channel_id"), *CHANNEL_COLUMNS
    )


def dim_date(sales: DataFrame) -> DataFrame:
    """Return one row per distinct sale timestamp with its calendar attributes."""
    return (
        sales.select(resolve_date_column(sales))
        .distinct()
        .withColumns(calendar_parts(F.col(DATE)))
    )


def fact_sales(
    sales: DataFrame,
    listed: DataFrame,
    created_at: datetime | None = None,
    keep: Sequence[str] = (),
    stored: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per sale with its foreign keys, with the ``keep`` columns first. ``sales`` may be a stream.

    Keys are hashes computed per row, which avoids shuffle joins with dimensions that grow with the data, and
    skew from hot products or distributors. Only the channel dimension ``listed`` must be joined, because
    unmatched channels get a null key. Small dimensions in ``stored`` are broadcast to avoid hashing every row.
    """
    region_name, _ = resolve_region_columns(sales)
    df = with_channel_id(sales, listed)
    stored = stored or {}
    foreign_keys = {}
    for dimension, column, natural_key, hash_fn in (
        ("dim_brand", CODE, F.col(CODE), surrogate_key),
        ("dim_distributor", DISTRIBUTOR, F.col(DISTRIBUTOR), surrogate_key),
        ("dim_region", "region_name", region_name, region_key),
    ):
        key = DIMENSION_KEYS[dimension]
        foreign_keys[key] = hash_fn(natural_key)
        if (
            dimension in stored
            and estimate_plan_bytes(stored[dimension]) <= KEY_LOOKUP_BYTES
        ):
            lookup_key = unique_column_name(df, f"_{dimension}")
            lookup_id = unique_column_name(df, f"_{key}")
            # Deduplicate because a real region named like the default member has the same name and key.
            lookup = (
                stored[dimension]
                .select(column, key)
                .distinct()
                .toDF(lookup_key, lookup_id)
            )
            df = df.join(F.broadcast(lookup), natural_key == F.col(lookup_key), "left")
            foreign_keys[key] = F.coalesce(lookup_id, foreign_keys[key])
    return df.select(
        *keep,
        resolve_date_column(sales),
        foreign_keys["brand_id"].alias("brand_id"),
        foreign_keys["distributor_id"].alias("distributor_id"),
        "channel_id",
        foreign_keys["region_id"].alias("region_id"),
        resolve_amount_column(sales),
        run_timestamp(created_at).alias("created_at"),
    )


def build_fact_from_dimensions(
    sales: DataFrame, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the same fact table as ``build_star``, reusing the dimensions in ``stored``."""
    return fact_sales(sales, stored["dim_channel"], None, (), stored)


def with_channel_id(sales: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``channel_id`` from the channel dimension ``listed``. Unmatched channels get null."""
    return join_lookup(
        sales.drop("channel_id"), listed.select(CHANNEL, "channel_id"), [CHANNEL]
    )


def resolve_date_column(sales: DataFrame) -> Column:
    """Resolve the required date column by name, raising ``ValueError`` if it is missing."""
    column = resolve_roles(sales.columns).date
    if column is None:
        raise ValueError(f"The sales have no date column: {sales.columns}")
    return F.col(column).cast("timestamp_ntz").alias(DATE)


def resolve_amount_column(sales: DataFrame) -> Column:
    """Return the cleaned amount column, falling back to the first volume column (uncleaned), then to 0."""
    column = (
        AMOUNT
        if AMOUNT in map(str.lower, sales.columns)
        else resolve_roles(sales.columns).volume
    )
    return (F.col(column) if column else F.lit(0)).cast(MONEY).alias(AMOUNT)


def resolve_region_columns(sales: DataFrame) -> tuple[Column, Column]:
    """Return ``region_name`` and a ``has_region`` flag that is false when the default member is used."""
    column = resolve_roles(sales.columns).region
    has_region = (
        F.col(HAS_REGION) if HAS_REGION in sales.columns else F.lit(column is not None)
    )
    name = F.when(has_region, F.col(column) if column else None).otherwise(
        DEFAULT_REGION
    )
    return name.alias("region_name"), has_region.alias(HAS_REGION)


def log_key_collisions(star: StarSchema) -> None:
    """Warn about key collisions in each dimension, since they attribute several members' sales to one member."""
    keys = [
        getattr(star, name).select(
            F.lit(name).alias("dimension"), F.col(DIMENSION_KEYS[name]).alias("key")
        )
        for name in _HASHED_DIMENSIONS
    ]
    collisions = (
        union_all(keys).groupBy("dimension", "key").count().where(F.col("count") > 1)
    )
    for dimension, n_keys, example_key in (
        collisions.groupBy("dimension").agg(F.count("*"), F.min("key")).collect()
    ):
        log.warning(
            "%d keys of %s belong to several members, such as %s",
            n_keys,
            dimension,
            example_key,
        )


def flatten(star: StarSchema) -> DataFrame:
    """Denormalize the star schema by joining every dimension onto the fact table."""
    df = star.fact_sales
    for name, dim_df in star.with_unique_keys().dimensions().items():
        df = join_lookup(df, dim_df, [DIMENSION_KEYS[name]])
    return df
