"""Sales totals by business attribute, the shared input for KPIs and reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.columns import (
    AMOUNT,
    CHANNEL,
    CODE,
    DATE,
    DISTRIBUTOR,
    N_SALES,
    TOTAL,
    TRADE_GROUP,
    TRADE_TYPE,
    UNKNOWN,
    UNLISTED,
)
from starmart.operators.frames import filter_without_pushdown
from starmart.plans import silver
from starmart.plans.bronze import dated_sales
from starmart.sources.scratch import stage

_BRAND_DEFAULTS = {"brand_name": UNKNOWN, "flavor": UNKNOWN}
_CHANNEL_DEFAULTS = {"trade_group": UNLISTED, "trade_type": UNLISTED, "listed": False}


def count_and_total() -> list[Column]:
    """Return the ``n_sales`` and ``total_sales_usd`` aggregates for individual sales rows."""
    return [F.count("*").alias(N_SALES), F.sum(AMOUNT).alias(TOTAL)]


def summed_totals() -> list[Column]:
    """Return the ``n_sales`` and ``total_sales_usd`` aggregates for pre-aggregated rows."""
    return [F.sum(N_SALES).alias(N_SALES), F.sum(TOTAL).alias(TOTAL)]


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its join ``key`` and default attribute values for unmatched keys."""

    key: str
    members: DataFrame
    fallback: Mapping[str, str | bool] = field(default_factory=dict)

    @property
    def attributes(self) -> set[str]:
        return set(self.members.columns) - {self.key}

    def staged(self) -> Dimension:
        """Return a copy with its members materialized for reuse."""
        return replace(self, members=stage(self.members))

    def describe(self, df: DataFrame) -> DataFrame:
        """Left join the dimension attributes onto ``df`` and fill nulls from ``fallback``."""
        joined = df.join(self.members, self.key, "left")
        return joined.fillna(dict(self.fallback)) if self.fallback else joined


@dataclass(frozen=True)
class SalesMart:
    """Sales and their dimensions, built from bronze data or a stored star schema.

    In both cases ``totals`` can group by ``day``, ``year``, ``month``, ``distributor``, ``region_name``,
    ``ce_brand_flvr``, ``brand_name``, ``flavor``, ``channel``, ``trade_group``, ``trade_type`` and
    ``listed``, as well as any column of ``sales``.
    """

    sales: DataFrame
    dimensions: tuple[Dimension, ...]

    @classmethod
    def from_bronze(
        cls,
        sales: DataFrame,
        channels: DataFrame | None = None,
        product_name_source: DataFrame | None = None,
    ) -> SalesMart:
        """Build a mart on natural keys, which avoids hashing every sales row.

        Channel attributes require ``channels``. Product names come from ``product_name_source`` (default: ``sales``).
        """
        dimensions = [
            product_dimension(
                sales if product_name_source is None else product_name_source
            )
        ]
        if channels is not None:
            dimensions.append(channel_dimension(silver.dim_channel(channels), CHANNEL))
        region_name, _ = silver.resolve_region_columns(sales)
        attribute_columns = {
            "distributor": F.col(DISTRIBUTOR),
            "channel": F.col(CHANNEL),
            "region_name": region_name,
        }
        return cls(
            sales.withColumns(attribute_columns | _calendar_columns()),
            tuple(dimensions),
        )

    @classmethod
    def from_star(cls, star: silver.StarSchema) -> SalesMart:
        """Build a mart on surrogate keys. The star schema does not retain ``channel`` names missing from the lookup."""
        star = star.with_unique_keys()
        channels = star.dim_channel.withColumnRenamed(CHANNEL, "channel")
        return cls(
            star.fact_sales.withColumns(_calendar_columns()),
            (
                Dimension(
                    "brand_id",
                    star.dim_brand.withColumnRenamed("brand", "brand_name"),
                    _BRAND_DEFAULTS,
                ),
                Dimension(
                    "distributor_id",
                    star.dim_distributor.withColumnRenamed(DISTRIBUTOR, "distributor"),
                ),
                Dimension("region_id", star.dim_region),
                channel_dimension(channels, "channel_id", "channel"),
            ),
        )

    def dated(self) -> SalesMart:
        """Return a mart that excludes sales with the default date. Product names still come from all sales."""
        return replace(self, sales=dated_sales(self.sales))

    def where(self, condition: Column) -> SalesMart:
        """Return a mart with its sales filtered by ``condition``."""
        return replace(self, sales=filter_without_pushdown(self.sales, condition))

    def with_columns(self, columns: dict[str, Column]) -> SalesMart:
        """Return a mart with ``columns`` added to or replaced in its sales."""
        return replace(self, sales=self.sales.withColumns(columns))

    def totals(self, *attributes: str, **measures: Column) -> DataFrame:
        """Compute ``n_sales`` and the exact ``total_sales_usd`` for each combination of ``attributes`` with sales.

        Sales are pre-aggregated by key before joining the dimensions. This avoids shuffling individual sales
        and prevents a hot product or channel from skewing the join.
        ``measures`` are extra aggregates over the sales and must be additive across dimension keys.
        """
        required_dims = [
            dimension
            for dimension in self.dimensions
            if dimension.attributes & set(attributes)
        ]
        dim_attributes = {
            name for dimension in required_dims for name in dimension.attributes
        }
        group_keys = [name for name in attributes if name not in dim_attributes] + [
            d.key for d in required_dims
        ]
        extra_aggs = [measure.alias(name) for name, measure in measures.items()]
        totals = self.sales.groupBy(*dict.fromkeys(group_keys)).agg(
            *count_and_total(), *extra_aggs
        )
        for dimension in required_dims:
            totals = dimension.describe(totals)
        if set(group_keys) <= set(attributes):
            return totals.select(*attributes, N_SALES, TOTAL, *measures)
        return totals.groupBy(*attributes).agg(
            *summed_totals(), *(F.sum(name).alias(name) for name in measures)
        )

    def listed_totals(self, *attributes: str) -> DataFrame:
        """Compute ``totals`` only for sales whose channel is in the lookup."""
        return self.totals(*attributes, "listed").where("listed").drop("listed")


def product_dimension(sales: DataFrame) -> Dimension:
    """Map product codes to ``brand_name`` and ``flavor``. Codes missing from ``sales`` default to ``UNKNOWN``."""
    products = silver.dim_brand(sales)
    return Dimension(
        CODE,
        products.select(CODE, F.col("brand").alias("brand_name"), "flavor"),
        _BRAND_DEFAULTS,
    )


def channel_dimension(
    channel_dim: DataFrame, key: str, *extra_columns: str
) -> Dimension:
    """Map ``key`` to ``trade_group``, ``trade_type`` and ``listed`` using the rows of ``dim_channel``."""
    members = channel_dim.select(
        key,
        *extra_columns,
        F.col(TRADE_GROUP).alias("trade_group"),
        F.col(TRADE_TYPE).alias("trade_type"),
        F.lit(True).alias("listed"),
    )
    return Dimension(key, members, _CHANNEL_DEFAULTS)


def _calendar_columns() -> dict[str, Column]:
    return {
        "day": F.col(DATE).cast("date"),
        "year": F.year(DATE),
        "month": F.month(DATE),
    }
