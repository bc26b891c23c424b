"""Analytics queries over the sales extract in a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import assortment, estimates, subtotals, trends
from starmart.columns import AREA, SALE_DATE, VOLUME, ZONE
from starmart.operators.frames import cast_to_report_types
from starmart.plans.loading import load_mart


def org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and product counts at every level of the distributor hierarchy."""
    return cast_to_report_types(subtotals.org_rollup(load_mart(spark, data_dir)))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every combination of the year, brand, trade group and trade type filters."""
    return cast_to_report_types(
        subtotals.dashboard_cube(load_mart(spark, data_dir, with_channels=True))
    )


def brand_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's year-to-date sales with the same period of the prior year."""
    return cast_to_report_types(
        trends.brand_year_to_date(load_mart(spark, data_dir, having=SALE_DATE))
    )


def rolling_distributor_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's daily sales with trailing totals and active product counts."""
    return cast_to_report_types(
        trends.rolling_distributor_sales(load_mart(spark, data_dir, having=SALE_DATE))
    )


def weekly_trade_type_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled weekly sales series for each trade type."""
    return cast_to_report_types(
        trends.weekly_trade_type_sales(
            load_mart(spark, data_dir, having=SALE_DATE, with_channels=True)
        )
    )


def distributor_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each distributor's year-over-year sales change by new, dropped and continuing products."""
    return cast_to_report_types(
        trends.distributor_sales_bridge(load_mart(spark, data_dir, having=SALE_DATE))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and classify them as A, B or C."""
    return cast_to_report_types(
        assortment.product_abc_classes(load_mart(spark, data_dir, having=VOLUME))
    )


def products_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs sold through the same channel on the same day, for bundling."""
    return assortment.products_sold_together(
        load_mart(spark, data_dir, having=SALE_DATE)
    )


def similar_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each distributor's three most similar peers in its zone, for benchmarking."""
    return cast_to_report_types(
        assortment.similar_distributors(load_mart(spark, data_dir, having=ZONE))
    )


def brand_white_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands that a distributor has never sold but that are widely sold in its area."""
    return cast_to_report_types(
        assortment.brand_coverage_gaps(load_mart(spark, data_dir, having=AREA))
    )


def approx_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active (distributor, product) pairs per month, per year and overall."""
    return estimates.listing_counts(load_mart(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each distributor's sale amounts."""
    return estimates.amount_quantiles(load_mart(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear on at least 0.5% of all sales lines."""
    return estimates.frequent_products(load_mart(spark, data_dir))
