"""Entry points that run the models on a directory of input tables.

Models that take a cutoff train only on earlier sales, leaving later sales as a holdout for evaluation. Pass a
cutoff after the last sale to train on all data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.columns import SALE_DATE
from starmart.models import forecast, imputation, recommendations, segments
from starmart.operators.frames import cast_to_report_types
from starmart.plans.loading import load_mart


def forecast_brand_month(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 1),
    n_training_months: int = 33,
) -> DataFrame:
    """Return each brand's forecast and actual sales for the three months starting at the cutoff."""
    mart = load_mart(spark, data_dir, having=SALE_DATE)
    return cast_to_report_types(
        forecast.forecast_brand_months(mart, cutoff, n_training_months)
    )


def segment_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster distributors into six segments by the mix of trade groups they serve."""
    return segments.segment_distributors(load_mart(spark, data_dir, with_channels=True))


def predict_trade_group(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the trade group of sales from the cutoff onwards and of sales with a missing or unlisted channel."""
    return imputation.predict_trade_groups(
        load_mart(spark, data_dir, with_channels=True), cutoff
    )


def estimate_missing_amounts(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Estimate the typical amount by product, channel and package, to impute amounts that cleaning sets to zero."""
    return imputation.estimate_amounts(load_mart(spark, data_dir), cutoff)


def recommend_brands(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Recommend five brands for each distributor to add to its portfolio."""
    return cast_to_report_types(
        recommendations.recommend_brands(
            load_mart(spark, data_dir, having=SALE_DATE), cutoff
        )
    )
