"""Distributor segmentation using k-means on each distributor's mix of trade groups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.columns import N_SALES
from starmart.models.groups import count_sales_by_group, build_sales_vectors
from starmart.plans.mart import SalesMart
from starmart.sources.scratch import stage

N_SEGMENTS = 6
MIN_SALES = 20

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
N_STARTS = 4
MAX_ITERATIONS = 300


def segment_distributors(mart: SalesMart, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Return each distributor's ``segment`` and the ``distance`` from its profile to that segment's centroid.

    A profile is the share of a distributor's sales, by count, in each trade group. Only listed channels
    are included, and distributors with fewer than ``MIN_SALES`` such sales are excluded as too sparse.
    """
    counts = stage(mart.listed_totals("distributor", "trade_group"))
    profiles = stage(
        build_sales_vectors(counts, ["distributor"], list(count_sales_by_group(counts)))
        .where(F.col(N_SALES) >= MIN_SALES)
        .select(
            "distributor",
            N_SALES,
            F.transform("counts", lambda n: n / F.col(N_SALES)).alias("profile"),
        )
    )
    centroids = F.lit(_fit_centroids(profiles, n_segments)).cast("array<array<double>>")
    return profiles.withColumn(
        "distances", F.transform(centroids, _distance_from_profile)
    ).select(
        "distributor",
        N_SALES,
        (F.array_position("distances", F.array_min("distances")) - 1).alias("segment"),
        F.array_min("distances").alias("distance"),
    )


def _fit_centroids(profiles: DataFrame, n_segments: int) -> list[list[float]]:
    """Fit k-means and return the centroids, sorted so that segment labels are stable."""
    if profiles.isEmpty():
        return []
    features = profiles.select(array_to_vector("profile").alias("features"))
    models = (
        KMeans(k=n_segments, seed=seed, maxIter=MAX_ITERATIONS).fit(features)
        for seed in range(N_STARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _distance_from_profile(centre: Column) -> Column:
    squared_diffs = F.zip_with(centre, "profile", lambda a, b: F.pow(a - b, 2))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
