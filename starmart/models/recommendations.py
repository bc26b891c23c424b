"""Brand recommendations for distributors, based on what their peers in the same market sell."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import AREA, N_SALES, UNKNOWN
from starmart.operators.frames import union_all
from starmart.operators.ranking import (
    first_per_group,
    add_global_row_number,
    top_n_per_group,
)
from starmart.operators.skew import join_lookup
from starmart.plans.mart import SalesMart
from starmart.sources.scratch import stage

N_RECOMMENDATIONS = 5

_LISTING = ["distributor", "brand_name"]


def recommend_brands(
    mart: SalesMart, cutoff: date, n: int = N_RECOMMENDATIONS
) -> DataFrame:
    """For each distributor with a sale before ``cutoff``, recommend ``n`` brands that only others had sold by then.

    Peers are distributors with the same primary area. A brand's score in an area is its seller count there
    divided by the square root of its overall seller count, which favours locally distinctive brands over
    globally popular ones. Ties, including brands with no local sellers, are broken by overall seller count.

    Peers share one ranking, which avoids pairwise comparisons and keeps the cost linear in distributor-brand pairs.
    """
    training = mart.dated().where(F.col("day") < cutoff).totals(*_LISTING, AREA)
    sales = stage(
        training.where(
            (F.col("distributor") != UNKNOWN) & (F.col("brand_name") != UNKNOWN)
        )
    )
    by_area = sales.groupBy("distributor", AREA).agg(F.sum(N_SALES).alias(N_SALES))
    primary_areas = first_per_group(
        by_area, ["distributor"], [F.isnull(AREA), F.desc(N_SALES), AREA]
    ).drop(N_SALES)
    listings = stage(
        join_lookup(sales.select(*_LISTING).distinct(), primary_areas, ["distributor"])
    )

    seller_counts = listings.groupBy("brand_name").agg(F.count("*").alias("n_sellers"))
    area_counts = (
        listings.groupBy(AREA, "brand_name").count().join(seller_counts, "brand_name")
    )
    order = [F.desc_nulls_last("score"), F.desc("n_sellers"), "brand_name"]
    area_ranking = stage(
        add_global_row_number(
            area_counts.withColumn("score", F.col("count") / F.sqrt("n_sellers")),
            [AREA, *order],
        )
    )
    global_ranking = add_global_row_number(seller_counts, order[1:])

    # For a distributor with m brands, the top m + n of a ranking include the best n that it does not sell.
    portfolio_sizes = listings.groupBy("distributor", AREA).agg(
        F.count("*").alias("n_brands")
    )
    area_starts = area_ranking.groupBy(AREA).agg(F.min("position").alias("start"))
    positions = join_lookup(portfolio_sizes, area_starts, [AREA]).select(
        "distributor",
        "start",
        F.explode(F.sequence(F.lit(1), F.col("n_brands") + n)).alias("position"),
    )
    area_positions = positions.withColumn(
        "position", F.col("start") + F.col("position") - 1
    )
    top_brands = union_all(
        [
            area_positions.join(area_ranking, "position"),
            positions.join(global_ranking, "position"),
        ]
    )
    candidates = top_brands.groupBy(*_LISTING).agg(
        *(F.max(name).alias(name) for name in ("score", "n_sellers"))
    )
    recommendations = top_n_per_group(
        candidates.join(listings, _LISTING, "left_anti"), ["distributor"], order, n
    )
    return recommendations.select("distributor", "position", "brand_name")
