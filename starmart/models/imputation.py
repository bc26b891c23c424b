"""Imputation of missing trade groups and sale amounts.

Both models train on counts and sums per feature combination rather than on individual sales. Their parameters
are stored as DataFrames, so they scale with the catalogue without having to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import AMOUNT, CHANNEL, CODE, N_SALES, PACKAGE, TOTAL, UNKNOWN
from starmart.models.groups import (
    group_names,
    count_sales_by_group,
    build_sales_vectors,
)
from starmart.plans.bronze import BAD_AMOUNT
from starmart.plans.mart import SalesMart
from starmart.sources.scratch import stage

# Trade group features and their smoothing pseudo-counts, which are added to each value's counts in proportion
# to the class priors. Most product codes are rare, so they are smoothed the most.
GROUP_FEATURES = {"distributor": 5.0, CODE: 50.0, PACKAGE: 5.0}

# Amount model features, coarsest first, and the number of backfitting passes over them.
AMOUNT_FEATURES = (PACKAGE, CHANNEL, CODE)
N_SWEEPS = 2


def predict_trade_groups(mart: SalesMart, cutoff: date) -> DataFrame:
    """Predict the trade group from distributor, product and package using naive Bayes.

    Trains on sales before ``cutoff`` with a known group. Returns one prediction per feature combination
    in the remaining sales, or no rows if there is no training data.
    """
    features = list(GROUP_FEATURES)
    mart = mart.with_columns(
        {
            PACKAGE: F.coalesce(PACKAGE, F.lit(UNKNOWN)),
            "is_early": F.col("day") < cutoff,
        }
    )
    is_training = (
        F.col("is_early") & F.col("listed") & (F.col("trade_group") != UNKNOWN)
    )
    aggregates = stage(
        mart.totals(*features, "is_early", "channel", "listed", "trade_group").drop(
            TOTAL
        )
    )

    counts = count_sales_by_group(aggregates.where(is_training))
    priors = {group: count / sum(counts.values()) for group, count in counts.items()}
    log_odds = stage(_compute_group_log_odds(aggregates.where(is_training), priors))

    targets = (
        aggregates.where(~is_training)
        .groupBy(*features)
        .agg(F.sum(N_SALES).alias(N_SALES))
    )
    for feature in features:
        feature_log_odds = log_odds.where(F.col("feature") == feature).drop("feature")
        targets = targets.join(
            feature_log_odds.toDF(feature, f"{feature}_evidence"), feature, "left"
        )
    scores = [
        sum(
            (F.zeroifnull(F.col(f"{feature}_evidence")[index]) for feature in features),
            math.log(prior),
        )
        for index, prior in enumerate(priors.values())
    ]
    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    return (
        targets.where(F.lit(bool(priors)))
        .withColumn("scores", F.array(*scores).cast("array<double>"))
        .select(
            *features,
            N_SALES,
            F.element_at(group_names(list(priors)), best_position).alias(
                "predicted_group"
            ),
        )
    )


def _compute_group_log_odds(
    training: DataFrame, priors: Mapping[str, float]
) -> DataFrame:
    """Compute the contribution of each ``feature`` and ``value`` to the log odds of each group."""
    counts = (
        training.unpivot(
            ["trade_group", N_SALES], list(GROUP_FEATURES), "feature", "value"
        )
        .groupBy("feature", "value", "trade_group")
        .agg(F.sum(N_SALES).alias(N_SALES))
    )
    smoothing = F.map_from_arrays(
        F.lit(list(GROUP_FEATURES)), F.lit(list(GROUP_FEATURES.values()))
    )[F.col("feature")]
    prior_array = F.lit(list(priors.values())).cast("array<double>")
    log_odds = F.zip_with(
        "counts", prior_array, lambda count, prior: F.log1p(count / (smoothing * prior))
    )
    vectors = build_sales_vectors(counts, ["feature", "value"], list(priors))
    return vectors.select("feature", "value", log_odds.alias("evidence"))


def estimate_amounts(mart: SalesMart, cutoff: date) -> DataFrame:
    """Estimate the typical sale amount with a multiplicative model of package, channel and product effects.

    Trains on positive amounts before ``cutoff``. Returns ``estimate_usd`` for each feature combination in the
    remaining sales, with ``n_missing``, its count of unparseable amounts. Values unseen in training get a
    factor of 1. The mart must be built from parsed sales, which flag unparseable amounts.
    """
    is_training = (F.col(AMOUNT) > 0) & (F.col("day") < cutoff)
    aggregates = stage(
        mart.sales.fillna(UNKNOWN, [PACKAGE])
        .groupBy(*AMOUNT_FEATURES)
        .agg(
            F.count("*").alias(N_SALES),
            F.count_if(is_training).alias("n_training"),
            F.sum(F.when(is_training, F.log(AMOUNT))).alias("log_sum"),
            F.count_if(BAD_AMOUNT).alias("n_missing"),
        )
    )
    training = aggregates.where(F.col("n_training") > 0)
    log_mean = training.agg(F.sum("log_sum") / F.sum("n_training")).first()[0]

    effects: dict[str, DataFrame] = {}
    for feature in AMOUNT_FEATURES * N_SWEEPS:
        effects.pop(feature, None)
        residual_sum = F.sum(
            F.col("log_sum") - F.col("n_training") * F.col("log_estimate")
        )
        # A pseudo-count of 1 shrinks each effect towards zero to avoid overfitting rare values.
        effect = (residual_sum / (F.sum("n_training") + 1)).alias("effect")
        effects[feature] = stage(
            _with_log_estimate(training, log_mean, effects).groupBy(feature).agg(effect)
        )

    targets = aggregates.where(
        (F.col(N_SALES) > F.col("n_training")) & F.lit(log_mean is not None)
    )
    return _with_log_estimate(targets, log_mean, effects).select(
        CODE, CHANNEL, PACKAGE, "n_missing", F.exp("log_estimate").alias("estimate_usd")
    )


def _with_log_estimate(
    df: DataFrame, log_mean: float | None, effects: Mapping[str, DataFrame]
) -> DataFrame:
    df = df.withColumn("log_estimate", F.lit(log_mean).cast("double"))
    updated_estimate = F.col("log_estimate") + F.zeroifnull("effect")
    for feature, effect in effects.items():
        df = (
            df.join(effect, feature, "left")
            .withColumn("log_estimate", updated_estimate)
            .drop("effect")
        )
    return df
