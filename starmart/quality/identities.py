"""Entity resolution for channels, distributors and products that appear under multiple names or codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import CHANNEL, CODE, N_SALES, PRODUCT_NAME, TOTAL, UNKNOWN
from starmart.functions.members import MISSING_NAME, normalize_for_matching, split_words
from starmart.operators.components import components_by_shared_key
from starmart.operators.edit_distance import fuzzy_join, add_one_edit_keys
from starmart.operators.ranking import first_per_group
from starmart.plans.mart import SalesMart
from starmart.sources.scratch import stage

MAX_CHANNEL_EDITS = 2


def match_unlisted_channels(mart: SalesMart, channel_dim: DataFrame) -> DataFrame:
    """Return the channels missing from ``channel_dim``, with their sales and closest match by edit distance."""
    channel_dim = channel_dim.select(
        F.col(CHANNEL).alias("suggested_channel"),
        normalize_for_matching(F.col(CHANNEL)).alias("meant"),
    )
    totals = mart.totals("channel")
    unlisted = stage(
        totals.join(
            channel_dim, F.col("channel") == F.col("suggested_channel"), "left_anti"
        )
    )
    normalized = unlisted.select(
        "channel", normalize_for_matching(F.col("channel")).alias("written")
    )
    candidates = fuzzy_join(
        normalized, channel_dim, ("written", "meant"), MAX_CHANNEL_EDITS
    )
    best_matches = first_per_group(
        candidates, ["channel"], ["distance", "suggested_channel"]
    )
    return unlisted.join(best_matches.drop("written", "meant"), "channel", "left")


def cluster_distributor_names(mart: SalesMart) -> DataFrame:
    """Cluster distributor names linked transitively by single edits, using the most frequent as the canonical name."""
    totals = mart.totals("distributor").where(F.col("distributor") != UNKNOWN)
    variants = stage(
        totals.select(
            "distributor",
            N_SALES,
            normalize_for_matching(F.col("distributor")).alias("form"),
        )
    )
    clustered = _with_component(
        variants, "form", add_one_edit_keys(variants.select("form"), "form"), "edit_key"
    )
    clusters = clustered.groupBy("component").agg(
        F.min_by("distributor", F.struct(-F.col(N_SALES), "distributor")).alias(
            "canonical_name"
        ),
        F.count("*").alias("n_spellings"),
    )
    return clustered.join(clusters, "component").drop("component", "form")


def find_product_code_families(mart: SalesMart) -> DataFrame:
    """Assign each product code to a family: the connected component of codes linked by shared names.

    A recoded product keeps its name and a renamed product keeps its code, so a family covers one product's
    full history. Name comparison ignores case and spacing.
    """
    normalized_name = F.upper(F.array_join(split_words(F.col(PRODUCT_NAME)), " "))
    totals = mart.totals(CODE, PRODUCT_NAME).where(F.col(CODE) != UNKNOWN)
    products = stage(totals.select(CODE, normalized_name.alias("name"), TOTAL))
    edges = products.where(~F.col("name").isin("", MISSING_NAME.upper()))
    codes = _with_component(
        products.groupBy(CODE).agg(F.sum(TOTAL).alias(TOTAL)), CODE, edges, "name"
    )
    families = codes.groupBy("component").agg(
        F.count("*").alias("n_codes"), F.sum(TOTAL).alias("family_sales_usd")
    )
    return codes.join(families, "component").select(
        CODE, F.col("component").alias("family_code"), "n_codes", "family_sales_usd"
    )


def _with_component(
    df: DataFrame, node_column: str, edges: DataFrame, key_column: str
) -> DataFrame:
    components = components_by_shared_key(edges, node_column, key_column)
    return df.join(components, node_column, "left").withColumn(
        "component", F.coalesce("component", node_column)
    )
