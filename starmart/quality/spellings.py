"""Product name variants per code, and the join fan-out caused by a dimension that keeps them all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import CODE, N_SALES, PRODUCT_NAME, TOTAL
from starmart.functions.amounts import sum_if, to_cents
from starmart.functions.members import split_brand_and_flavor, surrogate_key
from starmart.operators.frames import union_all
from starmart.operators.skew import join_lookup
from starmart.plans.mart import SalesMart
from starmart.plans.silver import dim_brand
from starmart.sources.scratch import stage


def build_product_name_variants(sales: DataFrame) -> DataFrame:
    """Build a product dimension with one row per code and raw name. Its ``brand_id`` is therefore not unique."""
    variants = stage(sales.groupBy(CODE, PRODUCT_NAME).agg(F.count("*").alias(N_SALES)))
    variant_counts = variants.groupBy(CODE).agg(F.count("*").alias("n_spellings"))
    return join_lookup(
        variants, variant_counts, [CODE], "inner", size="n_spellings"
    ).select(
        surrogate_key(F.col(CODE)).alias("brand_id"),
        CODE,
        PRODUCT_NAME,
        *split_brand_and_flavor(F.col(PRODUCT_NAME)),
        N_SALES,
        "n_spellings",
    )


def inflated_brand_months(mart: SalesMart) -> DataFrame:
    """Compare actual monthly brand sales with those from a star schema using ``build_product_name_variants``.

    Use this to explain why totals drop after migrating from such a schema, where a code with k name variants
    joins to k rows when the fact table is built and again at query time. That k-squared fan-out is applied here
    as a weight on the code's totals to avoid a row explosion.
    """
    variants = build_product_name_variants(mart.sales)
    weights = union_all(
        [
            variants.groupBy(CODE, "brand").agg(F.sum("n_spellings").alias("fan_out")),
            dim_brand(variants).select(
                CODE, "brand", F.lit(True).alias("is_true_brand")
            ),
        ]
    )
    return (
        mart.totals(CODE, "year", "month")
        .join(weights, CODE)
        .groupBy(F.col("brand").alias("brand_name"), "year", "month")
        .agg(
            to_cents(F.sum(F.col(TOTAL) * F.col("fan_out"))).alias(
                "original_sales_usd"
            ),
            to_cents(sum_if(F.col("is_true_brand"), TOTAL)).alias(TOTAL),
        )
        .where(F.isnotnull("original_sales_usd"))
    )
