"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.copies import number_duplicates
from starmart.operators.skew import join_lookup
from starmart.sources.scratch import stage

# The accept and reject thresholds fail with probability exp(-_CONFIDENCE), about 1e-30, per stratum.
_CONFIDENCE = 69.0


def stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` rows, rounded up, for each value of the non-null column ``stratum_col``.

    Selects the rows with the lowest scores. A score is a hash of the row and its ``copy_no``, so the sample is
    independent of row order and task retries, and duplicate rows are separate candidates. Rows outside the
    thresholds are accepted or rejected immediately, so only a waitlist of about the square root of the sample
    size is sorted (Meng, ICML 2013).
    """
    stratum_sizes = stage(df.groupBy(stratum_col).agg(F.count("*").alias("_size")))
    stratum_size = F.col("_size")
    score = F.col("_draw")
    sample_size = F.col("_wanted")
    fraction = sample_size / stratum_size
    slack = _CONFIDENCE / stratum_size
    reject_threshold = fraction + slack + F.sqrt(slack * slack + 2 * slack * fraction)
    accept_threshold = (
        fraction + slack * 2 / 3 - F.sqrt(slack * slack * 4 / 9 + 2 * slack * fraction)
    )

    row_json = F.to_json(F.struct(*df.columns))
    candidates = stage(
        join_lookup(number_duplicates(df), stratum_sizes, [stratum_col])
        .withColumn("_wanted", F.ceil(stratum_size / one_in))
        .withColumn(
            "_draw", F.xxhash64(F.lit(seed), row_json, "copy_no") / 2.0**64 + 0.5
        )
        .where(score <= reject_threshold)
        .withColumn("_accepted", score < accept_threshold)
    )
    accepted_counts = candidates.groupBy(stratum_col).agg(
        F.count_if("_accepted").alias("_taken")
    )
    window = Window.partitionBy(stratum_col).orderBy(score, *df.columns)
    waitlist_sample = (
        candidates.where(~F.col("_accepted"))
        .join(accepted_counts, stratum_col)
        .withColumn("_place", F.col("_taken") + F.row_number().over(window))
        .where(F.col("_place") <= sample_size)
    )
    return (
        candidates.where("_accepted")
        .select(*df.columns)
        .union(waitlist_sample.select(*df.columns))
    )
