"""Edit-distance matching using equi-joins instead of all-pairs comparison."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_one_edit_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Emit one row and ``edit_key`` for each way to insert a wildcard into a string or replace a character with one.

    Two strings share a key if and only if they are equal or one insertion, deletion or substitution apart. Keys
    are hashed, so their size is independent of the string length.
    """
    position = F.col("_at")
    n_replaced = F.col("_covered")
    pattern = F.concat_ws(
        ":",
        position,
        F.left(text_col, position),
        F.substr(text_col, position + n_replaced + 1),
    )
    return (
        df.withColumn("_covered", F.explode(F.lit([0, 1])))
        .withColumn("_at", F.explode(F.sequence(F.lit(0), F.length(text_col))))
        .where(position + n_replaced <= F.length(text_col))
        .select(*df.columns, F.unhex(F.sha2(pattern, 256)).alias("edit_key"))
    )


def fuzzy_join(
    left: DataFrame, right: DataFrame, on: tuple[str, str], max_distance: int
) -> DataFrame:
    """Join rows whose ``on`` columns are at most ``max_distance`` edits apart, adding the Levenshtein ``distance``.

    Each right-side string is split into ``max_distance + 1`` segments, so any match contains at least one segment
    unchanged and only slightly shifted (Li et al., Pass-Join, VLDB 2011). Only rows that share a segment are
    compared.
    """
    left_col, right_col = on
    segments = range(max_distance + 1)
    deltas = range(-max_distance, max_distance + 1)
    length = F.col("_length")
    segment = F.col("_piece")

    def extract_segment(text_col: str, shift: Column) -> Column:
        start, end = (
            F.floor(index * length / len(segments)).cast("int")
            for index in (segment, segment + 1)
        )
        return F.when(
            start + shift >= 0, F.substr(text_col, start + shift + 1, end - start)
        )

    # Edits before a segment shift it, and edits after it account for the remaining length difference.
    alignments = [
        F.struct(
            F.lit(length_diff).alias("_longer"),
            F.lit(index).alias("_piece"),
            F.lit(shift).alias("_shift"),
        )
        for length_diff, index, shift in product(deltas, segments, deltas)
        if abs(shift) + abs(length_diff - shift) <= max_distance
    ]
    probes = (
        left.select("*", F.inline(F.array(*alignments)))
        .withColumn("_length", F.length(left_col) - F.col("_longer"))
        .withColumn("_text", extract_segment(left_col, F.col("_shift")))
    )
    indexed = (
        right.withColumn("_length", F.length(right_col))
        .withColumn("_piece", F.explode(F.lit(list(segments))))
        .withColumn("_text", extract_segment(right_col, F.lit(0)))
    )
    return (
        probes.join(indexed, ["_length", "_piece", "_text"])
        .select(
            *left.columns,
            *right.columns,
            F.levenshtein(left_col, right_col).alias("distance"),
        )
        .where(F.col("distance") <= max_distance)
        .distinct()
    )
