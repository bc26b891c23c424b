"""Near-duplicate detection using DartMinHash signatures of word shingles and locality-sensitive hashing (LSH).

Texts whose signatures match in a band share an LSH bucket. To avoid an all-pairs comparison within a bucket:

1. Each member is compared exactly with the bucket's hub, and the verified edges form connected components.
2. If a bucket still spans several groups, its members go through a prefix filter (Xiao et al., WWW 2008),
   which finds every cross-group pair that can reach the threshold. Those candidate pairs are verified too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows
from starmart.llm.darts import band_keys, dart_signature, unit_cells, weighted_shingles
from starmart.llm.expressions import text_digest, valid_text, with_fields
from starmart.operators.components import connected_components
from starmart.operators.frames import unique_column_name
from starmart.operators.skew import join_lookup, join_salted, tiled_join
from starmart.sources.scratch import stage

_ROUNDING_TOLERANCE = 1e-9


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH parameters. The defaults miss 3 in a million pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5


def find_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Add ``class_id`` and ``class_size``, the smallest id and row count of each document's near-duplicate group.

    Two texts match if the Jaccard similarity of their count-weighted shingles reaches the threshold. Matches are
    verified exactly on the full texts, and each group is a connected component of the matches.
    Case, ASCII punctuation and whitespace are ignored. A text without words is grouped only with identical texts,
    and null is treated as empty. Repeated rows count as ordinary duplicates, and ``class_id`` is null only if every
    id in the group is null.
    """
    digest_col = unique_column_name(docs, "digest")
    group_col = unique_column_name(docs, "group")
    keyed_df = _with_dedup_keys(docs, doc_id, text)
    groups = _duplicate_groups(keyed_df, _deduplicate_rows(keyed_df), similarity)
    lookup = groups.select(
        F.col("digest").alias(digest_col),
        F.struct("class_id", "class_size", "n_rows").alias(group_col),
    )
    joined = join_lookup(
        docs.withColumn(digest_col, text_digest(text)),
        lookup,
        [digest_col],
        size=f"{group_col}.n_rows",
    )
    membership = F.struct(
        F.coalesce(f"{group_col}.class_id", doc_id).alias("class_id"),
        F.coalesce(f"{group_col}.class_size", F.lit(1)).alias("class_size"),
    )
    return with_fields(joined, membership).drop(digest_col, group_col)


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicates`` group, with the input columns only."""
    keyed_df = _with_dedup_keys(docs, doc_id, text)
    deduped_df = _deduplicate_rows(keyed_df)
    joined = join_lookup(
        deduped_df,
        _duplicate_groups(keyed_df, deduped_df, similarity),
        ["digest"],
        size="n_rows",
    )
    is_canonical = (F.col("digest") == F.col("leader")) & F.col("id").eqNullSafe(
        F.col("class_id")
    )
    return joined.where(F.isnull("leader") | is_canonical).select("row.*")


def _with_dedup_keys(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.struct("*"), doc_id, text_digest(text), valid_text(text)).toDF(
        "row", "id", "digest", "text"
    )


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on id and digest. Ids are counted first, so only texts with a duplicate id are shuffled."""
    dup_ids = stage(
        df.groupBy("id").agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)
    )
    if dup_ids.isEmpty():
        return df
    unique_df, dup_df = (
        join_lookup(df, dup_ids, ["id"], how, size="n_rows")
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(dup_df.dropDuplicates(["id", "digest"]))


def _duplicate_groups(
    keyed_df: DataFrame, deduped_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``digest``, ``n_rows`` and the group's id, size and ``leader`` for each text in a multi-row group."""
    bucketed = keyed_df.withColumn("buckets", _lsh_buckets(similarity))
    texts = stage(
        bucketed.groupBy("digest").agg(
            F.min("id").alias("id"),
            F.count("*").alias("n_rows"),
            F.first("buckets").alias("buckets"),
        )
    )
    members = _bucket_members(texts)
    # Read each text from its row with the smallest id, so exact duplicates cannot create a hot join key.
    join_keys = stage(
        texts.join(members.select("digest").distinct(), "digest").select("id", "digest")
    )
    matched = join_lookup(
        deduped_df,
        join_keys.withColumn("n_rows", F.lit(1)),
        ["id", "digest"],
        "left_semi",
        "n_rows",
    )
    sets = stage(matched.select("digest", _cell_hashes(similarity).alias("cells")))

    groups = connected_components(
        _verified(_hub_pairs(members), sets, similarity.threshold)
    )
    unresolved = stage(_unresolved_texts(_with_group(members, groups)))
    if not unresolved.isEmpty():
        pairs = _prefix_filter_pairs(
            sets.join(unresolved, "digest"), similarity.threshold
        )
        groups = connected_components(
            groups.union(_verified(pairs, sets, similarity.threshold))
        )

    grouped = _with_group(texts.drop("buckets"), groups)
    group_stats = grouped.groupBy("group").agg(
        F.min("id").alias("class_id"),
        F.sum("n_rows").alias("class_size"),
        F.min_by("digest", F.struct(F.isnull("id"), "id", "digest")).alias("leader"),
    )
    dup_groups = stage(group_stats.where(F.col("class_size") > 1))
    return stage(
        join_lookup(grouped, dup_groups, ["group"], "inner", size="class_size").drop(
            "group", "id"
        )
    )


def _lsh_buckets(similarity: SimilarityConfig) -> Column:
    def compute_buckets(text: str) -> np.ndarray | None:
        shingles, counts = weighted_shingles(text, similarity.shingle_words)
        if not len(shingles):
            return None
        signature = dart_signature(
            shingles, counts, similarity.n_bands * similarity.band_size
        )
        return band_keys(signature, similarity.n_bands)

    return map_rows(compute_buckets, "array<bigint>", F.col("text"))


def _cell_hashes(similarity: SimilarityConfig) -> Column:
    def hash_cells(text: str) -> np.ndarray:
        return unit_cells(*weighted_shingles(text, similarity.shingle_words))[0].view(
            np.int64
        )

    return map_rows(hash_cells, "array<bigint>", F.col("text"))


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one text. ``pull`` is the total size of a text's shared buckets."""
    exploded = texts.select("digest", F.explode("buckets").alias("bucket"))
    shared_buckets = stage(
        exploded.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    members = join_lookup(exploded, shared_buckets, ["bucket"], "inner", size="size")
    return stage(
        members.withColumn("pull", F.sum("size").over(Window.partitionBy("digest")))
    )


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's hub: the text with the highest ``pull``, which tends to be the original."""
    hubs = stage(
        members.groupBy("bucket", "size").agg(
            F.max_by("digest", F.struct("pull", "digest")).alias("hub")
        )
    )
    pairs = join_lookup(members.drop("size"), hubs, ["bucket"], "inner", size="size")
    return pairs.where(F.col("digest") != F.col("hub")).select("hub", "digest")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the digest ``pairs`` whose exact Jaccard similarity reaches the threshold."""
    candidates = stage(pairs.toDF("a", "b").distinct())
    for side in ("a", "b"):
        candidates = join_salted(candidates, sets.toDF(side, f"cells_{side}"), [side])
    overlap = F.size(F.array_intersect("cells_a", "cells_b"))
    min_overlap = (F.size("cells_a") + F.size("cells_b")) * threshold / (1 + threshold)
    return candidates.where(overlap >= min_overlap - _ROUNDING_TOLERANCE).select(
        "a", "b"
    )


def _with_group(texts: DataFrame, groups: DataFrame) -> DataFrame:
    joined = texts.join(groups.toDF("digest", "group"), "digest", "left")
    return joined.withColumn("group", F.coalesce("group", "digest"))


def _unresolved_texts(members: DataFrame) -> DataFrame:
    """Return the texts in buckets that span several groups, skipping buckets of two, whose pair is already checked."""
    candidates = members.where(F.col("size") > 2)
    buckets = candidates.groupBy("bucket", "size").agg(
        (F.min("group") != F.max("group")).alias("is_mixed")
    )
    mixed = stage(buckets.where("is_mixed"))
    return (
        join_lookup(candidates, mixed, ["bucket"], "left_semi", size="size")
        .select("digest", "group")
        .distinct()
    )


def _prefix_filter_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the cross-group candidate pairs that pass prefix and positional filtering.

    With cells sorted by ascending frequency, the overlap of two sets is at most the number of cells from their first
    shared cell onwards. This bounds the size of a set that first matches at a given cell (the ``room`` column).
    Boilerplate shared by many texts sorts last, where the bound is too small to generate any pairs.
    """
    cells = sets.select("digest", F.explode("cells").alias("cell"))
    shared_cells = stage(
        cells.groupBy("cell").agg(F.count("*").alias("uses")).where(F.col("uses") > 1)
    )
    n_left = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("uses"), "cell")
    )
    ranked = join_salted(cells, shared_cells, ["cell"], size="uses").select(
        "digest", "cell", n_left.alias("n_left")
    )
    with_sizes = ranked.join(
        sets.select("digest", "group", F.size("cells").alias("size")), "digest"
    )
    max_match_size = F.floor(
        F.col("n_left") * (1 + threshold) / threshold
        - F.col("size")
        + _ROUNDING_TOLERANCE
    )
    prefix_cells = with_sizes.where(
        max_match_size >= F.col("size") * threshold - _ROUNDING_TOLERANCE
    )
    prefixes = stage(
        prefix_cells.select(
            "cell", "digest", "group", "size", max_match_size.alias("room")
        )
    )

    # The smaller set of a pair always has room >= size. Build an inverted index of those by cell and group, and
    # probe only the postings of other groups, which avoids a self-join within a large group of duplicates.
    postings = prefixes.where(F.col("room") >= F.col("size")).toDF(
        "cell", "other", "shelf", "other_size", "other_room"
    )
    posting_stats = stage(
        postings.groupBy("cell", "shelf").agg(
            F.count("*").alias("n_sets"), F.min("other_size").alias("least_size")
        )
    )
    probes = join_salted(prefixes, posting_stats, ["cell"]).where(
        (F.col("group") != F.col("shelf"))
        & (F.least("room", "size") >= F.col("least_size"))
    )
    inverted_index = join_salted(
        postings, posting_stats.drop("least_size"), ["cell", "shelf"], size="n_sets"
    )
    candidates = tiled_join(
        probes, inverted_index, ["cell", "shelf"], size="n_sets", salt="other"
    )
    size_filter = (F.col("other_size") <= F.least("room", "size")) & (
        F.col("size") <= F.col("other_room")
    )
    return candidates.where(size_filter).select(
        F.least("digest", "other"), F.greatest("digest", "other")
    )
