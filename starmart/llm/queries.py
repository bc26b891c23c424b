"""Corpus queries that apply each operator to a full table with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_contamination
from starmart.llm.encoding import encode_texts
from starmart.llm.examples import labelled_texts
from starmart.llm.inputs import read_table
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.neighbours import build_index
from starmart.llm.pieces import load_vocabulary
from starmart.llm.quality import QualityModel, fit_quality_model, score_quality
from starmart.llm.recall import search_to_recall
from starmart.llm.secrets import PATTERNS, find_secrets
from starmart.llm.token_counts import count_tokens
from starmart.llm.toxicity import learn_lexicon, score_toxicity
from starmart.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_token_rules,
)

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
# Minimum score for a classifier to predict label 1.
THRESHOLD = 0.3
# Maps each label to (number of folds, fold held out from training).
HELD_OUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}
# Sampling interval for query vector ids, and number of neighbours per query.
QUERY_SPACING, N_NEIGHBOURS = 50, 5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: word counts, a count and digest of matched items, and spans."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
        _joined(F.col("spans"), "start", "end").alias("spans"),
    )


def sampled_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids from a reproducibly sampled segmentation, and whether they decode losslessly."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), load_vocabulary(model_path)
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "lossless")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using site rules, falling back to token rules mined from the pages they match."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    token_rules = mine_token_rules(apply_site_rules(pages, SITE_RULES))
    return classify_urls(pages, SITE_RULES, token_rules).drop("url")


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count, and the score and length of its most likely unigram segmentation."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary(model_path)
    )
    return counts.select("doc_id", "n_tokens", "n_best_pieces", "best_score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's regex-matched secrets, and the spans of all its findings."""
    findings = find_secrets(read_table(spark, data_dir, "documents"))
    pattern_kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(
            _joined(filter_by_kind(*pattern_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _joined(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labelled documents, holding out 25%."""
    lexicon = learn_lexicon(_training_texts(spark, data_dir, "toxic"))
    scored = score_toxicity(read_table(spark, data_dir, "documents"), lexicon)
    return scored.select(*_prediction_columns("toxic"), "n_hits")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passage of three or more lines that occurs earlier in the corpus."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "removed_lines", _joined(F.col("removed_lines"), "start", "end")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, named by its smallest id, and the group's size."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "class_size"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of the labels from training."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(*_prediction_columns("quality"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five cosine nearest neighbours of each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_SPACING == 0)
    return search_to_recall(build_index(embeddings), queries, N_NEIGHBOURS)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    return fit_quality_model(_training_texts(spark, data_dir, "quality"))


def _training_texts(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(label))
    return labelled_texts(read_table(spark, data_dir, "documents"), labels, label)


def _is_held_out(label: str) -> Column:
    n_folds, fold = HELD_OUT_FOLDS[label]
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _prediction_columns(label: str) -> list[Column | str]:
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return [
        "doc_id",
        _is_held_out(label).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _joined(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between each span's fields."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
