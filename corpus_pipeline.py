"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.encoding import encode_texts
from starmart.llm.inputs import read_table
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_dedup import drop_near_duplicates
from starmart.llm.pieces import load_vocabulary
from starmart.llm.quality import drop_low_quality
from starmart.llm.queries import THRESHOLD, quality_model
from starmart.sources.scratch import IterationCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), THRESHOLD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, update ``n_chars`` and drop documents that become blank as a result.

    Documents with nothing removed pass through unchanged, including those with null or empty text.
    """
    cleaned = remove_repeated_lines(
        docs.select(F.struct("*").alias("row"), "doc_id", "text")
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    output_rows = F.when(is_unchanged, F.array("row")).when(
        F.col("text").rlike(r"\S"), F.array(updated_row)
    )
    # Explode zero or one row instead of filtering: predicate pushdown would evaluate the line removal twice.
    return cleaned.select(F.inline(output_rows))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Repeated rows are a group, and so are all null and empty texts.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with sampled ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Empty text yields no token ids, and null text yields null.
    """
    return encode_texts(docs, load_vocabulary()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, apply_stage in STAGES:
        docs = checkpoint.stage(apply_stage(spark, docs, sf_dir))
    return docs
