"""Select labelled training examples for text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 100_000


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    doc_id: str = "doc_id",
    text: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the document ``text`` and ``label`` (0 or 1) for up to ``max_examples`` labelled ids.

    The ids with the smallest hashes are selected, so the sample is deterministic. The limit allows the labels to be
    broadcast, so no text is shuffled. Rows with a null id or any other label are ignored, ids with conflicting
    labels are excluded, and null text is treated as empty.
    """
    valid_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    )
    valid_labels = valid_labels.where(F.isnotnull("id") & F.col("label").isin(0, 1))
    # Downsample first so the sort does not send ``max_examples`` rows from every partition to a single task.
    sample_key = F.pmod(F.xxhash64("id"), F.lit(2**40)) / 2**40
    sampled = valid_labels.where(
        sample_key < 2 * max_examples / max(valid_labels.count(), 1)
    )
    consistent_labels = (
        sampled.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .where(F.col("label").isin(0, 1))
    )
    selected_labels = consistent_labels.orderBy(sample_key, "id").limit(max_examples)
    texts = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    return texts.join(F.broadcast(selected_labels), "id").select(
        "text", F.col("label").cast("int")
    )
