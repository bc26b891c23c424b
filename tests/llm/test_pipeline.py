"""End-to-end pipeline tests on synthetic documents, each designed to exercise one stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.encoding import decode_ids
from starmart.llm.inputs import SCHEMAS
from starmart.llm.pieces import load_vocabulary
from starmart.sources.scratch import stage
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, table


def write_corpus(spark, data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        table(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    clean_texts = {i: generate_text(i, 100 + 5 * i, 20 + i) for i in range(40)} | {
        40: generate_text(40, 200),
        41: None,
        42: "",
    }
    low_quality_texts = {
        i: generate_text(i, 150).upper().replace(" ", "!! ") for i in range(50, 62)
    }
    benchmark_item = generate_text(70, 25)
    overlapping_texts = {
        80: f"{generate_text(80, 90, 30)}\n{clean_texts[0]}",
        81: clean_texts[1],
        82: clean_texts[40] + " and more",
        83: f"{generate_text(83, 150, 30)} {benchmark_item}",
    }
    texts = [
        *(clean_texts | low_quality_texts | overlapping_texts).items(),
        (2, clean_texts[2]),
        (None, generate_text(90, 150, 30)),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (doc_id, text, None, "made up", len(text or "")) for doc_id, text in texts
        ],
        labels=[
            (doc_id, int(doc_id in clean_texts), None)
            for doc_id in [*clean_texts, *range(50, 60)]
        ],
        benchmark=[(1, benchmark_item), (None, None)],
    )
    colliding_columns = {
        name: F.lit("mine")
        for name in ("score", "row", "n_removed", "class_id", "digest", "contaminated")
    }
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        colliding_columns
    )

    for (_, apply_stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality_texts), {81}, {42, 82}, {83}]
    ):
        input_df, docs_df = docs_df, stage(apply_stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs_df.collect()
        } == expected_dropped_ids

    decoded_df = decode_ids(
        corpus_pipeline.encode(spark, docs_df, data_dir), load_vocabulary()
    )
    retained_docs = [
        *list(clean_texts.items())[:-1],
        (80, generate_text(80, 90, 30)),
        texts[-1],
    ]
    expected = [
        (doc_id, text, len(text or ""), True, *["mine"] * len(colliding_columns))
        for doc_id, text in retained_docs
    ]
    assert_same_rows(
        decoded_df.select("doc_id", "text", "n_chars", "lossless", *colliding_columns),
        expected,
    )


def test_returns_empty_result_for_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
        "lossless",
    ]
    assert result_df.isEmpty()
