"""Contract tests for all text operators: edge-case rows, empty inputs and passthrough columns."""

import pytest
from pyspark.sql import functions as F

from starmart.llm.decontamination import find_contamination
from starmart.llm.encoding import encode_texts
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.pieces import load_vocabulary
from starmart.llm.quality import fit_quality_model, score_quality
from starmart.llm.queries import SITE_RULES
from starmart.llm.secrets import find_secrets
from starmart.llm.token_counts import count_tokens
from starmart.llm.toxicity import Lexicon, score_toxicity
from starmart.llm.urls import classify_urls
from tests.llm.corpus import EDGE_CASE_TEXTS, table

OPERATORS = {
    "contamination": lambda df: find_contamination(
        df, df.selectExpr("doc_id AS item_id", "*")
    ),
    "encoding": lambda df: encode_texts(df, load_vocabulary()),
    "urls": lambda df: classify_urls(df, SITE_RULES, [], url="text"),
    "token counts": lambda df: count_tokens(df, load_vocabulary()),
    "secrets": find_secrets,
    "toxicity": lambda df: score_toxicity(df, Lexicon({"nul": 1.0})),
    "lines": remove_repeated_lines,
    "near duplicates": find_near_duplicates,
    "quality": lambda df: score_quality(
        df, fit_quality_model(df.withColumn("label", F.lit(1)))
    ),
}
# Intermediate column names used by the operators and their joins, plus one name that needs quoting.
INTERNAL_COLUMN_NAMES = "result _result found elsewhere digest group document row id _salt _right_digest a.b".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_edge_cases_and_column_name_collisions(spark, name):
    empty_result_df = OPERATORS[name](table(spark, [], "doc_id bigint, text string"))
    assert empty_result_df.isEmpty()

    rows = [
        (None, None),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    invalid_utf8_df = spark.sql("SELECT 99L, CAST(X'61FF80' AS STRING)")
    output_columns = empty_result_df.columns[2:]
    colliding_columns = {
        column: F.lit("mine")
        for column in [*INTERNAL_COLUMN_NAMES, *map(str.upper, output_columns)]
    }
    result_df = OPERATORS[name](
        table(spark, rows, "doc_id bigint, text string")
        .union(invalid_utf8_df)
        .withColumns(colliding_columns)
    )
    assert result_df.dtypes == [
        *empty_result_df.dtypes[:2],
        *((column, "string") for column in INTERNAL_COLUMN_NAMES),
        *empty_result_df.dtypes[2:],
    ]

    result_rows = result_df.drop("text").collect()
    assert len(result_rows) == len(rows) + 1
    assert {row[column] for row in result_rows for column in INTERNAL_COLUMN_NAMES} == {
        "mine"
    }
    first, second = (row for row in result_rows if row.doc_id == 1)
    assert first == second


@pytest.mark.parametrize("name", ["secrets", "lines"])
def test_native_operators_use_no_python_udfs(spark, capsys, name):
    OPERATORS[name](
        spark.sql("SELECT id AS doc_id, string(id) AS text FROM range(3)")
    ).explain()
    assert "Python" not in capsys.readouterr().out
