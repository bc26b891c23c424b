"""Helpers for building and querying small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.inputs import SCHEMAS

SYLLABLES = "ba ne ri so tu la mi ko de ga ñu zé".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n",
    "  two  spaces   and    more ",
    "tab\tand\r\nline ends\n",
    "a literal ▁ mark, <s> and <0x41>",
    "nul \x00 and 😀👩‍👩‍👧 and \U0010ffff",
    "日本語のテキスト𠮷と한국어",
    "İstanbul ﬁ ½ e\u0301",
    "a" * 3000,
    " " * 100,
]


def generate_text(seed: int, n_words: int, words_per_line: int = 10**9) -> str:
    """Generate random words in lines of ``words_per_line``. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def tokenize_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text into word tokens for comparison."""
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions."""
    return spark.createDataFrame(rows, schema).coalesce(2)


def collect_column_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect one column as a list ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def read_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.register(name, read_table(data_dir, name))
    return connection.sql(query).to_arrow_table()
