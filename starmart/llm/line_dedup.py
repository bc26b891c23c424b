"""Removing passages that the corpus repeats, by windows of consecutive lines and with built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import indexes, let, merge_spans, with_fields
from starmart.operators.frames import unique_column_name
from starmart.operators.skew import join_lookup
from starmart.sources.scratch import stage

WINDOW_LINES = 3

# Two hashes make 128 bits, so that no two windows collide even among trillions.
_WINDOW = ["hash_a", "hash_b"]


def remove_repeated_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window_lines: int = WINDOW_LINES,
) -> DataFrame:
    """Take out of ``text`` every window of ``window_lines`` consecutive lines that has occurred before.

    The first occurrence is that in the document with the smallest id, and there the earliest. Windows overlap,
    so a longer passage goes whole, and a line goes if any later occurrence covers it. Lines are compared
    without outer spaces, tabs and carriage returns. Blank lines do not count, and go only from inside a
    window. Adds ``removed_lines``, merged spans of the original line numbers from 0, and ``n_removed``.

    Every row stays, if need be with an empty text. Null and empty texts, and those with too few lines, are
    unchanged. A null id comes after all others, and texts with one id are ordered by their hash. Rows equal
    in id and text are one document and get one result. Texts of any length are read whole, but only hashes
    are shuffled to find the repeats, and they are summed up in each task first.
    """
    document = F.struct(
        F.isnull(doc_id).alias("lacks_id"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )
    windows = stage(
        docs.select(
            document.alias("document"),
            F.inline(_hash_windows(F.col(text), window_lines)),
        )
    )
    place = F.struct("document", "start")
    firsts = windows.groupBy(*_WINDOW).agg(
        F.min(place).alias("first"), F.count("*").alias("n_copies")
    )
    repeated = stage(firsts.where(F.col("n_copies") > 1))
    later = join_lookup(windows, repeated, _WINDOW, "inner", size="n_copies").where(
        place != F.col("first")
    )
    covered = later.groupBy("document").agg(
        *(F.collect_set(edge).alias(edge) for edge in ("start", "end"))
    )
    removals = stage(
        covered.select(
            "document", merge_spans(F.col("start"), F.col("end")).alias("spans")
        )
    )

    key = unique_column_name(docs, "document")
    spans = unique_column_name(docs, "spans")
    marked = join_lookup(
        docs.withColumn(key, document), removals.toDF(key, spans), [key]
    )
    return with_fields(marked, _remove_line_spans(text, F.col(spans))).drop(key, spans)


def _hash_windows(text: Column, window_lines: int) -> Column:
    """The hashes of each window, with the number of its first line and of the line after its last."""

    def hashed(line: Column, number: Column) -> Column:
        return let(
            F.btrim(line, F.lit(" \t\r")),
            lambda content: F.when(
                content != "",
                F.struct(number.alias("number"), F.xxhash64(content).alias("hash")),
            ),
        )

    def windows(lines: Column) -> Column:
        def window(first: Column) -> Column:
            hashes = [lines[first + n]["hash"] for n in range(window_lines)]
            return F.struct(
                *(
                    F.xxhash64(F.lit(seed), *hashes).alias(name)
                    for seed, name in enumerate(_WINDOW)
                ),
                lines[first]["number"].alias("start"),
                (lines[first + window_lines - 1]["number"] + 1).alias("end"),
            )

        return F.transform(indexes(F.size(lines) - window_lines + 1), window)

    return let(F.array_compact(F.transform(F.split(text, "\n"), hashed)), windows)


def _remove_line_spans(text: str, spans: Column) -> Column:
    """The text without the lines in ``spans``, which may be null, and an account of what went."""

    def rest(lines: Column) -> Column:
        after = F.array_prepend(spans["end"], 0)
        before = F.array_append(spans["start"], F.size(lines))
        kept = F.zip_with(
            after, before, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(kept), "\n")

    removed = F.coalesce(spans, F.array())
    return F.struct(
        F.when(spans.isNull(), F.col(text))
        .otherwise(let(F.split(text, "\n"), rest))
        .alias(text),
        removed.alias("removed_lines"),
        F.aggregate(removed, F.lit(0), lambda n, span: n + span["end"] - span["start"])
        .cast("long")
        .alias("n_removed"),
    )
