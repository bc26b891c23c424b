"""Detect benchmark questions and answers in a corpus with one Aho-Corasick automaton and a single scan.

Texts are normalised by lowercasing A to Z and treating non-alphanumeric ASCII characters as word
boundaries. Each item is split into half-window anchors, so each of its windows contains a complete anchor. The
automaton finds the anchors, and the few windows around each are then verified by exact lookup. The automaton
therefore stores each benchmark word once, rather than once per window that contains it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows
from starmart.llm.expressions import merge_spans, text_digest, with_fields
from starmart.llm.words import SPACE, normalize_bytes
from starmart.operators.frames import union_all, unique_column_name
from starmart.operators.ranking import running_total
from starmart.operators.skew import join_lookup
from starmart.sources.scratch import stage

WINDOW_WORDS = 10
# Bytes of benchmark text per automaton. The automaton and its windows use about 70 times as much memory.
AUTOMATON_TEXT_BYTES = 6 * 2**20

_SPANS = "array<struct<start: int, end: int>>"
_FINDINGS = ("items", "word_spans", "spans")

# Maps each normalised window to the ids of the items that contain it.
ItemsByWindow = dict[bytes, list]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark.

    ``item_texts`` names the benchmark's text columns, such as question and answer. A text with fewer than
    ``window_words`` words is a single window. Adds ``n_words``; ``n_hit``, the number of words covered by
    matching windows; ``items``, the sorted ids of the matched items; ``spans``, the match offsets in
    the original text; and ``contaminated``.

    Null or empty texts have no words, and such items match nothing. Items with a null id produce hits but
    are not listed. Duplicate items count once, and duplicate documents each keep their row. Texts of any length
    are scanned in full, without a shuffle. A benchmark larger than ``automaton_text_bytes`` is split into chunks
    of that size; each extra chunk costs one more scan and does not change the result.
    """
    items = benchmark.select(
        F.col(item_id).alias("id"), F.explode(F.array(*item_texts)).alias("text")
    )
    *other_chunks, last_chunk = _split_items(
        items.where(F.col("text") != ""), automaton_text_bytes
    )
    findings_col = unique_column_name(docs, "found")
    other_col = unique_column_name(docs, "elsewhere")
    scanned = docs.withColumn(findings_col, _scan(text, last_chunk, window_words))
    if other_chunks:
        digest_col = unique_column_name(docs, "digest")
        hits = _hits_by_text(docs, text, other_chunks, window_words).toDF(
            digest_col, other_col
        )
        joined = join_lookup(
            scanned.withColumn(digest_col, text_digest(text)), hits, [digest_col]
        )
        scanned = joined.withColumn(
            findings_col, _merge_findings(F.col(findings_col), F.col(other_col))
        ).drop(digest_col, other_col)
    return with_fields(scanned, _summarize_findings(F.col(findings_col))).drop(
        findings_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text"
) -> DataFrame:
    """Drop documents that contain any window of a benchmark item, returning only the input columns."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        find_contamination(packed, benchmark)
        .where(~F.col("contaminated"))
        .select("row.*")
    )


def build_automaton(
    items: Iterable[tuple[object, str]], window_words: int
) -> tuple[ahocorasick.Automaton, ItemsByWindow]:
    """Build an automaton mapping each anchor to its word count, and an index of item ids by window.

    Anchors and windows are padded with a space on both sides. An item that is a single window is its own anchor.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    items_by_window = defaultdict(list)
    for item_id, text in items:
        if words := normalize_bytes(text.encode()).split():
            for start in range(max(len(words) - window_words, 0) + 1):
                items_by_window[
                    _join_and_pad(words[start : start + window_words])
                ].append(item_id)
            anchor_words = (
                len(words) if len(words) <= window_words else (window_words + 1) // 2
            )
            for start in range(0, len(words) - anchor_words + 1, anchor_words):
                automaton.add_word(
                    _join_and_pad(words[start : start + anchor_words]).decode(
                        "latin-1"
                    ),
                    anchor_words,
                )
    automaton.make_automaton()
    return automaton, dict(items_by_window)


def scan_text(
    automaton: ahocorasick.Automaton,
    items_by_window: ItemsByWindow,
    window_words: int,
    utf8: bytes,
) -> tuple[int, list, list, list]:
    """Return a text's word count, matched item ids, and merged match spans in words and in code points."""
    normalized = normalize_bytes(utf8)
    words = normalized.split()
    candidates = _candidate_windows(automaton, _join_and_pad(words), window_words)
    hits = {span: window for span, window in candidates if window in items_by_window}
    if not hits:
        return len(words), [], [], []

    starts, ends = np.sort(list(hits), axis=0).T
    gaps = starts[1:] >= ends[:-1]
    starts = starts[np.r_[True, gaps]]
    ends = ends[np.r_[gaps, True]]

    # Dropping UTF-8 continuation bytes leaves one byte per code point.
    byte_values = np.frombuffer(normalized, np.uint8)
    in_word = byte_values[(byte_values & 0xC0) != 0x80] != SPACE
    word_start, word_end = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    item_ids = sorted(
        set().union(*map(items_by_window.get, set(hits.values()))) - {None}
    )
    return (
        len(words),
        item_ids,
        list(zip(starts, ends)),
        list(zip(word_start[starts], word_end[ends - 1])),
    )


def _candidate_windows(
    automaton: ahocorasick.Automaton, normalized: bytes, window_words: int
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Yield the word span and text of each matched anchor and of every window that contains it."""
    anchors = (
        list(automaton.iter(normalized.decode("latin-1"))) if len(automaton) else []
    )
    spaces = (
        np.flatnonzero(np.frombuffer(normalized, np.uint8) == SPACE).tolist()
        if anchors
        else []
    )
    for end_offset, anchor_words in anchors:
        # An anchor ends on its trailing space, so that space's index is the end of its word span.
        end = bisect_left(spaces, end_offset)
        window_starts = range(
            max(end - window_words, 0),
            min(end - anchor_words + 1, len(spaces) - window_words),
        )
        for start, stop in [
            (end - anchor_words, end),
            *((i, i + window_words) for i in window_starts),
        ]:
            yield (start, stop), normalized[spaces[start] : spaces[stop] + 1]


def _join_and_pad(words: Sequence[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def _split_items(items: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    """Split items into chunks small enough to collect. A chunk may exceed ``chunk_bytes`` by less than one item."""
    item_bytes = F.octet_length("text")
    total_bytes = items.select(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= chunk_bytes:
        return [items]
    staged = stage(running_total(items, ["id", "text"], item_bytes))
    chunk_id = F.floor((F.col("running_total") - 1) / chunk_bytes)
    return [
        staged.where(chunk_id == i).select("id", "text")
        for (i,) in staged.select(chunk_id).distinct().collect()
    ]


def _scan(text: str, items: DataFrame, window_words: int) -> Column:
    matcher_bc = items.sparkSession.sparkContext.broadcast(
        build_automaton(items.collect(), window_words)
    )
    id_type = items.schema["id"].dataType.simpleString()
    schema = (
        f"n_words bigint, items array<{id_type}>, word_spans {_SPANS}, spans {_SPANS}"
    )
    return map_rows(
        lambda utf8: scan_text(*matcher_bc.value, window_words, utf8 or b""),
        schema,
        F.col(text).cast("binary"),
    )


def _hits_by_text(
    docs: DataFrame, text: str, chunks: Sequence[DataFrame], window_words: int
) -> DataFrame:
    """Return each matching text's digest and findings. Chunks run sequentially, so a task holds one automaton."""
    digest = text_digest(text).alias("digest")
    scans = (
        docs.select(digest, _scan(text, chunk, window_words).alias("found"))
        for chunk in chunks
    )
    hits = union_all(
        [stage(scan.where(F.size("found.spans") > 0).distinct()) for scan in scans]
    )
    findings = [
        F.flatten(F.collect_list(f"found.{name}")).alias(name) for name in _FINDINGS
    ]
    return stage(hits.groupBy("digest").agg(F.struct(*findings).alias("found")))


def _merge_findings(findings: Column, other: Column) -> Column:
    items, word_spans, spans = (
        F.coalesce(F.concat(findings[name], other[name]), findings[name])
        for name in _FINDINGS
    )
    return F.struct(
        findings["n_words"].alias("n_words"),
        F.sort_array(F.array_distinct(items)).alias("items"),
        merge_spans(word_spans["start"], word_spans["end"]).alias("word_spans"),
        merge_spans(spans["start"], spans["end"]).alias("spans"),
    )


def _summarize_findings(findings: Column) -> Column:
    n_hit = F.aggregate(
        findings["word_spans"],
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return F.struct(
        findings["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        findings["items"].alias("items"),
        findings["spans"].alias("spans"),
        (F.size(findings["spans"]) > 0).alias("contaminated"),
    )
