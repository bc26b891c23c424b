"""Test secret detection against a Python regex reference. All credentials are synthetic."""

import base64
import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.secrets import (
    CHARACTER_CLASSES,
    find_secrets,
    redact,
    window_entropies,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_text,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zp2LxV9mKd4RtB8wYc1NhJ6sGf3TaE"


def match_known_secret_patterns(text):
    patterns = [
        ("assign", f"(?ai){SECRET_ASSIGNMENT_PATTERN}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    return sorted(
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, regex, group, min_length) in enumerate(patterns)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    )


def test_secret_findings_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "paſſwd",
        "Secret",
        ":",
        "=",
        " ",
        '"',
        "AKIA",
        "0123abcd" * 2,
        "X9" * 8,
        "😀",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token:token:abcdef",
        "é token = 'abcdef' " * 5000,
        generate_text(1, 50_000) + " passwd=123456",
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    findings = queries.secret_findings(spark, str(tmp_path)).toArrow().sort_by("doc_id")

    expected = []
    for doc_id, (text, spans) in enumerate(zip(texts, findings["spans"].to_pylist())):
        expected_spans = [
            f"{kind}:{start}:{end}"
            for start, _, end, kind in match_known_secret_patterns(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
            )
        )
        assert [
            span for span in spans.split(",") if span and not span.startswith("entropy")
        ] == expected_spans
    assert_same_rows(findings.drop_columns("spans"), expected)


@pytest.mark.parametrize("chars", CHARACTER_CLASSES, ids=lambda chars: chars.kind)
def test_window_entropies_match_shannon_entropy(spark, chars):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    sizes = [(2, 24), (1, 40), (5, 215), (5, 216), (64, 1000)]
    texts = [
        "".join(rng.choices(chars.alphabet[:n_chars], k=length))
        for n_chars, length in sizes
    ]
    entropies = collect_column_by_doc_id(
        documents(spark, texts).withColumn(
            "bits", window_entropies(F.col("text"), chars)
        ),
        "bits",
    )
    for text, bits in zip(texts, entropies):
        windows = [
            text[i : i + chars.window] for i in range(len(text) - chars.window + 1)
        ]
        assert bits == pytest.approx(list(map(entropy, windows)), abs=1e-5)


def test_detects_high_entropy_strings_and_ignores_benign_strings(spark):
    blob = base64.b64encode(random.Random(3).randbytes(30_000)).decode()
    benign_texts = [
        "123e4567-e89b-12d3-a456-426614174000",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "the_quick_brown_fox_jumps_over/a-lazy-dog",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    docs_df = documents(
        spark,
        [f"😀 {RANDOM_KEY}.", "A" * 100 + RANDOM_KEY + "A" * 100, blob, *benign_texts],
    )
    key_spans, padded_spans, blob_spans, *benign_spans = collect_column_by_doc_id(
        find_secrets(docs_df), "secrets"
    )
    assert key_spans == [{"kind": "entropy_base64", "start": 2, "end": 34}]
    assert (
        len(padded_spans) == 1
        and 90 < padded_spans[0]["start"] <= 100
        and 132 <= padded_spans[0]["end"] < 142
    )
    assert sum(span["end"] - span["start"] for span in blob_spans) > 0.99 * len(blob)
    assert not any(benign_spans)
    assert all(
        collect_column_by_doc_id(find_secrets(docs_df, allow_list=[]), "secrets")[4:7]
    )


@pytest.mark.parametrize(
    "letters", [ascii_lowercase, ascii_uppercase], ids=["lower", "upper"]
)
@pytest.mark.parametrize("numerals", [digits, "234567"], ids=["alphanumeric", "base32"])
def test_detects_single_case_random_keys(spark, letters, numerals):
    # These keys are synthetic, not real credentials.
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(letters + numerals, k=length))
        for length in (24, 32)
        for _ in range(1000)
    ]
    is_detected = list(
        map(
            bool,
            collect_column_by_doc_id(find_secrets(documents(spark, keys)), "secrets"),
        )
    )
    assert sum(is_detected[:1000]) >= 975 and sum(is_detected[1000:]) >= 995


def test_single_case_classes_ignore_hex_strings_words_and_repeats(spark):
    # This key is synthetic, not a real credential.
    texts = [
        "9F3A7C1E5B0D8246E1C7A3F95D0B",
        "thequickbrownfoxjumpsoverthelazydog",
        "xyz123" * 6,
        "XYZ123" * 6,
    ]
    key_spans, *benign_spans = collect_column_by_doc_id(
        find_secrets(documents(spark, texts)), "secrets"
    )
    assert key_spans == [{"kind": "entropy_hex", "start": 0, "end": 28}]
    assert not any(benign_spans)


def test_redaction_masks_overlapping_findings_once(spark):
    findings_df = find_secrets(
        documents(spark, [f"é token='{'1f' * 20}' and {RANDOM_KEY}!", "plain", None])
    )
    masked_df = findings_df.withColumn(
        "masked", redact(F.col("text"), F.col("secrets"))
    )
    assert collect_column_by_doc_id(masked_df, "masked") == [
        "é [SECRET]' and [SECRET]!",
        "plain",
        None,
    ]
