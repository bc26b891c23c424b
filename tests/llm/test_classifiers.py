"""Test the quality and toxicity classifiers on held-out data. All texts and insults are made up for the tests."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm import queries
from starmart.llm.examples import labelled_texts
from starmart.llm.quality import (
    RIDGE,
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    score_quality,
)
from starmart.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.compare import assert_same_rows, to_comparable_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_text,
    read_table,
    table,
)

EXAMPLE_SCHEMA = "text string, label int"
CLASSIFIERS = [
    (queries.quality_scores, "quality", 5, 0),
    (queries.toxicity_scores, "toxic", 4, 2),
]


def graded(seed):
    """Generate a (text, label) quality example: 1 for prose, 0 for low-quality text."""
    words = generate_text(seed, random.Random(seed).randint(40, 400)).split()
    low_quality_text = {
        0: " ".join(words).upper(),
        1: "### ".join(words),
        2: " ".join(words[:4] * 30),
    }.get(seed % 8)
    return (low_quality_text, 0) if low_quality_text else (" ".join(words), 1)


def spiced(seed):
    """Generate a (text, label) toxicity example: 1 if about one word in thirty is an insult with stem ``grux``."""
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(20, 300)).split()
    if seed % 5 == 0:
        words += [
            f"grux{rng.choice('aeiou')}{rng.choice('klmnp')}"
            for _ in range(2 + len(words) // 30)
        ]
    return " ".join(rng.sample(words, len(words))), int(seed % 5 == 0)


def test_labelled_texts_skips_invalid_labels_and_respects_max_examples(spark):
    docs_df = documents(spark, ["zero", None, "two", "three", "four", *["more"] * 50])
    rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (99, 1),
    ]
    assert_same_rows(
        labelled_texts(docs_df, table(spark, rows, "doc_id bigint, y int"), "y"),
        [("zero", 1), ("", 0)],
    )
    assert (
        labelled_texts(
            docs_df, docs_df.selectExpr("doc_id", "1 AS y"), "y", max_examples=10
        ).count()
        == 10
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    kernel = np.exp(-np.square((points[:, None] - points) / bandwidths).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_quality_model_matches_in_memory_fit_and_classifies_held_out_texts(spark):
    training = list(map(graded, range(160)))
    held_out = list(map(graded, range(160, 240)))
    model = fit_quality_model(table(spark, training, EXAMPLE_SCHEMA))
    features = model.features(
        np.array([document_statistics(text) for text, _ in training])
    )
    labels = np.array([label for _, label in training])
    residuals = labels - labels.mean() - features @ model.weights
    assert features.T @ residuals == pytest.approx(RIDGE * model.weights, abs=1e-8)
    assert all(np.diff(model.raw_scores) > 0) and all(np.diff(model.chances) >= 0)

    texts = [text for text, _ in held_out] + [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
    ]
    scores = collect_column_by_doc_id(
        score_quality(documents(spark, texts), model), "score"
    )
    assert [int(score >= 0.5) for score in scores[:80]] == [
        label for _, label in held_out
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[80] == scores[81]


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 0.5), ([("a", 1), (None, 1)], 1.0), ([("a", 0), ("a", 1)], 0.5)],
)
def test_quality_model_handles_degenerate_training_data(spark, rows, score):
    assert fit_quality_model(table(spark, rows, EXAMPLE_SCHEMA)).score("a") == score


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("you id1ot", ["idiot"]),
        ("you 1di0t", ["idiot"]),
        ("ldiot", []),
        ("1d10t, 1d1ot and id!ot", ["idiot"]),
        ("\u0456d\u0456\u043et", ["idiot"]),
        ("ｉｄｉｏｔ and @id\u200biot", ["idiot"]),
        ("$cumbag, tr@5h and 1o53r$$$ or l0ser$$$", ["loser", "scum*", "trash"]),
        ("an idiotic idiom", []),
        ("pond scum in the Trash-can", []),
        ("trash can trash", ["trash"]),
        ("455 apples", []),
        ("shut\n up, a55", ["ass", "shut up"]),
    ],
)
def test_lexicon_matches_obfuscated_terms_and_skips_exceptions(text, terms):
    lexicon = Lexicon(
        dict.fromkeys(["idiot", "scum*", "trash", "loser", "ass", "shut up"], 1.0)
    )
    assert lexicon.judge(text)[2] == terms


def test_toxicity_is_weighted_and_normalised_by_length(spark):
    texts = [
        "bad " + "x " * 99,
        "worse " + "x " * 99,
        "x " * 299 + "bad",
        "x " * 300_000 + "bad",
        None,
        "",
    ]
    scored_df = score_toxicity(
        documents(spark, texts), Lexicon({"bad": 1.0, "worse": 3.0})
    )
    assert collect_column_by_doc_id(scored_df, "score") == pytest.approx(
        -np.expm1([-0.5, -1.5, -0.25, -100 / 300_101, 0, 0])
    )


def test_learned_stem_matches_unseen_words(spark):
    lexicon = learn_lexicon(
        table(spark, [*map(spiced, range(150)), (None, 0), ("", 1)], EXAMPLE_SCHEMA)
    )
    assert max(lexicon.weights, key=lexicon.weights.get) == "grux*"
    assert all(
        (lexicon.judge(text)[0] >= 0.3) == label
        for text, label in map(spiced, range(150, 300))
    )
    assert lexicon.judge("gruxzz and GRUXYY")[0] >= 0.3


def test_lexicon_learns_rare_toxic_term_in_large_vocabulary(spark):
    # The insults are synthetic. The 4,096 more frequent ones expand to 24,576 terms, including their stems.
    toxic_text = " ".join(
        "".join(letters) + "ogrux" for letters in product("bcdfghjk", repeat=4)
    )
    rows = (
        [(toxic_text, 1)] * 4
        + [("zyxqua", 1)] * 3
        + [(generate_text(seed, 20), 0) for seed in range(100)]
    )
    lexicon = learn_lexicon(table(spark, rows, EXAMPLE_SCHEMA))
    assert lexicon.judge("zyxqua")[0] >= 0.3 > lexicon.judge(generate_text(100, 20))[0]


@pytest.mark.parametrize("rows", [[], [("fine", 0)]])
def test_toxicity_is_zero_without_toxic_training_examples(spark, rows):
    assert learn_lexicon(table(spark, rows, EXAMPLE_SCHEMA)).judge("fine") == (
        0.0,
        0,
        [],
    )


@pytest.mark.parametrize(("query", "label", "n_folds", "fold"), CLASSIFIERS)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, n_folds, fold
):
    labels = read_table(sample_dir, "labels").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == fold
    )
    scores = query(spark, sample_dir).toArrow()
    labelled_scores = labels.merge(scores.to_pandas())
    assert list(labelled_scores.held_out) == list(is_held_out)
    assert (labelled_scores.predicted == labelled_scores[label])[
        labelled_scores.held_out
    ].mean() >= 0.93

    labels.loc[is_held_out, label] = 1 - labels[label]
    pq.write_table(pa.Table.from_pandas(labels), tmp_path / "labels.parquet")
    pq.write_table(
        read_table(sample_dir, "documents").select(["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(query(spark, str(tmp_path)), to_comparable_rows(scores))
