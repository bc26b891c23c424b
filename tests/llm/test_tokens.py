"""Test sampled encodings and token counts against SentencePiece and brute-force segmentation."""

import math
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starmart.llm import queries
from starmart.llm.encoding import decode_ids, encode_texts
from starmart.llm.pieces import load_vocabulary, parse_vocabulary
from starmart.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    documents,
    generate_text,
    read_table,
    table,
)

_RNG = random.Random(1)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 5_000, 9),
    *("".join(_RNG.choices("ab  ter.-=é𠮷\n", k=40)) for _ in range(300)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def load_sentencepiece_processor(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model.serialised)


def build_unigram_vocabulary(scores):
    """A made-up unigram model without byte fallback, which collapses white space."""
    model = ModelProto()
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return parse_vocabulary(model.SerializeToString())


def test_encode_decode_round_trip_is_lossless(spark, vocabulary):
    texts = [*TEXTS, generate_text(2, 900_000, 12)]
    encoded_df = encode_texts(documents(spark, texts), vocabulary)
    rows = sorted(
        decode_ids(encoded_df.drop("text"), vocabulary).toArrow().to_pylist(),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in rows] == texts
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"] or [])
        for row in rows
    )
    assert [row["token_ids"] for row in rows[:2]] == [None, []]
    rows_without_marker = [
        row for row in rows if row["text"] and "▁" not in row["text"]
    ]
    assert load_sentencepiece_processor(vocabulary).decode(
        [row["token_ids"] for row in rows_without_marker]
    ) == [row["text"] for row in rows_without_marker]


def test_sampling_depends_on_key_and_seed_but_not_other_rows(spark, vocabulary):
    docs_df = documents(spark, [generate_text(3, 100), generate_text(3, 100), *TEXTS])
    sampled_ids = collect_column_by_doc_id(
        encode_texts(docs_df, vocabulary), "token_ids"
    )
    assert sampled_ids[0] != sampled_ids[1]
    assert (
        collect_column_by_doc_id(
            encode_texts(docs_df.where("doc_id % 2 = 1").repartition(3), vocabulary),
            "token_ids",
        )
        == sampled_ids[1::2]
    )
    assert (
        collect_column_by_doc_id(
            encode_texts(docs_df, vocabulary, seed=1), "token_ids"
        )[0]
        != sampled_ids[0]
    )


def test_sampled_segmentations_follow_expected_distribution(spark, vocabulary):
    piece_to_id = {piece: i for i, piece in enumerate(vocabulary.model.pieces) if piece}

    def enumerate_segmentations(text):
        prefixes = [
            text[:n] for n in range(1, len(text) + 1) if text[:n] in piece_to_id
        ]
        return (
            [
                (piece_to_id[prefix], *rest)
                for prefix in prefixes
                for rest in enumerate_segmentations(text[len(prefix) :])
            ]
            if text
            else [()]
        )

    weights = {
        path: math.exp(0.2 * vocabulary.log_probs[list(path)].sum())
        for path in enumerate_segmentations(" thing is")
    }
    encoded_df = encode_texts(
        documents(spark, ["thing is"] * 40_000), vocabulary, alpha=0.2
    )
    observed_counts = Counter(
        map(tuple, collect_column_by_doc_id(encoded_df, "token_ids"))
    )
    assert observed_counts.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = 40_000 * weight / sum(weights.values())
        assert abs(observed_counts[path] - expected) < 5 * math.sqrt(expected) + 3


def test_decoding_handles_special_and_invalid_ids(spark, vocabulary):
    hello_ids = load_sentencepiece_processor(vocabulary).encode("hello")
    lead_byte_id = vocabulary.model.byte_ids[0xC3]
    rows = [(0, [1, *hello_ids, None, -5, 10**6, 2]), (1, [lead_byte_id])]
    decoded_df = decode_ids(
        table(spark, rows, "doc_id int, token_ids array<int>"), vocabulary
    )
    assert collect_column_by_doc_id(decoded_df, "text") == ["hello", "\ufffd"]


def test_encoding_rejects_model_without_byte_fallback(spark):
    with pytest.raises(ValueError, match="byte fallback"):
        encode_texts(documents(spark, []), build_unigram_vocabulary({"a": -1.0}))


def test_token_counts_match_bpe_tokenizer(spark, vocabulary):
    expected = list(
        map(
            len,
            load_sentencepiece_processor(vocabulary).encode(
                [text or "" for text in TEXTS]
            ),
        )
    )
    assert (
        collect_column_by_doc_id(
            count_tokens(documents(spark, TEXTS), vocabulary), "n_tokens"
        )
        == expected
    )


def test_best_paths_match_unigram_tokenizer_with_same_vocabulary(spark, vocabulary):
    model = ModelProto.FromString(vocabulary.model.serialised)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece, log_prob in zip(model.pieces, vocabulary.log_probs):
        piece.score = log_prob
    encodings = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        [text or "" for text in TEXTS]
    )
    counts_df = count_tokens(documents(spark, TEXTS), vocabulary)
    assert collect_column_by_doc_id(counts_df, "n_best_pieces") == list(
        map(len, encodings)
    )
    assert collect_column_by_doc_id(counts_df, "best_score") == [
        vocabulary.log_probs[ids].sum() for ids in encodings
    ]


def test_tie_breaking_and_consecutive_unknowns_match_sentencepiece(spark):
    # Each piece scores -1 per character, so all paths tie and tie-breaking alone determines the count.
    tied_vocabulary = build_unigram_vocabulary(
        {
            piece: -len(piece)
            for piece in ("▁", "a", "b", "ab", "bb", "aab", "▁aba", "ba", "é")
        }
    )
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aaabbb éñx", k=rng.randrange(30))) for _ in range(500)),
    ]
    expected = list(
        map(
            len,
            load_sentencepiece_processor(tied_vocabulary).encode(
                [text or "" for text in texts]
            ),
        )
    )
    assert (
        collect_column_by_doc_id(
            count_tokens(documents(spark, texts), tied_vocabulary), "n_tokens"
        )
        == expected
    )


def test_token_queries_match_sentencepiece_on_sample_documents(
    spark, sample_dir, vocabulary
):
    texts = read_table(sample_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    expected_counts = list(
        map(len, load_sentencepiece_processor(vocabulary).encode(texts))
    )
    assert (
        collect_column_by_doc_id(queries.token_counts(spark, sample_dir), "n_tokens")
        == expected_counts
    )
    assert (
        load_sentencepiece_processor(vocabulary).decode(
            collect_column_by_doc_id(
                queries.sampled_encodings(spark, sample_dir), "token_ids"
            )
        )
        == texts
    )
