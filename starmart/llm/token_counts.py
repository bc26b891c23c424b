"""Count tokens without materialising them.

An Aho-Corasick automaton finds every vocabulary match. A Viterbi pass then tracks only the best score and
piece count at each position, so no backtracking is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starmart.llm.batches import map_batches
from starmart.llm.expressions import valid_text, with_fields
from starmart.llm.pieces import SPACE_MARK, Lattice, ModelFile, Vocabulary

_BATCH_BYTES = 8 * 2**20
_PAIR_CACHE_SIZE = 1_000_000


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the model's token count for the full text, excluding BOS and EOS tokens.

    Also adds ``best_score`` and ``n_best_pieces`` for the most likely segmentation under the vocabulary's
    unigram probabilities. As in SentencePiece, ties resolve to the path whose last piece starts earliest. For a
    unigram model the two counts are equal. For a BPE model, ``n_tokens`` comes from a Viterbi pass restricted to
    the transitions allowed by the model's merges. Scores are summed in double precision while SentencePiece uses
    single precision, so results may differ when two path scores are within its rounding error.

    Null and empty texts have 0 tokens and score 0, and identical texts get the same counts. No shuffle is required.
    """
    merge_rule = _MergeRule(vocabulary.model) if vocabulary.model.is_bpe else None

    def count_batch(texts: pa.Array) -> pa.Array:
        lattice = vocabulary.lattice(_normalised(vocabulary, texts))
        best_score, n_best_pieces = _viterbi(lattice, vocabulary)
        n_tokens = (
            _viterbi(lattice, vocabulary, merge_rule.may_follow)[1]
            if merge_rule
            else n_best_pieces
        )
        field_names = ["n_tokens", "n_best_pieces", "best_score"]
        return pa.StructArray.from_arrays(
            [n_tokens, n_best_pieces, best_score], field_names
        )

    schema = "n_tokens bigint, n_best_pieces bigint, best_score double"
    return with_fields(
        docs,
        map_batches(count_batch, schema, valid_text(text), batch_bytes=_BATCH_BYTES),
    )


def _normalised(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    if vocabulary.model.changes_text:
        normalizer = SentencePieceProcessor(model_proto=vocabulary.model.serialised)
        texts = pa.array(map(normalizer.normalize, texts.to_pylist()), pa.string())
    else:
        texts = vocabulary.prefixed(texts)
    return pc.replace_substring(texts, SPACE_MARK, " ")


def _viterbi(
    lattice: Lattice,
    vocabulary: Vocabulary,
    may_follow: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and piece count of the best path for each text."""
    unk_id = vocabulary.model.unknown_id
    scores = np.zeros(len(lattice.depths))
    counts = np.zeros(len(lattice.depths), np.int64)
    last_pieces = np.full(len(lattice.depths), unk_id, np.int64)
    for layer in lattice.layers():
        starts = lattice.starts[layer.edges]
        pieces = lattice.pieces[layer.edges]
        path_scores = scores[starts] + vocabulary.log_probs[pieces]
        if may_follow:
            path_scores[~may_follow(last_pieces[starts], pieces)] = -np.inf
        scores[layer.nodes] = best_scores = np.maximum.reduceat(
            path_scores, layer.run_starts
        )
        # Edges are sorted longest first, so the first tied edge is the one that starts earliest.
        tied_edges = np.flatnonzero(
            path_scores == np.repeat(best_scores, layer.run_sizes)
        )
        best_edges = tied_edges[np.searchsorted(tied_edges, layer.run_starts)]
        starts = starts[best_edges]
        pieces = pieces[best_edges]
        # Without byte fallback, a run of unknown characters is one token.
        continues_run = (
            (pieces == unk_id)
            & (last_pieces[starts] == unk_id)
            & (lattice.depths[starts] > 0)
        )
        counts[layer.nodes], last_pieces[layer.nodes] = (
            counts[starts] + ~continues_run,
            pieces,
        )
    return lattice.sum_by_text(scores), lattice.sum_by_text(counts)


class _MergeRule:
    """Checks which pieces can be adjacent in a BPE encoding.

    A segmentation matches the model's encoding if and only if re-encoding each adjacent pair from its characters
    yields the same pair (Berglund and van der Merwe, NCMA 2023). Each node therefore has one valid incoming edge.
    """

    def __init__(self, model: ModelFile) -> None:
        self._pieces = model.pieces
        self._scores = dict(zip(model.pieces, model.scores))
        self._known: dict[int, bool] = {}

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        if len(self._known) > _PAIR_CACHE_SIZE:
            self._known.clear()
        pair_keys = pa.array(
            left_ids * len(self._pieces) + right_ids
        ).dictionary_encode()
        distinct_keys = pair_keys.dictionary.to_numpy().tolist()
        self._known.update(
            {
                key: self._stays_apart(key)
                for key in distinct_keys
                if key not in self._known
            }
        )
        return np.fromiter(map(self._known.get, distinct_keys), bool)[
            pair_keys.indices.to_numpy()
        ]

    def _stays_apart(self, pair_key: int) -> bool:
        pieces = [
            self._pieces[piece_id]
            for piece_id in divmod(pair_key, len(self._pieces))
            if self._pieces[piece_id]
        ]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == pieces
