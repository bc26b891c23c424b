"""SentencePiece vocabulary loading and tokenisation lattices for batches of texts."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starmart.llm.batches import sizes_to_offsets, positions_in_runs

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# A byte that never occurs in valid UTF-8.
_SEPARATOR = 0xFF


class ModelFile(NamedTuple):
    """A parsed SentencePiece model. Control, unknown and byte pieces are empty strings in ``pieces``."""

    serialised: bytes
    pieces: list[str]
    scores: list[float]
    unknown_id: int
    byte_ids: list[int]
    is_bpe: bool
    has_dummy_prefix: bool
    changes_text: bool


class Layer(NamedTuple):
    """Lattice nodes that depend only on earlier layers, with their incoming edges in one contiguous run per node."""

    nodes: np.ndarray
    edges: np.ndarray
    run_starts: np.ndarray
    run_sizes: np.ndarray


class Lattice(NamedTuple):
    """All piece matches in the distinct segments of a batch of texts.

    A segment is the span between two boundaries that no piece can cross, usually a word. Nodes are byte positions,
    and edge ``e`` is ``pieces[e]`` starting at ``starts[e]``. The edges into node ``n`` are ``edge_offsets[n]`` up
    to ``edge_offsets[n + 1]``, longest first. Text ``t`` consists of the segments whose last nodes are
    ``segment_ends[text_offsets[t]:text_offsets[t + 1]]``, and a segment's first node has depth 0.
    """

    starts: np.ndarray
    pieces: np.ndarray
    edge_offsets: np.ndarray
    depths: np.ndarray
    segment_ends: np.ndarray
    text_offsets: np.ndarray

    def layers(self) -> Iterator[Layer]:
        """Yield nodes grouped by depth, so each step of a forward pass is vectorised across all segments."""
        in_degrees = np.diff(self.edge_offsets)
        end_nodes = np.flatnonzero(in_degrees)
        ordered = end_nodes[np.argsort(self.depths[end_nodes], kind="stable")]
        layer_offsets = sizes_to_offsets(
            np.unique(self.depths[end_nodes], return_counts=True)[1]
        )
        edges = np.repeat(
            self.edge_offsets[ordered], in_degrees[ordered]
        ) + positions_in_runs(in_degrees[ordered])
        offsets = sizes_to_offsets(in_degrees[ordered])
        for low, high in zip(layer_offsets, layer_offsets[1:]):
            nodes = ordered[low:high]
            yield Layer(
                nodes,
                edges[offsets[low] : offsets[high]],
                offsets[low:high] - offsets[low],
                in_degrees[nodes],
            )

    def sum_by_text(self, node_values: np.ndarray) -> np.ndarray:
        """Sum ``node_values`` over the last nodes of each text's segments."""
        n_segments = np.diff(self.text_offsets)
        text_indices = np.repeat(np.arange(len(n_segments)), n_segments)
        return np.bincount(
            text_indices, node_values[self.segment_ends], len(n_segments)
        ).astype(node_values.dtype)


class Vocabulary:
    """The pieces of a unigram or BPE model, with a log probability for each.

    BPE models rank their pieces but have no probabilities, so log probabilities are derived from the ranks using
    Zipf's law. They are rounded to multiples of 1/16 to keep floating-point sums exact.
    """

    def __init__(self, model: ModelFile) -> None:
        self.model = model
        self._byte_ids = np.array(model.byte_ids or [model.unknown_id] * 256, np.int32)
        surfaces = [piece.encode() for piece in model.pieces]
        self._n_chars = np.array([len(piece) for piece in model.pieces])
        self._automaton, self._joined = _build_matchers(surfaces)
        if not model.byte_ids:
            # Consecutive unknown characters form a single token, so only split before a known character.
            known_bytes = {surface[0] for surface in surfaces if len(surface) == 1}
            self._joined |= np.tile(
                [byte not in known_bytes for byte in range(256)], 256
            )
        for byte, piece_id in enumerate(model.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.binary())
        self._n_bytes = np.array(
            [max(len(surface), 1) for surface in surfaces], np.int32
        )

        is_normal = self._n_chars > 0
        self.log_probs = (
            _zipf_log_probs(is_normal) if model.is_bpe else np.array(model.scores)
        )
        unknown_score = self.log_probs[is_normal].min() - UNKNOWN_PENALTY
        # Out-of-vocabulary characters use byte fallback, with the full penalty applied to the first byte.
        self.log_probs[self._byte_ids] = np.where(
            _is_continuation(np.arange(256)), 0.0, unknown_score
        )

    def prefixed(self, texts: pa.Array) -> pa.Array:
        """Prepend a space to each non-empty text if the model uses a dummy prefix."""
        if not self.model.has_dummy_prefix:
            return texts
        return pc.if_else(
            pc.equal(pc.binary_length(texts), 0),
            texts,
            pc.binary_replace_slice(texts, 0, 0, " "),
        )

    def lattice(self, texts: pa.Array) -> Lattice:
        """Build the lattice for ``texts``, which must not contain nulls. Each distinct segment is matched only once."""
        segments, text_offsets = self._segments(texts)
        sizes = pc.binary_length(segments.dictionary).to_numpy() + 1
        joined = b"\xff".join([b"", *segments.dictionary.to_pylist()])
        matches = chain.from_iterable(self._automaton.iter(joined.decode("latin-1")))
        ends, pieces = np.fromiter(matches, np.int32).reshape(-1, 2).T

        data = np.frombuffer(joined, np.uint8)
        char_indices = np.cumsum(~_is_continuation(data))
        has_piece = np.zeros(len(data) + 1, bool)
        has_piece[char_indices[ends[self._n_chars[pieces] == 1]]] = True
        oov_pos = np.flatnonzero(~has_piece[char_indices] & (data != _SEPARATOR))
        insert_at = np.searchsorted(ends, oov_pos, side="right")
        ends = np.insert(ends, insert_at, oov_pos)
        pieces = np.insert(pieces, insert_at, self._byte_ids[data[oov_pos]])

        edge_offsets = sizes_to_offsets(np.bincount(ends, minlength=len(data)))
        segment_ends = (np.cumsum(sizes) - 1)[segments.indices.to_numpy()]
        starts = ends.astype(np.int64) - self._n_bytes[pieces]
        return Lattice(
            starts,
            pieces,
            edge_offsets,
            positions_in_runs(sizes),
            segment_ends,
            text_offsets,
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        utf8 = texts.cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"".join(utf8), np.uint8)
        text_starts = sizes_to_offsets(np.fromiter(map(len, utf8), int))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_starts] = True
        bounds = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, *map(pa.py_buffer, (bounds, data))],
        )
        return segments.dictionary_encode(), np.searchsorted(bounds, text_starts)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return parse_vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def parse_vocabulary(serialised: bytes) -> Vocabulary:
    """Parse the vocabulary from a serialised model, replacing ``SPACE_MARK`` with a space in each piece."""
    model = ModelProto.FromString(serialised)
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces_supported = all(
        piece.type not in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for piece in model.pieces
    )
    if (
        trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not pieces_supported
    ):
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces are supported"
        )
    return Vocabulary(
        ModelFile(
            serialised,
            pieces=[
                p.piece.replace(SPACE_MARK, " ") if p.type == piece_types.NORMAL else ""
                for p in model.pieces
            ],
            scores=[piece.score for piece in model.pieces],
            unknown_id=trainer.unk_id,
            byte_ids=[
                piece_id
                for piece_id, piece in enumerate(model.pieces)
                if piece.type == piece_types.BYTE
            ],
            is_bpe=trainer.model_type == TrainerSpec.BPE,
            has_dummy_prefix=normalizer.add_dummy_prefix,
            changes_text=bool(normalizer.precompiled_charsmap)
            or normalizer.remove_extra_whitespaces,
        )
    )


def _is_continuation(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _zipf_log_probs(is_ranked: np.ndarray) -> np.ndarray:
    weights = 1 / np.maximum(np.cumsum(is_ranked), 1)
    return np.round(16 * np.log(weights / weights[is_ranked].sum())) / 16


def _build_matchers(surfaces: list[bytes]) -> tuple[ahocorasick.Automaton, np.ndarray]:
    """Build an Aho-Corasick automaton from piece bytes to ids, and a mask of byte pairs inside a piece or character."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    no_split_mask = np.tile(_is_continuation(np.arange(256)), 256)
    for piece_id, surface in enumerate(surfaces):
        automaton.add_word(surface.decode("latin-1"), piece_id)
    no_split_mask[
        [
            left << 8 | right
            for surface in surfaces
            for left, right in zip(surface, surface[1:])
        ]
    ] = True
    automaton.make_automaton()
    return automaton, no_split_mask
