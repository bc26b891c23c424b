"""Sampled SentencePiece encodings for subword regularisation (Kudo, ACL 2018), and their lossless decoding.

Uses forward-filtering backward-sampling. The forward pass sums the weights of all paths into each lattice node.
The backward pass samples each piece by its share of that weight, giving an exact sample of the full segmentation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    map_batches,
    sizes_to_offsets,
    positions_in_runs,
    splitmix64,
)
from starmart.llm.expressions import with_fields
from starmart.llm.pieces import Lattice, Vocabulary

ALPHA = 0.5

# Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Add ``token_ids`` (a sampled segmentation of the full text), ``n_tokens`` and a ``lossless`` flag.

    Segmentations are sampled in proportion to their probability raised to ``alpha``: 0 samples uniformly, and a
    large value picks the most likely. Sampling depends only on the row's ``key``, its text and ``seed``, so it is
    deterministic across partitionings and retries; use a different seed for each epoch. Duplicate rows get the
    same ids, and null is a valid key.

    Texts are not normalised. Out-of-vocabulary characters, including the whitespace marker U+2581 itself, are
    encoded as bytes, so the model must have byte fallback. ``lossless`` is a round-trip decoding check. An empty
    text has no ids, and a null text has null ids and 0 tokens. No shuffle is required.
    """
    if not vocabulary.model.byte_ids:
        raise ValueError("Lossless encoding needs a model with byte fallback")

    def encode(texts: pa.Array, row_seeds: pa.Array) -> pa.Array:
        lattice = vocabulary.lattice(vocabulary.prefixed(texts.fill_null("")))
        log_weights = alpha * vocabulary.log_probs[lattice.pieces]
        edges, offsets = _sample_backward(
            lattice, _filter_forward(lattice, log_weights), row_seeds.to_numpy()
        )
        ids = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), lattice.pieces[edges], mask=texts.is_null()
        )
        is_lossless = pc.equal(
            _decode_to_bytes(vocabulary, ids), texts.cast(pa.binary())
        ).fill_null(True)
        return pa.StructArray.from_arrays(
            [ids, np.diff(offsets), is_lossless], ["token_ids", "n_tokens", "lossless"]
        )

    inputs = F.make_valid_utf8(text), F.xxhash64(F.lit(seed), key)
    schema = "token_ids array<int>, n_tokens bigint, lossless boolean"
    return with_fields(docs, map_batches(encode, schema, *inputs))


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    token_ids: str = "token_ids",
    text: str = "text",
) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    Null input returns null. Control pieces, null ids and out-of-vocabulary ids are skipped, and byte pieces that
    are not valid UTF-8 decode to U+FFFD.
    """
    valid_ids = F.filter(
        token_ids, lambda token_id: token_id.between(0, len(vocabulary.surfaces) - 1)
    )
    utf8 = map_batches(
        lambda ids: _decode_to_bytes(vocabulary, ids), "binary", valid_ids
    )
    return df.withColumn(text, F.make_valid_utf8(utf8.cast("string")))


def _decode_to_bytes(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    offsets = pa.array(
        sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    surfaces = pa.ListArray.from_arrays(
        offsets, vocabulary.surfaces.take(ids.flatten()), mask=ids.is_null()
    )
    utf8 = pc.binary_join(surfaces, b"")
    if not vocabulary.model.has_dummy_prefix:
        return utf8
    return pc.if_else(
        pc.starts_with(utf8, " "), pc.binary_replace_slice(utf8, 0, 1, ""), utf8
    )


def _filter_forward(lattice: Lattice, log_weights: np.ndarray) -> np.ndarray:
    """Return each edge's sampling threshold: the CDF over its node's incoming edges, scaled to uint64."""
    log_mass = np.zeros(len(lattice.depths))
    probs = np.zeros(len(log_weights))
    for layer in lattice.layers():
        path_scores = log_mass[lattice.starts[layer.edges]] + log_weights[layer.edges]
        log_mass[layer.nodes] = np.logaddexp.reduceat(path_scores, layer.run_starts)
        probs[layer.edges] = np.exp(
            path_scores - np.repeat(log_mass[layer.nodes], layer.run_sizes)
        )

    in_degrees = np.diff(lattice.edge_offsets)
    for position in range(1, in_degrees.max(initial=0)):
        edges = lattice.edge_offsets[:-1][in_degrees > position] + position
        probs[edges] += probs[edges - 1]
    thresholds = (np.minimum(probs, np.nextafter(1, 0)) * 2.0**64).astype(np.uint64)
    thresholds[lattice.edge_offsets[1:][in_degrees > 0] - 1] = np.iinfo(np.uint64).max
    return thresholds


def _sample_backward(
    lattice: Lattice, thresholds: np.ndarray, row_seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled edges of all texts in order, with per-text offsets. Each step is vectorised over segments."""
    n_segments = np.diff(lattice.text_offsets)
    rng_states = splitmix64(
        (np.repeat(row_seeds, n_segments) + positions_in_runs(n_segments)).view(
            np.uint64
        )
    )
    nodes = lattice.segment_ends
    active_segments = np.arange(len(rng_states))
    n_pieces = np.zeros(len(rng_states), np.int64)
    steps = []
    while len(active_segments):
        edges = lattice.edge_offsets[nodes]
        to_advance = np.flatnonzero(rng_states > thresholds[edges])
        while len(to_advance):
            edges[to_advance] += 1
            to_advance = to_advance[
                rng_states[to_advance] > thresholds[edges[to_advance]]
            ]
        steps.append((active_segments, edges))
        n_pieces[active_segments] = len(steps)
        nodes = lattice.starts[edges]
        pending = np.flatnonzero(lattice.depths[nodes])
        nodes = nodes[pending]
        active_segments = active_segments[pending]
        rng_states = rng_states[pending] * _MULTIPLIER + _INCREMENT

    offsets = sizes_to_offsets(n_pieces)
    sampled_edges = np.empty(offsets[-1], np.int64)
    for offset_from_end, (segments, edges) in enumerate(steps, 1):
        sampled_edges[offsets[1:][segments] - offset_from_end] = edges
    return sampled_edges, offsets[lattice.text_offsets]
