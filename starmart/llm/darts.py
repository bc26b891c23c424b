"""DartMinHash (Christiani, 2020): signature coordinates match with probability equal to weighted Jaccard similarity.

Each element has a region with weight and time axes, in which hashing generates points (darts) as a Poisson
process. A dart hits a set if it lies below the element's weight in that set. Every dart maps to one coordinate,
which keeps its earliest hit. A signature of k coordinates thus costs the total weight plus k log k darts, whereas
classic MinHash costs their product.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

from starmart.llm.batches import positions_in_runs, splitmix64
from starmart.llm.words import normalize_bytes

# Poisson CDF scaled to uint64: the hash thresholds for 0, 1, 2, ... darts in a unit square.
_POISSON_LIMITS = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)
_NO_DART = np.iinfo(np.uint64).max
_HASH_MULTIPLIER = np.uint64(0x9FB21C651E98DF25)
# Number of hash bits that encode a dart's time within its square. A second hash gives its height and coordinate.
_TIME_BITS = np.uint64(40)


def weighted_shingles(text: str, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and counts of a text's distinct lowercase word shingles.

    A text shorter than ``shingle_words`` yields a single shingle, or none if it has no words.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, normalize_bytes(text.lower().encode()).split()),
        np.uint64,
    )
    n_shingles = max(len(word_hashes) - shingle_words, 0) + 1
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        shingles = (
            shingles * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
        )
    return np.unique(shingles, return_counts=True)


def unit_cells(
    elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each element's weight into unit cells; return each cell's hash and the weight remaining at its start.

    For integer weights, the Jaccard similarity of these hashes equals the weighted Jaccard similarity of the sets.
    """
    n_cells = np.ceil(weights).astype(np.int64)
    levels = positions_in_runs(n_cells)
    cells = splitmix64(
        np.repeat(elements, n_cells) + levels.view(np.uint64) * _HASH_MULTIPLIER
    )
    return cells, np.repeat(weights, n_cells) - levels


def dart_signature(
    elements: np.ndarray, weights: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Return each coordinate's earliest hit time, which identifies the dart. The total weight must be positive."""
    cells, remaining_weights = unit_cells(elements, weights)
    signature = np.full(n_coordinates, _NO_DART)
    # This time span fills all coordinates with about 90% probability; otherwise continue with the next span.
    time_span = math.ceil(
        n_coordinates * (math.log(n_coordinates) + 2.3) / weights.sum()
    )
    for start_time in count(0, time_span):
        times = np.arange(start_time, start_time + time_span, dtype=np.uint64)
        square_hashes = splitmix64((times[:, None] + cells).ravel())
        n_darts = np.searchsorted(_POISSON_LIMITS, square_hashes)
        square_idx = np.repeat(np.arange(len(square_hashes)), n_darts)
        dart_hashes = splitmix64(
            square_hashes[square_idx] + positions_in_runs(n_darts).view(np.uint64)
        )
        time_idx, cell_idx = np.divmod(square_idx, len(cells))
        dart_heights, coordinate_hashes = (
            splitmix64(dart_hashes).view(np.uint32).reshape(-1, 2).T
        )
        hit_times = times[time_idx] << _TIME_BITS | dart_hashes >> (
            np.uint64(64) - _TIME_BITS
        )
        hit_times[dart_heights >= remaining_weights[cell_idx] * 2.0**32] = _NO_DART
        np.minimum.at(
            signature, (coordinate_hashes % n_coordinates).astype(np.int64), hit_times
        )
        if signature.max() < _NO_DART:
            return signature


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive coordinates. Bands hold different darts, so keys don't collide across bands."""
    return splitmix64(signature).reshape(n_bands, -1).sum(axis=1).view(np.int64)
