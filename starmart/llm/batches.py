"""Helpers for running vectorised code on executors in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 2 * 2**20


def map_batches(
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to one Arrow array per column, in batches of up to about ``batch_bytes`` or a single row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_batch(batch, batch_bytes):
                yield func(*chunk.flatten())

    inputs = F.struct(*(column.alias(f"input_{i}") for i, column in enumerate(columns)))
    # The UDF is deterministic. Marking it otherwise only stops Catalyst from re-evaluating it for a later filter.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(inputs)


def map_rows(func: Callable[..., object], result_type: str, *columns: Column) -> Column:
    """Apply ``func`` to each row's values, transferring the data in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return map_batches(compute_batch, result_type, *columns)


def _split_batch(batch: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    if len(batch) <= 1 or batch.nbytes <= batch_bytes:
        yield batch
    else:
        yield from _split_batch(batch[: len(batch) // 2], batch_bytes)
        yield from _split_batch(batch[len(batch) // 2 :], batch_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its run. For example, sizes [2, 3] give [0, 1, 0, 1, 2]."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64 to produce deterministic pseudorandom numbers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed
