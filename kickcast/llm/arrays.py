"""Conversions between Arrow columns and flat NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target size of a text batch, which bounds the size of the arrays a task derives from it.
BATCH_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows with equal values in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    buffers = [None, pa.py_buffer(offsets.astype(np.int64) * values.itemsize), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and row offsets of a numeric list column. Nulls are treated as empty."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_by_key_runs(
    batch: pa.RecordBatch, *keys: np.ndarray | pa.Array
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with equal ``keys``. Each key has one value per row."""
    offsets = run_offsets(*map(np.asarray, keys))
    return (batch.slice(start, end - start) for start, end in pairwise(offsets))


@contextmanager
def lean_memory() -> Iterator[None]:
    """Share one allocator between Arrow and NumPy and release unused memory on exit, since workers are reused."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``target_bytes`` of ``column``."""
    with lean_memory():
        for batch in batches:
            yield from split_by_key_runs(
                batch,
                lengths_to_offsets(
                    pc.binary_length(batch[column]).fill_null(0).to_numpy()
                )[:-1]
                // target_bytes,
            )
