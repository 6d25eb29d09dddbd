"""NumPy helpers for ragged arrays, stored as flat ``values`` with row ``offsets``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def counts_to_offsets(counts: ArrayLike) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    indices = np.repeat(starts - offsets[:-1], counts)
    indices += np.arange(offsets[-1])
    return indices


def unpack_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's values and offsets, or a string column's bytes and offsets."""
    if pa.types.is_list(column.type):
        offsets = column.offsets.to_numpy().astype(np.int64)
        return column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists or byte strings to matrix rows."""
    return unpack_column(column)[0].reshape(len(column), -1)


def to_list_column(values: ArrayLike, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array. Without ``offsets``, ``values`` must be 2-D."""
    if offsets is None:
        values, offsets = values.ravel(), np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_column(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow binary array of raw row bytes. Without ``offsets``, ``values`` must be 2-D."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective hash that distributes unsigned 64-bit keys uniformly."""
    # Shift and multiplier constants from the SplitMix64 finaliser.
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
