"""Utilities for ragged arrays in Arrow's layout: a flat NumPy array of values plus row offsets."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices that each total at most ``target_size``, excluding their last row."""
    offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, offsets, offsets[1:])


def row_lengths(array: pa.Array) -> np.ndarray:
    """Return the number of elements or bytes in each row, or 0 for null rows."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(array.type) else pc.binary_length
    )
    return length_func(array).fill_null(0).to_numpy()


def from_lists(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array."""
    return array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        row_lengths(array)
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_binary(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow binary array, without copying the bytes."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
