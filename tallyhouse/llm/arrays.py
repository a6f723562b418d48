"""NumPy views of Arrow columns, and indexing helpers for ragged arrays.

A ragged array is stored as flat `values` and `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column that contains no nulls."""
    column = _combine_chunks(column.cast(pa.large_binary()))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column that contains no nulls."""
    column = _combine_chunks(column)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(pc.list_value_length(column).to_numpy())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap each row's bytes in an Arrow binary array without copying them."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def balanced_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into slices of similar total size, each at most one row over `target_size`."""
    offsets = lengths_to_offsets(sizes)
    total_size = max(int(offsets[-1]), 1)
    starts, _ = runs(offsets[:-1] * -(-total_size // target_size) // total_size)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def batch_by_bytes(texts: ArrowColumn, target_bytes: int) -> list[ArrowColumn]:
    """Split texts into batches of similar byte size. Empty input produces one empty batch."""
    sizes = pc.binary_length(texts).to_numpy()
    return [
        texts[batch_slice] for batch_slice in balanced_slices(sizes, target_bytes)
    ] or [texts]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash that mixes the bits of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_fields(
    data: np.ndarray, offsets: np.ndarray, is_separator: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on separator bytes and return the non-empty fields and each text's offsets."""
    is_start = np.concatenate([[True], is_separator])
    is_start[offsets] = True
    is_content = ~is_separator
    is_start = is_start[:-1] & is_content
    content = data[is_content]
    fields = to_binary_array(
        content, np.append(np.flatnonzero(is_start[is_content]), len(content))
    )
    return fields.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_start), offsets
    )
