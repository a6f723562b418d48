"""Split texts into short passages so that identical byte windows share the same anchor.

A window's anchor is its minimizer: the minimum hash over the half-size windows it contains. See
Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004). The
anchor depends only on the window's bytes, and about a dozen consecutive windows usually share one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    balanced_slices,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

MIN_WINDOW_BYTES = 8

# Bytes processed per chunk, small enough to fit in the CPU cache.
_SLICE_BYTES = 1 << 16


class Passages(NamedTuple):
    """Runs of `windows` consecutive windows, each run beginning at `start` and sharing a `key`."""

    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray

    def where(self, mask: np.ndarray) -> Passages:
        """Return the passages selected by `mask`."""
        return Passages(*(column[mask] for column in self))


def extract_anchored_passages(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Passages:
    """Return passages, keyed by anchor, that cover every window within a text exactly once."""
    anchor_width = max(window // 16, 1) * 8
    n_candidates = window - anchor_width + 1
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[offsets[:-1] + n_windows] = True

    starts = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    end = max(len(data) - window + 1, 0)
    for chunk_start in range(0, end, _SLICE_BYTES):
        chunk_end = min(chunk_start + _SLICE_BYTES, end)
        anchors = _sliding_minimum(
            _hash_windows(
                data, slice(chunk_start, chunk_end + n_candidates - 1), anchor_width
            ),
            n_candidates,
        )
        is_run_start = is_boundary[chunk_start:chunk_end] | np.concatenate(
            [[True], anchors[1:] != anchors[:-1]]
        )
        (run_starts,) = is_run_start.nonzero()
        starts.append(run_starts + chunk_start)
        keys.append(anchors[run_starts])
    start = np.concatenate(starts)
    passages = Passages(
        start, np.diff(start, append=end), splitmix64(np.concatenate(keys))
    )

    passages_per_text = np.diff(np.searchsorted(start, offsets))
    is_within_text = start < np.repeat(offsets[:-1] + n_windows, passages_per_text)
    # Cap the passage length, because the anchor never changes in periodic text.
    return _split_passages(passages.where(is_within_text), n_candidates)


def explode_windows(data: np.ndarray, passages: Passages, window: int) -> Passages:
    """Return one passage per window, keyed by a hash of the whole window."""
    exploded = _split_passages(passages, 1)
    return exploded._replace(
        key=splitmix64(_hash_windows(data, exploded.start, window))
    )


def rekey_by_content(data: np.ndarray, passages: Passages, window: int) -> Passages:
    """Rekey each passage by its first and last windows, which together cover all its bytes."""
    last_hash = _hash_windows(data, passages.start + passages.windows - 1, window)
    return passages._replace(
        key=splitmix64(
            splitmix64(_hash_windows(data, passages.start, window)) ^ last_hash
        )
    )


def dictionary_encode_passages(
    data: np.ndarray, passages: Passages, window: int
) -> pa.DictionaryArray:
    """Dictionary-encode the passages' bytes, so that identical passages share an index."""
    lengths = passages.windows + window - 1
    chunks = [
        to_binary_array(
            data[concat_ranges(passages.start[rows], lengths[rows])],
            lengths_to_offsets(lengths[rows]),
        )
        for rows in balanced_slices(lengths, _SLICE_BYTES)
    ]
    return (
        pa.chunked_array(chunks, pa.large_binary()).combine_chunks().dictionary_encode()
    )


def _split_passages(passages: Passages, max_windows: int) -> Passages:
    n_pieces = -(-passages.windows // max_windows)
    piece_offsets = concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_windows
    start, windows, key = (column.repeat(n_pieces) for column in passages)
    return Passages(
        start + piece_offsets, np.minimum(windows - piece_offsets, max_windows), key
    )


def _hash_windows(
    data: np.ndarray, starts: slice | np.ndarray, width: int
) -> np.ndarray:
    """Hash the `width` bytes at each start position, reading eight bytes at a time."""
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = np.zeros(len(words[starts]), np.uint64)
    for shift in (*range(0, width - 8, 8), width - 8):
        hashes ^= words[shift:][starts]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
