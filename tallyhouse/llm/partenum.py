"""Word shingle sets and PartEnum signatures. Any two similar sets share at least one signature.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    flatten_bytes,
    is_whitespace,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    runs,
    splitmix64,
    split_fields,
)

# Number of cells (second-level partitions) per part of the domain. Each signature omits one cell.
CELLS = 3


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus per-text offsets.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_size` words yields a single shingle of all its words. A text with no words yields none.
    """
    data, offsets = flatten_bytes(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    words, word_offsets = split_fields(lowercased, offsets, is_whitespace(lowercased))
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )

    # Zero-pad each text so that a short text still forms one full shingle.
    n_words = np.diff(word_offsets)
    starts = lengths_to_offsets(n_words + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = vocab_hashes[words.indices.to_numpy()]
    hashes = np.zeros(starts[-1], np.uint64)
    for position, multiplier in enumerate(
        splitmix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    ):
        hashes += padded[position : position + len(hashes)] * multiplier

    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    shingles = splitmix64(hashes[concat_ranges(starts[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices, _ = runs(shingles, offsets_to_row_indices(offsets))
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


@dataclass(frozen=True)
class Signatures:
    """PartEnum signatures for a batch of sets.

    Similar sets fall in the same or adjacent size bands, so a set has an entry in its own band
    and one in the next. Within a band, similar sets differ in at most `distance` elements. The
    domain is hash-partitioned into more than `distance / 2` parts, so some part contains at most
    one difference. Every leave-one-out subset of that part's cells is enumerated, and the two
    sets agree on the subset that omits the difference.
    """

    owner: np.ndarray
    distance: np.ndarray
    part_offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, shingles: np.ndarray, offsets: np.ndarray, percent: int) -> Signatures:
        """Compute each entry's set index, distance and offset, and `CELLS` signatures per part."""
        upper_bounds = _band_upper_bounds(percent)
        sizes = np.diff(offsets)
        (non_empty,) = sizes.nonzero()
        band = np.searchsorted(upper_bounds, sizes[non_empty])
        needs_next_band = sizes[non_empty] * 100 // percent > upper_bounds[band]
        owner = np.concatenate([non_empty, non_empty[needs_next_band]])
        band = np.concatenate([band, band[needs_next_band] + 1])

        size = sizes[owner]
        upper_bound = upper_bounds[band]
        distance = _max_hamming_distance(
            size + np.minimum(upper_bound, size * 100 // percent), percent
        )
        # Use 25% more parts than required so each set can skip its most frequent signatures.
        n_parts = _max_hamming_distance(2 * upper_bound, percent) * 5 // 8 + 4
        part_offsets = lengths_to_offsets(n_parts)

        elements = shingles[concat_ranges(offsets[owner], size)]
        cell = (
            (elements >> 33).view(np.int64) * np.repeat(n_parts * CELLS, size)
        ) >> 31
        cell_sums = np.zeros(part_offsets[-1] * CELLS, np.uint64)
        np.add.at(
            cell_sums, cell + np.repeat(part_offsets[:-1] * CELLS, size), elements
        )
        cell_sums = cell_sums.reshape(-1, CELLS)
        projections = cell_sums.sum(axis=1, keepdims=True) - cell_sums
        subset_salts = splitmix64(
            concat_ranges(band << 40, n_parts * CELLS).view(np.uint64)
        ).reshape(-1, CELLS)
        return cls(
            owner, distance, part_offsets, splitmix64(projections + subset_salts)
        )

    def needed(self, frequencies: np.ndarray, n_sets: int) -> list[np.ndarray]:
        """Return the signatures each set needs to find all similar sets (prefix filtering).

        An entry's signatures are taken from rarest to most frequent. One difference can invalidate
        a part's first signature, but invalidating its last takes two. The prefix ends once
        invalidating all of it would take more differences than a similar set can have. All sets
        use the same order, so the set whose prefix ends first shares a signature that is in both
        prefixes. Signatures unique to one set are also dropped, which leaves most sets with none.
        """
        sort_keys = (np.minimum(frequencies, 1 << 23).astype(np.uint64) << 40) | (
            self.values >> 24
        )
        part_bounds = np.column_stack(
            [sort_keys.min(axis=1), sort_keys.max(axis=1)]
        ).ravel()
        min_differences = np.diff(
            lengths_to_offsets(part_bounds >> 40 == 1)[2 * self.part_offsets]
        )

        prefixes = [np.empty(0, np.uint64)] * n_sets
        for entry in np.flatnonzero(min_differences <= self.distance):
            start, end = self.part_offsets[entry : entry + 2]
            distance = self.distance[entry]
            owner = self.owner[entry]
            cutoff = np.partition(part_bounds[2 * start : 2 * end], distance)[distance]
            selected = (sort_keys[start:end] <= cutoff) & (frequencies[start:end] > 1)
            prefixes[owner] = np.append(
                prefixes[owner], self.values[start:end][selected]
            )
        return prefixes

    def unshared_fraction(self, frequencies: np.ndarray, n_sets: int) -> np.ndarray:
        """Return each set's mean inverse signature frequency, which is low at a cluster centre."""
        owner = self.owner[offsets_to_row_indices(self.part_offsets)]
        n_parts = np.maximum(np.bincount(owner, minlength=n_sets), 1)
        return np.bincount(owner, (1 / frequencies).mean(axis=1), n_sets) / n_parts


def _max_hamming_distance(combined_size: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum Hamming distance between two similar sets, given their combined size."""
    return combined_size * (100 - percent) // (100 + percent)


@cache
def _band_upper_bounds(percent: int) -> np.ndarray:
    """Return the maximum set size of each band. Sets two or more bands apart are never similar."""
    upper_bounds = [0]
    while upper_bounds[-1] < 1 << 31:
        lower_bound = upper_bounds[-1] + 1
        upper_bounds.append(lower_bound * 100 // min(percent, 95))
    return np.array(upper_bounds[1:])
