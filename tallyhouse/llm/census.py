"""Compute corpus-wide fingerprint frequencies and make them available to each block of texts.

A corpus has about as many fingerprints as words, and nearly all are unique, so they are not
shuffled as individual rows. Each block pre-aggregates its counts and emits them as packed arrays,
six bytes per fingerprint, then receives totals only for the duplicates. A fingerprint is shuffled
once per block, regardless of how often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from tallyhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    offsets_to_row_indices,
    runs,
)
from tallyhouse.scratch import Workspace

BLOCK_BYTES = 4 << 20

# Maps 64-bit fingerprints to their corpus-wide counts.
FrequencyLookup = Callable[[np.ndarray], np.ndarray]

_BLOCKS_PER_BUCKET = 2
_MAX_BLOCK_COUNT = np.iinfo(np.uint16).max


def map_with_frequencies(
    texts: DataFrame,
    fingerprint_fn: Callable[[pa.Table], np.ndarray],
    map_fn: Callable[[pa.Table, FrequencyLookup], pa.Table],
    schema: str,
    workspace: Workspace,
    block_bytes: int = BLOCK_BYTES,
    num_passes: int = 1,
) -> DataFrame:
    """Count fingerprints across all blocks, apply `map_fn` to each and materialize the result.

    `texts` is scanned three times and must have a unique `serial` and an `n_bytes` column. Each
    block is sorted by `serial`, so task retries produce the same rows.

    A fingerprint has the same frequency in every block, and a frequency of 1 guarantees that it is
    unique. Frequencies can be overestimated when truncated fingerprints collide.

    `map_fn` is applied in `num_passes` passes, each of which shuffles only its subset of the blocks.
    """
    total_bytes = texts.agg(zeroifnull(F.sum(col("n_bytes").cast("long") + 16))).head()[
        0
    ]
    num_blocks = total_bytes // block_bytes + 1
    num_buckets = num_blocks // _BLOCKS_PER_BUCKET + 1

    def to_keys(fingerprints: np.ndarray) -> np.ndarray:
        """Pack the bucket id into the high 32 bits, keeping the fingerprint's low 32 bits."""
        return (((fingerprints >> 32) * np.uint64(num_buckets)) >> 32 << 32) | (
            fingerprints & 0xFFFFFFFF
        )

    def count_fingerprints(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            to_keys(fingerprint_fn(block.sort_by("serial"))), return_counts=True
        )
        starts, _ = runs(keys >> 32)
        return pa.table(
            {
                "bucket": (keys[starts] >> 32).astype(np.int64),
                "sender": np.full(len(starts), block["block"][0].as_py()),
                "keys": _pack_binary(keys.astype(np.uint32), starts),
                "counts": _pack_binary(
                    np.minimum(counts, _MAX_BLOCK_COUNT).astype(np.uint16), starts
                ),
            }
        )

    def map_block(block: pa.Table, block_duplicates: pa.Table) -> pa.Table:
        keys = np.append(
            flatten_bytes(block_duplicates["keys"])[0].view(np.uint64), ~np.uint64(0)
        )
        counts = np.append(
            flatten_bytes(block_duplicates["counts"])[0].view(np.uint32), 1
        )
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]

        def get_frequencies(fingerprints: np.ndarray) -> np.ndarray:
            lookup_keys = to_keys(fingerprints)
            indices = np.searchsorted(keys, lookup_keys)
            return np.where(keys[indices] == lookup_keys, counts[indices], 1)

        return map_fn(block.sort_by("serial"), get_frequencies)

    with_block_id = texts.withColumn("block", pmod(xxhash64("serial"), lit(num_blocks)))
    partial_counts = with_block_id.groupBy("block").applyInArrow(
        count_fingerprints, "bucket long, sender long, keys binary, counts binary"
    )
    duplicates = workspace.keep(
        partial_counts.groupBy("bucket").applyInArrow(
            _find_duplicate_keys, "block long, keys binary, counts binary"
        )
    )

    def build_pass(pass_index: int) -> DataFrame:
        in_pass = (
            col("block") % num_passes == pass_index if num_passes > 1 else lit(True)
        )
        text_groups, duplicate_groups = (
            df.where(in_pass).groupBy("block") for df in (with_block_id, duplicates)
        )
        return text_groups.cogroup(duplicate_groups).applyInArrow(map_block, schema)

    return workspace.advance(duplicates, *map(build_pass, range(num_passes)))


def _find_duplicate_keys(bucket: pa.Table) -> pa.Table:
    """Return this bucket's duplicate keys and their corpus-wide counts, grouped by source block."""
    data, offsets = flatten_bytes(bucket["keys"])
    keys = data.view(np.uint32).astype(np.uint64)
    counts = flatten_bytes(bucket["counts"])[0].view(np.uint16)

    sorted_entries = np.sort((keys << 32) | np.arange(len(keys), dtype=np.uint64))
    order = sorted_entries.astype(np.uint32)
    starts, run_lengths = runs(sorted_entries >> 32)
    totals = np.empty(len(keys), np.uint32)
    sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
    totals[order] = np.repeat(np.minimum(sums, np.iinfo(np.uint32).max), run_lengths)

    is_duplicate = totals > 1
    row_indices = offsets_to_row_indices(offsets // 4)[is_duplicate]
    starts, _ = runs(row_indices)
    return pa.table(
        {
            "block": bucket["sender"].take(row_indices[starts]),
            "keys": _pack_binary(
                keys[is_duplicate] | (bucket["bucket"][0].as_py() << 32), starts
            ),
            "counts": _pack_binary(totals[is_duplicate], starts),
        }
    )


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return to_binary_array(values, np.append(starts, len(values))).cast(pa.binary())
