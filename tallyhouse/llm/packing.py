"""Pack tokenized documents into training sequences using minimum bin slack bin packing.

See Fleszar and Hindi, "New heuristics for one-dimensional bin-packing" (2002).
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tallyhouse.llm.corpus import valid_utf8_text
from tallyhouse.llm.runtime import prepare_session
from tallyhouse.llm.segments import TOKEN_ID, TokenizerFile, library_encoder
from tallyhouse.scratch import materialize

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "ids",
    "sequence_id",
    "offset",
)

_PLACEMENT_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long, serial long, is_full boolean"
)

# Low bits of `serial` that hold a piece's position in its partition. The rest are the partition id.
_POSITION_BITS = 36
_ROWS_PER_BATCH = 256


class PieceSlice(NamedTuple):
    """A slice of `length` token ids, starting at offset `skipped`, of pool row `piece`."""

    piece: int
    skipped: int
    length: int


# The slices packed into one sequence, in order.
Bin = list[PieceSlice]


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    eos_id: int,
    capacity: int,
    *,
    columns: Sequence[Column | str] = PIECE_COLUMNS,
    pool_size: int = 4096,
    max_padding: float = 0.005,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack its pieces into sequences.

    Each piece has a `doc_id`, a `start` within the document's `doc_tokens` tokens, a `length`, its
    token `ids`, a `sequence_id` and an `offset` in that sequence. Pieces in a sequence are
    contiguous. Sequence ids are unique but not consecutive. `columns` selects the output from
    these fields, and only the selected columns are materialized.

    The first pass packs `pool_size` pieces at a time within each partition, and sequences that
    are exactly full are final. Only the remaining pieces are shuffled and repacked. They are
    hashed into new pools by input position, so repeated ids or texts cannot cause skew.

    A document is split if it exceeds `capacity`, or if keeping documents whole would leave more
    than `max_padding` of a second-pass pool's capacity unused, e.g. when most have the same length.

    A null or empty text yields one piece containing only the EOS token. Duplicate rows and rows
    with a null id are packed like any other. Other input columns are dropped.
    """
    prepare_session(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _iter_pools(
            _tokenize_into_pieces(batches, tokenizer, eos_id, capacity), pool_size
        ):
            bins = pack_minimum_slack(pool["length"].to_pylist(), capacity)
            yield from _build_placements(pool, bins, capacity).to_batches(
                _ROWS_PER_BATCH
            )

    def repack_pool(group: pa.Table) -> pa.Table:
        pool = group.sort_by("serial")
        bins = pack_minimum_slack(pool["length"].to_pylist(), capacity)
        return _build_placements(
            pool, reduce_padding(bins, capacity, max_padding), capacity
        )

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    first_pass = materialize(
        texts.mapInArrow(pack_partition, _PLACEMENT_SCHEMA).select(
            "is_full",
            when(col("is_full"), struct(*columns)).alias("settled"),
            when(~col("is_full"), struct("*")).alias("loose"),
        )
    )
    remaining = first_pass.where("NOT is_full").select("loose.*")
    n_pools = max(1, -(-remaining.count() // pool_size))
    pooled = remaining.withColumn("pool", pmod(xxhash64("serial"), lit(n_pools)))
    repacked = pooled.groupBy("pool").applyInArrow(repack_pool, _PLACEMENT_SCHEMA)
    return (
        first_pass.where("is_full").select("settled.*").union(repacked.select(*columns))
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with `n_tokens`, `piece_offsets` and `ids` padded to capacity."""
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, TOKEN_ID).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        rpad(concatenated_ids, capacity * TOKEN_ID.itemsize, padding).alias("ids"),
    )


def pack_minimum_slack(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack pieces of the given lengths into bins without splitting them.

    Each bin starts with the longest remaining piece, which would be the hardest to place later,
    and is then filled with the pieces that minimize its slack.
    """
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    pieces_by_length = defaultdict(list)
    for piece, length in enumerate(lengths):
        pieces_by_length[length].append(PieceSlice(piece, 0, length))
    counts = Counter(lengths)
    sorted_lengths = sorted(pieces_by_length)

    bins = []
    while sorted_lengths:
        longest = sorted_lengths[-1]
        counts[longest] -= 1
        selected = solve_subset_sum(sorted_lengths, counts, capacity - longest)
        counts.subtract(selected)
        bins.append(
            [
                pieces_by_length[length].pop()
                for length in (longest, *selected.elements())
            ]
        )
        for length in {longest, *selected}:
            if not pieces_by_length[length]:
                sorted_lengths.remove(length)
    return bins


def solve_subset_sum(
    sorted_lengths: Sequence[int], counts: Mapping[int, int], target: int
) -> Counter[int]:
    """Return how many pieces of each length to take for the largest sum that is at most `target`.

    `reachable` is a bitset in which bit s is set if the lengths tried so far can sum to s. Longer
    pieces are tried first and the search stops at an exact fit, which saves short pieces for the
    bins that need them.
    """
    target_mask = (2 << target) - 1
    reachable, steps = 1, []
    for index in reversed(range(bisect_right(sorted_lengths, target))):
        length = sorted_lengths[index]
        steps.append((length, reachable))
        for _ in range(min(counts[length], target // length)):
            reachable |= (reachable << length) & target_mask
        if reachable >> target:
            break

    selected: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        while not (prev_reachable >> total) & 1:
            selected[length] += 1
            total -= length
    return selected


def reduce_padding(bins: Sequence[Bin], capacity: int, max_padding: float) -> list[Bin]:
    """Remove the emptiest bins until padding is within `max_padding` or the bin count is minimal.

    Their pieces are split to fill the remaining bins, largest gap first, to keep splits few.
    """
    kept_bins = sorted(map(list, bins), key=_count_bin_tokens, reverse=True)
    min_bins = sum(map(_count_bin_tokens, kept_bins)) / capacity
    unassigned = []
    while (
        min_bins < (1 - max_padding) * len(kept_bins) and min_bins <= len(kept_bins) - 1
    ):
        unassigned += kept_bins.pop()

    for bin_ in reversed(kept_bins):
        slack = capacity - _count_bin_tokens(bin_)
        while slack and unassigned:
            piece, offset, length = unassigned.pop()
            slice_length = min(length, slack)
            bin_.append(PieceSlice(piece, offset, slice_length))
            slack -= slice_length
            if slice_length < length:
                unassigned.append(
                    PieceSlice(piece, offset + slice_length, length - slice_length)
                )
    return kept_bins


def _count_bin_tokens(window: Bin) -> int:
    return sum(piece_slice.length for piece_slice in window)


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TokenizerFile,
    eos_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition into numbered pieces, splitting only documents that exceed capacity."""
    serial = TaskContext.get().partitionId() << _POSITION_BITS
    for batch in batches:
        ids, offsets = library_encoder(tokenizer).ids(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // capacity)
        row = np.repeat(np.arange(len(batch)), n_pieces)
        start = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
        length = np.minimum(doc_tokens[row] - start, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[row],
                "ids": to_binary_array(ids_with_eos, lengths_to_offsets(length)),
                "serial": serial + np.arange(len(row)),
            }
        )
        serial += len(row)


def _iter_pools(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield a partition's rows in tables of `size` rows. The last table may be smaller."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        while len(rows) >= size:
            yield rows[:size]
            rows = rows[size:]
        buffered = rows.to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _build_placements(pool: pa.Table, bins: Sequence[Bin], capacity: int) -> pa.Table:
    """Build one row per slice.

    A sequence's id is the `serial` of its first piece, which is never split.
    """
    piece, slice_start, length = np.array(
        [piece_slice for bin_ in bins for piece_slice in bin_]
    ).T
    ids = pool["ids"].to_pylist()
    itemsize = TOKEN_ID.itemsize
    byte_ranges = zip(piece, slice_start * itemsize, (slice_start + length) * itemsize)
    bin_sizes = np.array([len(bin_) for bin_ in bins])
    bin_offsets = lengths_to_offsets(bin_sizes)
    token_offsets = lengths_to_offsets(length)
    first_slice = np.repeat(bin_offsets[:-1], bin_sizes)
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(piece),
            "start": pool["start"].to_numpy()[piece] + slice_start,
            "length": length,
            "doc_tokens": pool["doc_tokens"].take(piece),
            "ids": [ids[index][start:end] for index, start, end in byte_ranges],
            "sequence_id": pool["serial"].take(piece[first_slice]),
            "offset": token_offsets[:-1] - token_offsets[first_slice],
            "serial": pool["serial"].take(piece),
            "is_full": np.repeat(
                np.diff(token_offsets[bin_offsets]) == capacity, bin_sizes
            ),
        }
    )
