"""Tests for sequence packing: each token lands in exactly one piece, with little padding."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import packing, queries
from tallyhouse.llm.queries import WORD_TOKENIZER
from tallyhouse.llm.segments import TokenizerFile
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    get_reference_token_ids,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import get_dataset_folder


def pack(docs_df, capacity, **options):
    return packing.pack_documents(
        docs_df, TokenizerFile.read(WORD_TOKENIZER), 1, capacity, **options
    )


def get_checked_sequence_lengths(pieces, capacity):
    """Return token counts per sequence, asserting that pieces are contiguous and fit."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def compute_expected_pieces(docs, capacity):
    for doc_id, text in docs:
        token_ids = np.array([*get_reference_token_ids(WORD_TOKENIZER, text), 1], "<u4")
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            yield doc_id, start, len(piece), len(token_ids), piece.tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 50))
def test_subset_sum_matches_brute_force_optimum(lengths, capacity):
    length_counts = Counter(lengths)
    selected = packing.solve_subset_sum(sorted(length_counts), length_counts, capacity)
    subset_sums = (
        sum(c) for size in range(len(lengths) + 1) for c in combinations(lengths, size)
    )
    assert selected <= length_counts
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_finds_exact_fit_where_first_fit_needs_extra_bin():
    assert len(packing.pack_minimum_slack([5, 4, 3, 3, 3, 2], 10)) == 2


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=40), st.sampled_from([0, 0.1, 1])
)
def test_reduce_padding_preserves_tokens_and_splits_only_above_max_padding(
    lengths, max_padding
):
    unsplit_bins = packing.pack_minimum_slack(lengths, 20)
    bins = packing.reduce_padding(unsplit_bins, 20, max_padding)
    token_positions = [
        (p.piece, p.skipped + i)
        for parts in bins
        for p in parts
        for i in range(p.length)
    ]
    assert sorted(token_positions) == [
        (piece, i) for piece, n in enumerate(lengths) for i in range(n)
    ]
    assert all(sum(part.length for part in parts) <= 20 for parts in bins)
    assert all(parts[0].length == lengths[parts[0].piece] for parts in bins)

    min_bins = sum(lengths) / 20
    assert min_bins >= (1 - max_padding) * len(bins) or len(bins) == math.ceil(min_bins)
    if min_bins >= (1 - max_padding) * len(unsplit_bins):
        assert sorted(bins) == sorted(unsplit_bins)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack_minimum_slack([3, length], 10)


def test_edge_case_documents_round_trip_through_sequences(spark):
    docs = make_edge_case_documents()
    packed_df = pack(documents(spark, docs), 256, pool_size=300, max_padding=1)
    columns = ("doc_id", "start", "length", "doc_tokens", "ids")
    assert to_sorted_tuples(packed_df, *columns) == to_sorted_tuples(
        compute_expected_pieces(docs, 256)
    )

    pieces = packed_df.collect()
    sequence_lengths = get_checked_sequence_lengths(pieces, 256)
    sequences = {
        s.sequence_id: s
        for s in packing.assemble_sequences(packed_df, 256, 9).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.offset in sequence.piece_offsets
    for sequence_id, sequence in sequences.items():
        assert sequence.n_tokens == sequence_lengths[sequence_id]
        assert sequence.ids[4 * sequence_lengths[sequence_id] :] == b"\x09\0\0\0" * (
            256 - sequence_lengths[sequence_id]
        )


def test_edge_case_documents_lose_no_tokens_with_zero_max_padding(spark):
    def explode_tokens(pieces):
        for doc_id, start, _, doc_tokens, token_bytes in pieces:
            for position, token in enumerate(
                np.frombuffer(token_bytes, "<u4").tolist(), start
            ):
                yield doc_id, doc_tokens, position, token

    pieces = pack(
        documents(spark, make_edge_case_documents()), 256, max_padding=0
    ).collect()
    expected = Counter(
        explode_tokens(compute_expected_pieces(make_edge_case_documents(), 256))
    )
    assert Counter(explode_tokens(piece[:5] for piece in pieces)) == expected
    assert len(get_checked_sequence_lengths(pieces, 256)) == math.ceil(
        expected.total() / 256
    )


def test_duplicate_rows_do_not_skew_pools(spark):
    docs_df = spark.range(3000).selectExpr(
        "7L AS doc_id", "'' AS text", "'theirs' AS pool"
    )
    sequence_lengths = get_checked_sequence_lengths(
        pack(docs_df, 3000, pool_size=500).collect(), 3000
    )
    assert sum(sequence_lengths.values()) == 3000
    assert max(sequence_lengths.values()) < 600


def test_splits_documents_just_over_half_capacity_to_fill_sequences(spark):
    text = generate_text(1, 60)
    token_ids = np.array([*get_reference_token_ids(WORD_TOKENIZER, text), 1], "<u4")
    capacity = 2 * len(token_ids) - 9
    docs_df = documents(spark, [(doc_id, text) for doc_id in range(600)])
    pieces = pack(docs_df, capacity).collect()

    sequence_lengths = get_checked_sequence_lengths(pieces, capacity)
    assert sum(sequence_lengths.values()) >= 0.995 * capacity * len(sequence_lengths)
    reassembled = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (4 * piece.start, 4 * piece.length) == (
            len(reassembled[piece.doc_id]),
            len(piece.ids),
        )
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == dict.fromkeys(range(600), token_ids.tobytes())


def test_packs_complementary_pieces_across_partitions_without_splitting(spark):
    text_expr = "repeat('a ', IF(id < 100, 6, 2)) AS text"
    pieces = pack(
        spark.range(0, 200, 1, 2).selectExpr("id AS doc_id", text_expr), 10
    ).collect()
    assert len(pieces) == 200
    assert list(get_checked_sequence_lengths(pieces, 10).values()) == [10] * 100


def test_query_produces_expected_pieces_with_little_padding(spark):
    packed_df = queries.packed_pieces(spark, get_dataset_folder("sf0.01"))
    expected = compute_expected_pieces(load_sample_documents("sf0.01"), 2048)
    columns = ("doc_id", "start", "length", "doc_tokens", "ids_crc32")
    assert to_sorted_tuples(packed_df, *columns) == to_sorted_tuples(
        (*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in expected
    )
    sequence_lengths = get_checked_sequence_lengths(packed_df.collect(), 2048)
    assert sum(sequence_lengths.values()) > 0.995 * 2048 * len(sequence_lengths)
