"""Tests for suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import flatten_bytes
from tallyhouse.llm.passages import extract_anchored_passages
from tallyhouse.llm.substring_dedup import remove_duplicate_substrings
from tallyhouse.llm.suffix_array import build_suffix_arrays
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import get_dataset_folder, measure_shuffle_writes

REPETITIVE_BYTES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=80).map(bytes)


def deduplicate_brute_force(docs, window):
    """Yield each document's ID, original bytes, removed spans and retained bytes."""
    ranked_docs = [
        (i, float("inf") if i is None else i, (text or "").encode()) for i, text in docs
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(ranked_docs, key=lambda row: row[1]):
        for start in range(len(text) - window + 1):
            min_rank_by_window.setdefault(text[start : start + window], rank)
    for doc_id, rank, text in ranked_docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if min_rank_by_window[text[start : start + window]] < rank:
                duplicate_mask[start : start + window] = b"\x01" * window
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        yield doc_id, text, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES | st.binary(max_size=40), max_size=6))
@example([b"graindraining", b"", b"a" * 300, b"ab" * 100, b"abaababaabaababaababa"])
def test_suffix_arrays_match_sorted_suffixes(strings):
    data, offsets = flatten_bytes(pa.array(strings, pa.binary()))
    expected = [
        offset + start
        for offset, string in zip(offsets, strings)
        for _, start in sorted((string[start:], start) for start in range(len(string)))
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


def test_passages_cover_each_window_once_and_identical_windows_share_an_anchor():
    texts = [
        "",
        generate_text(1, 20_000),
        "short",
        "x" * 999,
        generate_text(1, 20_000)[7:],
        "y" * 50,
        "",
    ]
    data, offsets = flatten_bytes(pa.array(texts))
    anchor_by_window, window_starts = {}, []
    for start, num_windows, anchor in zip(
        *extract_anchored_passages(data, offsets, 50)
    ):
        assert 0 < num_windows <= 27
        for position in range(start, start + num_windows):
            assert (
                anchor_by_window.setdefault(
                    data[position : position + 50].tobytes(), anchor
                )
                == anchor
            )
            window_starts.append(position)
    assert window_starts == [
        p for a, b in zip(offsets, offsets[1:]) for p in np.arange(a, b - 49)
    ]


@pytest.mark.parametrize(("window", "crowded_anchor"), [(50, 512), (50, 6), (9, 40)])
def test_deduplication_matches_brute_force(spark, window, crowded_anchor):
    base_text = generate_text(100, 200)
    shared_line = "a line that a third of all the documents have, word for word"
    texts = [replace_random_words(base_text, n, n % 9) for n in range(30)]
    texts += [
        f"{generate_text(200 + n, n)}\n{shared_line}\n{generate_text(300 + n, 5)}"
        for n in range(40)
    ]
    texts += [
        f"<{shared_line[:49]}>",
        f"[{shared_line[5:55]}]",
        shared_line[:30],
        shared_line[30:],
        "é" * 40,
        "é" * 30 + "è",
    ]
    texts += [
        generate_text(7, 30) * 3,
        generate_text(6, 60_000)[5000:45_000],
        "yx" * 99,
        "z" * 49,
        "z" * 49,
    ]
    random.Random(0).shuffle(texts)
    docs = [*enumerate(texts, 100), *make_edge_case_documents()]
    result_df = remove_duplicate_substrings(
        documents(spark, docs),
        window,
        block_bytes=40_000,
        crowded_anchor=crowded_anchor,
    ).select("doc_id", "removed_spans", "kept_bytes", "spans")
    actual = [
        (i, list(map(tuple, spans)), *rest) for i, spans, *rest in result_df.collect()
    ]
    expected = [
        (i, spans, kept_bytes, "theirs")
        for i, _, spans, kept_bytes in deduplicate_brute_force(docs, window)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


@pytest.mark.parametrize("limits", [{"crowded_anchor": 3}, {"hot_anchor": 9}])
def test_passages_are_shuffled_in_batches_when_all_anchors_repeat(spark, limits):
    # Build synthetic documents by concatenating samples from a fixed pool of random phrases.
    rng = random.Random(1)
    phrases = [rng.randbytes(24).hex() for _ in range(500)]
    docs = [(doc_id, "".join(rng.choices(phrases, k=25))) for doc_id in range(120)]
    docs_df, actual = documents(spark, docs), []

    def run_deduplication():
        result_df = remove_duplicate_substrings(docs_df, block_bytes=20_000, **limits)
        actual.extend(map(tuple, result_df.select("doc_id", "kept_bytes").collect()))

    passage_shuffle_bytes = [
        size
        for count, size in measure_shuffle_writes(spark, run_deduplication)
        if size > 30 * count
    ]
    assert max(passage_shuffle_bytes) < 16 * 20_000 * 1.25
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(i, kept_bytes) for i, _, _, kept_bytes in deduplicate_brute_force(docs, 50)]
    )


@pytest.mark.parametrize("window", [50, 9])
def test_finds_all_duplicates_with_hot_anchors(spark, window):
    texts = [replace_random_words(generate_text(100, 200), n, n % 9) for n in range(30)]
    texts += [
        generate_text(7, 30) * 3,
        "ab" + generate_text(7, 30) * 4,
        "yx" * 99,
        "xy" * 80 + "z",
    ]
    docs = [*enumerate(texts, 100), *make_edge_case_documents()]
    result_df = remove_duplicate_substrings(
        documents(spark, docs), window, block_bytes=40_000, hot_anchor=3
    )
    expected = [
        (i, kept_bytes) for i, _, _, kept_bytes in deduplicate_brute_force(docs, window)
    ]
    assert to_sorted_tuples(
        result_df.select("doc_id", "kept_bytes")
    ) == to_sorted_tuples(expected)


def test_repeated_substrings_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in deduplicate_brute_force(
            load_sample_documents(), 50
        )
    ]
    assert to_sorted_tuples(
        queries.repeated_substrings(spark, get_dataset_folder("sf0.001"))
    ) == to_sorted_tuples(expected)
