"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.arrays import lengths_to_offsets, splitmix64
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
)
from tallyhouse.llm.partenum import Signatures
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_dataset_folder


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def compute_brute_force_groups(docs, similarity):
    shingle_sets = [shingles(text, similarity.words) for _, text in docs]
    group_ids = list(range(len(docs)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            group_ids = [group_ids[i] if g == group_ids[j] else g for g in group_ids]
    for (doc_id, _), group_id, shingle_set in zip(docs, group_ids, shingle_sets):
        member_ids = [
            other_id
            for (other_id, _), g in zip(docs, group_ids)
            if g == group_id and other_id is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None)


def get_required_signatures(sets, threshold_percent):
    elements = splitmix64(
        np.array([element + 1 for s in sets for element in s], np.uint64)
    )
    signatures = Signatures.of(
        elements, lengths_to_offsets([len(s) for s in sets]), threshold_percent
    )
    _, inverse, counts = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    return [set(required) for required in signatures.needed(counts[inverse], len(sets))]


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_always_share_a_signature(percent):
    rng = random.Random(percent)
    sets = [set(range(size)) for size in range(1, 130)]
    sets += [set(range(shift, shift + 95)) for shift in range(60)]
    sets += [set(rng.sample(range(24), rng.randint(17, 24))) for _ in range(150)]
    for (a, signatures_a), (b, signatures_b) in combinations(
        zip(sets, get_required_signatures(sets, percent)), 2
    ):
        if 100 * len(a & b) >= percent * len(a | b):
            assert signatures_a & signatures_b


def test_pairs_exactly_at_threshold_share_a_signature():
    starts = range(0, 10**6, 1000)
    sets = [
        set(range(s + d, s + d + 9 * n))
        for s in starts
        for n in [s % 97 + 1]
        for d in (0, n)
    ]
    signatures = get_required_signatures(sets, 80)
    assert all(left & right for left, right in zip(signatures[::2], signatures[1::2]))


def test_shared_boilerplate_produces_no_candidates():
    sets = [
        {*range(12), *range(1000 * n, 1000 * n + 100 + n % 50)} for n in range(1, 2000)
    ]
    assert not any(get_required_signatures(sets, 80))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(5, 80)]
)
def test_groups_match_brute_force(spark, similarity):
    base_text = generate_text(100, 150)
    footer = generate_text(101, 60)
    source_words = generate_text(102, 600).split(" ")
    texts = [replace_random_words(base_text, n, n % 6) for n in range(120)]
    texts += [base_text] * 60 + [base_text.upper(), base_text.replace(" ", "\t ")]
    texts += [f"{generate_text(200 + n, n % 12)} {footer}" for n in range(40)]
    texts += [" ".join(source_words[4 * n : 4 * n + 100]) for n in range(60)]
    texts += ["a b", "A  b", "a b c", "b a", "É", "é"]
    random.Random(0).shuffle(texts)
    docs = [*enumerate(texts, 100), *make_edge_case_documents()]
    groups_df = find_similar_groups(
        documents(spark, docs), similarity, block_bytes=50_000, slice_shingles=4000
    )
    expected = to_sorted_tuples(compute_brute_force_groups(docs, similarity))
    assert (
        to_sorted_tuples(groups_df, "doc_id", "n_shingles", "component_id") == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    base_text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    rows = [
        (3, base_text),
        (2, replace_random_words(base_text, 0, 1)),
        (None, base_text),
        (5, other_text),
        (5, other_text),
    ]
    docs_df = documents(spark, [*rows, (7, None), (8, None)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == [
        rows[1],
        rows[3],
        (7, None),
        (8, None),
    ]


def test_query_matches_reference_sql(spark):
    data_dir = get_dataset_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.JACCARD_GROUPS_SQL).fetchall()
    assert to_sorted_tuples(
        queries.jaccard_groups(spark, data_dir)
    ) == to_sorted_tuples(expected)
