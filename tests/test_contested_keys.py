"""Tests that duplicate detection finds every duplicate key and shuffles only a few bytes per row."""

from collections import Counter

import pytest

from tallyhouse.operators.dedupe import split_duplicate_candidates
from tests.support import make_df, rows, measure_shuffle_writes


def test_duplicate_detection_shuffles_under_six_bytes_per_row(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr("id % 199900 AS key")
    split_dfs = []
    shuffle_writes = measure_shuffle_writes(
        spark, lambda: split_dfs.extend(split_duplicate_candidates(df, ["key"]))
    )
    assert sum(size for _, size in shuffle_writes) < 6 * 200_000
    candidates_df, unique_df = split_dfs
    assert candidates_df.where("key < 100").count() == 200
    assert candidates_df.count() + unique_df.count() == 200_000


def test_hot_keys_are_aggregated_before_shuffle(spark):
    df = spark.range(0, 3_000_000, 1, 2).selectExpr("id % 2 AS key")
    shuffle_writes = measure_shuffle_writes(
        spark, lambda: split_duplicate_candidates(df, ["key"])
    )
    assert sum(size for _, size in shuffle_writes) < 5000


@pytest.mark.parametrize("per_bucket", [1, 20, 10_000])
def test_finds_all_duplicates_regardless_of_bucket_size(spark, monkeypatch, per_bucket):
    monkeypatch.setattr("tallyhouse.operators.dedupe.HASHES_PER_BUCKET", per_bucket)
    keys = (
        [(f"A{n % 400}", "S1") for n in range(600)]
        + [(None, None)] * 90
        + [("A1", None)] * 3
    )
    df = make_df(spark, "invoice string, code string", keys)
    candidates_df, unique_df = split_duplicate_candidates(df, df.columns)
    assert rows(candidates_df.union(unique_df)) == rows(df)
    assert set(rows(unique_df)) == {
        key for key, count in Counter(keys).items() if count == 1
    }
