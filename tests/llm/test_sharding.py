"""Tests for sharding: byte, token and row balance, duplicate colocation and contiguous slots."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from tallyhouse.llm import queries, sharding
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import get_dataset_folder, get_executed_plan


def get_checked_shard_sizes(assigned_df):
    """Assert that each shard's slots are contiguous and return its byte, token and row counts."""
    shards = defaultdict(list)
    for row in assigned_df.select("shard", "slot", "size", "n_tokens").collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return np.array(
        [np.sum([(r.size, r.n_tokens, 1) for r in s], axis=0) for s in shards.values()]
    )


def test_dot_product_placement_matches_demand_to_remaining_capacity():
    capacity = np.array([[4.0, 1, 9], [4, 9, 1], [1, 99, 99]])
    demands = np.array([[2.0, 5, 0], [2, 0, 5]])
    assert sharding.place_by_dot_product(demands, capacity).tolist() == [1, 0]


def test_balances_bytes_tokens_and_rows_with_multiple_pools(spark):
    weighted_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "id AS group",
        "CAST(exp(5 + randn(1)) AS LONG) + 8 AS size",
        "CAST(size * (0.1 + 0.4 * (id % 2)) AS LONG) AS n_tokens",
    )
    shard_sizes = get_checked_shard_sizes(
        sharding.assign_shards(weighted_df, 6, pool_size=2000)
    )
    assert len(shard_sizes) == 6
    assert (
        shard_sizes.max(axis=0) / shard_sizes.mean(axis=0) < [1.001, 1.01, 1.02]
    ).all()


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark):
    texts = [generate_text(n % 300, 20 + n % 300) for n in range(600)] + [
        generate_text(-1, 170)
    ] * 300
    docs_df = sharding.add_document_weights(documents(spark, enumerate(texts)))
    assigned_df = sharding.assign_shards(docs_df, 8, pool_size=100)
    shard_bytes = get_checked_shard_sizes(assigned_df)[:, 0]
    assert shard_bytes.max() < 1.01 * shard_bytes.mean()
    shards_per_text_df = (
        assigned_df.select("text", "shard").distinct().groupBy("text").count()
    )
    assert to_sorted_tuples(shards_per_text_df.where("count > 1")) == [(texts[-1], 8)]

    reordered_df = sharding.assign_shards(
        docs_df.orderBy("text").repartition(7), 8, pool_size=100
    )
    assert to_sorted_tuples(
        reordered_df, "doc_id", "shard", "slot"
    ) == to_sorted_tuples(assigned_df, "doc_id", "shard", "slot")


def test_edge_case_rows_are_written_to_shards_in_slot_order(spark, tmp_path):
    docs = make_edge_case_documents() + [(None, None)] * 30
    assigned_df = sharding.assign_shards(
        sharding.add_document_weights(documents(spark, docs)), 4
    )
    assert get_checked_shard_sizes(assigned_df)[:, 0].sum() == sum(
        len((t or "").encode()) + 8 for _, t in docs
    )

    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(written_df, "doc_id", "text", "rows") == to_sorted_tuples(
        (*row, "theirs") for row in docs
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        tables = (
            pq.ParquetFile(file).read() for file in sorted(shard_dir.glob("*.parquet"))
        )
        slots = [slot for table in tables for slot in table["slot"].to_pylist()]
        assert slots == list(range(len(slots)))


def test_texts_are_materialized_once_and_joined_to_slots_last(
    spark, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tallyhouse.scratch.shared_folder", lambda _: str(tmp_path))
    docs_df = sharding.add_document_weights(
        documents(spark, [(n, generate_text(n, 30)) for n in range(50)])
    )
    plan = get_executed_plan(sharding.assign_shards(docs_df, 4))
    files = tmp_path.rglob("*.parquet")
    assert (
        len({file.parent for file in files if "row" in pq.read_schema(file).names}) == 1
    )
    assert plan.split("Exchange ")[1].startswith("hashpartitioning(serial")


def test_shard_assignment_query_balances_bytes(spark):
    assigned_df = queries.shard_assignment(spark, get_dataset_folder("sf0.01"))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in load_sample_documents("sf0.01")
    ]
    assert to_sorted_tuples(
        assigned_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == to_sorted_tuples(expected)
    shard_bytes = get_checked_shard_sizes(assigned_df)[:, 0]
    assert len(shard_bytes) == 24 and shard_bytes.max() < 1.01 * shard_bytes.min()
