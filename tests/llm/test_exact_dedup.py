"""Tests for exact deduplication with the digest index across batches, sessions and retries."""

import hashlib
import re

import duckdb

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.exact_dedup import DigestIndex
from tests.llm.support import to_sorted_tuples, documents, make_edge_case_documents
from tests.support import get_dataset_folder, get_executed_plan

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, tmp_path):
    docs = [(1, "ab"), (3, "a b"), (2, "a\tb"), (4, "a b"), (5, "AB")]
    docs += [(6, None), (7, ""), (None, "")]
    result_df = DigestIndex(spark, str(tmp_path)).add(documents(spark, docs), "first")
    assert to_sorted_tuples(result_df, *DECISION_COLUMNS) == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 3, True),
        (7, 6, 3, False),
        (None, 6, 3, False),
    ]
    assert (
        result_df.where("doc_id = 3").head().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark, tmp_path):
    rows = make_edge_case_documents() + [(6, "the same row")] * 50
    docs_df = documents(spark, rows)
    deduped_df = DigestIndex(spark, str(tmp_path)).new_documents(docs_df, "first")

    def remove_whitespace(text):
        return re.sub(r"[\x20\x09-\x0D]", "", text or "")

    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(
        remove_whitespace(row.text) for row in deduped_df.collect()
    ) == sorted({remove_whitespace(text) for _, text in rows})
    assert set(to_sorted_tuples(deduped_df, "row", "identity", "place")) == {
        ("theirs",) * 3
    }


def test_deduplicates_against_stored_index_and_reruns_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    first_batch_df = documents(spark, [(1, "a"), (2, "b")])
    second_batch_df = documents(spark, [(0, " a "), (2, "b"), (3, "c"), (4, "c")])
    DigestIndex(spark, path, buckets=4).add(first_batch_df, "monday")
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    expected = [(0, 1, 1, False), (2, 2, 1, False), (3, 3, 2, True), (4, 3, 2, False)]
    for _ in range(2):
        index = DigestIndex(spark, path, buckets=9)
        assert (
            to_sorted_tuples(index.add(second_batch_df, "tuesday"), *DECISION_COLUMNS)
            == expected
        )
        assert to_sorted_tuples(index.entries(), "keep_id") == [(1,), (2,), (3,)]
    assert to_sorted_tuples(index.add(first_batch_df, "monday"), "kept") == [
        (True,),
        (True,),
    ]


def test_bucketed_sort_merge_anti_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    decisions_df = index.add(
        documents(spark, [(n, f"text {n}") for n in range(50)]), "first"
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(decisions_df))

    plan = get_executed_plan(
        index.unseen(spark.range(9).selectExpr("unhex(hex(id)) AS digest"))
    )
    assert re.search(r"SortMergeJoin .* LeftAnti", plan)
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    for file in tmp_path.glob("*.parquet"):
        digests = duckdb.sql(f"SELECT digest FROM '{file}'").fetchall()
        assert digests == sorted(digests)


def test_query_matches_reference_sql(spark):
    data_dir = get_dataset_folder("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.EXACT_DEDUP_SQL).fetchall()
    assert to_sorted_tuples(queries.exact_copies(spark, data_dir)) == to_sorted_tuples(
        expected
    )
