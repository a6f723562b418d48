"""Tests for joining keep/drop decisions back to documents: retained rows and shuffle counts."""

import pytest
from pyspark.sql.functions import expr

from tallyhouse.llm.corpus import filter_kept_documents, row_fingerprint
from tallyhouse.scratch import materialize
from tests.llm.support import to_sorted_tuples
from tests.support import get_executed_plan, make_df


def keep_even_ids(spark, rows):
    docs_df = materialize(make_df(spark, "doc_id long, text string, kept string", rows))
    is_even = expr("doc_id % 2 <=> 0").alias("kept")
    return filter_kept_documents(
        docs_df, docs_df.select(row_fingerprint().alias("identity"), is_even)
    )


@pytest.mark.parametrize(
    ("threshold", "repeats", "shuffles"),
    [("10m", 1, 0), ("10m", 3, 1), ("-1", 1, 2), ("-1", 3, 2)],
)
def test_texts_and_decisions_are_each_shuffled_at_most_once(
    spark, settings, threshold, repeats, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    rows = [
        (n, f"text {n}", f"copy {copy}") for n in range(40) for copy in range(repeats)
    ]
    filtered_df = keep_even_ids(spark, rows)
    assert get_executed_plan(filtered_df).count("Exchange hashpartitioning") == shuffles
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        (n, f"text {n}", "copy 0") for n in range(0, 40, 2)
    )


def test_rows_are_keyed_by_id_and_text(spark):
    rows = [
        (0, "a", "x"),
        (None, "a", "x"),
        (0, "b", "x"),
        (2, None, "y"),
        (2, "", "x"),
    ]
    assert to_sorted_tuples(keep_even_ids(spark, rows)) == [
        (0, "a", "x"),
        (0, "b", "x"),
        (2, "", "x"),
    ]
