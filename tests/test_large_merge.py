"""A large merge shuffles only the keys that may match the target, skipping those known to be new."""

from pyspark.sql import functions as F

from tallyhouse.operators.merge import Upsert
from tests.support import make_df, rows, measure_shuffle_writes


def test_new_keys_in_large_source_are_not_shuffled(spark):
    target_df = make_df(
        spark, "id long, value int", [(-1, 0), (5, 1), (5, 2), (7, 3), (None, 4)]
    )
    source_df = spark.range(150_000).union(make_df(spark, "id long", [(7,), (None,)]))
    upserts = []

    def build_upsert():
        upserts.append(
            Upsert.against(target_df, source_df, ["id"], F.sum("value").alias("total"))
        )

    assert sum(count for count, _ in measure_shuffle_writes(spark, build_upsert)) < 1000
    assert rows(upserts[0].matches) == [(5, 2, 1, 3), (7, 1, 2, 3)]
    assert upserts[0].inserts().count() == 149_999


def test_large_source_matches_target_keys_of_narrower_type(spark):
    upsert = Upsert.against(
        make_df(spark, "id int", [(5,), (-1,)]), spark.range(150_000), ["id"]
    )
    assert rows(upsert.matches) == [(5, 1, 1)]
