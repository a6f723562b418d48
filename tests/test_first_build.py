"""Building the marts from a snapshot does not shuffle full sales rows."""

from tallyhouse.operators.dedupe import split_duplicate_candidates
from tallyhouse.queries import models, models_sql
from tests.support import assert_matches_sql, get_dataset_folder, measure_shuffle_writes


def test_snapshot_fact_build_shuffles_mostly_key_hashes(spark, small_files):
    folder = get_dataset_folder("sf0.001")
    results = []
    shuffles = measure_shuffle_writes(
        spark, lambda: results.append(models.fact_sales(spark, folder).toArrow())
    )
    assert_matches_sql(results[0], models_sql.FACT_SALES, folder)
    assert sum(size for _, size in shuffles) < 60 * results[0].num_rows


def test_duplicate_candidates_have_low_false_positive_rate(spark):
    df = spark.range(330_000).selectExpr("id % 300000 AS key")
    candidates_df, _ = split_duplicate_candidates(df, ["key"])
    assert candidates_df.where("key < 30000").count() == 60_000
    assert candidates_df.where("key >= 30000").count() < 270
