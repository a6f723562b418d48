"""Tests that the change report finds all changes in a rebuilt table without shuffling unchanged rows."""

from tallyhouse.jobs.models import ModelRun
from tallyhouse.jobs.run_reports import build_change_report
from tests.support import day, make_df, rows, measure_shuffle_writes


def rebuild(table, before_df, after_df):
    table.replace(before_df)
    table.replace(after_df)
    return ModelRun("model", table.version(1), table.version(2), None)


def test_unchanged_rows_of_rebuilt_table_are_not_shuffled(spark, warehouse):
    before_df = spark.range(0, 300_000, 1, 2)
    after_df = spark.range(2, 300_003, 1, 2)
    model_run = rebuild(warehouse.dim_customers, before_df, after_df)
    report_rows = []
    shuffle_writes = measure_shuffle_writes(
        spark,
        lambda: report_rows.extend(rows(build_change_report([model_run], day(2)))),
    )
    assert report_rows == [("model", 300_000, 300_001, 3, 0)]
    assert sum(count for count, _ in shuffle_writes) < 30_000


def test_added_duplicates_and_shifted_nulls_count_as_changes(spark, warehouse):
    schema = "code string, name string, price double"
    unchanged_rows = [("S1", "Mug", float("nan")), (None, None, None)]
    before_df = make_df(
        spark,
        schema,
        [*unchanged_rows, ("S2", None, 1.0), ("S3", None, 1.0), ("S4", "", 0.0)],
    )
    after_df = make_df(
        spark,
        schema,
        [*unchanged_rows * 3, (None, "S2", 1.0), ("S3", "", 1.0), ("S4", "", -0.0)],
    )
    model_run = rebuild(warehouse.dim_products, before_df, after_df)
    assert rows(build_change_report([model_run], day(2))) == [("model", 5, 9, 6, 0)]
