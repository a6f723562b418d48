"""Drift detection is exact and does not shuffle the rows of matching invoices."""

from pyspark.sql.functions import col

from tallyhouse.audits.reconciliation import incremental_drift
from tallyhouse.operators.compare import prune_matching_groups
from tallyhouse.plans.marts import fact_sales
from tallyhouse.queries.dataset import Dataset
from tallyhouse.scratch import materialize
from tests.support import get_dataset_folder, make_df, rows, measure_shuffle_writes


def test_only_drifted_invoices_are_compared_row_by_row(spark):
    dataset = Dataset(spark, get_dataset_folder("sf0.01"))
    drifted_rows = []
    fact_df = materialize(fact_sales(dataset.processed()))
    is_missing = col("invoice_no") == fact_df.head().invoice_no

    def collect_drift():
        drifted_rows.extend(
            rows(
                incremental_drift(dataset.landed(), fact_df.where(~is_missing)),
                "stock_code",
            )
        )

    assert (
        sum(size for _, size in measure_shuffle_writes(spark, collect_drift))
        < 60 * fact_df.count()
    )
    assert drifted_rows == rows(fact_df.where(is_missing), "stock_code")


def test_checksums_detect_swapped_nulls_and_duplicate_rows(spark):
    common_rows = [("a", 1, 2), ("c", 1, 1)]
    sides = (
        [*common_rows, (None, None, 5)],
        [*common_rows, (None, 5, None), ("c", 1, 1), ("c", 1, 1)],
    )
    left_df, right_df = (
        make_df(spark, "key string, x int, y int", side) for side in sides
    )
    pruned_dfs = prune_matching_groups(left_df, right_df, ["key"])
    assert list(map(rows, pruned_dfs)) == [
        rows(df.where("NOT key <=> 'a'")) for df in (left_df, right_df)
    ]
