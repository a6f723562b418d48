"""Restating a delivery with too many keys to broadcast does not shuffle unaffected rows."""

from functools import partial

from tallyhouse.jobs import restatement
from tallyhouse.jobs.models import run_models
from tallyhouse.operators.joins import possible_matches
from tallyhouse.plans.processed import PROCESSED_AT, processed_sales
from tallyhouse.plans.staging import stage_deliveries
from tests.support import day, delivered, landed, rows, make_sale
from tests.test_data_movement import LAYERS, measure_shuffled_fraction, make_wide_sales


def test_only_rows_matching_delivered_keys_are_shuffled(
    spark, warehouse, settings, monkeypatch
):
    landing_df = landed(spark, *make_wide_sales("A", "2020-01-05"))
    run_models(warehouse, day(1), select=LAYERS[:2], landing=landing_df)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        restatement, "possible_matches", partial(possible_matches, max_broadcast=0)
    )
    late_df = delivered(
        spark,
        *(make_sale(n, "S1", quantity=7, landed_at=day(2)) for n in ("A0", "A99"))
    )
    assert (
        measure_shuffled_fraction(
            spark, lambda: restatement.restate(warehouse, late_df, day(3))
        )
        < 0.25
    )
    corrected_df = warehouse.processed_sales.read().where("quantity = 7")
    assert rows(corrected_df, "invoice_no") == [("A0",), ("A99",)]


def test_delivered_rows_with_unique_keys_are_not_shuffled(
    spark, warehouse, small_files
):
    landing_df = landed(
        spark,
        make_sale("A1", "S1"),
        make_sale("B5", "S1", quantity=9),
        make_sale("C1", "S1"),
    )
    run_models(warehouse, day(1), select=LAYERS[:2], landing=landing_df)
    records = [
        *make_wide_sales("B", "2020-02-05"),
        make_sale("C1", "S1", quantity=None),
    ]
    late_df = delivered(
        spark, *(line | {"landed_at": day(2)} for line in records)
    ).coalesce(1)
    assert (
        measure_shuffled_fraction(
            spark, lambda: restatement.restate(warehouse, late_df, day(3))
        )
        < 0.25
    )

    staged_df = warehouse.stg_sales.read().unionByName(stage_deliveries(late_df))
    expected_df = processed_sales(staged_df, day(3))
    restated_version = warehouse.processed_sales.version()
    assert rows(restated_version.read().drop(PROCESSED_AT)) == rows(
        expected_df.drop(PROCESSED_AT)
    )
    restatement.restate(warehouse, late_df, day(4))
    assert warehouse.processed_sales.version().number == restated_version.number
