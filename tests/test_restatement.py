"""Test restatement of late-arriving invoice lines and corrections."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tallyhouse.jobs.loader import land_records
from tallyhouse.jobs.models import RunOptions, StaleRunTimeError, run_models
from tallyhouse.jobs.restatement import restate, restate_marts
from tallyhouse.plans.staging import LAYOUT_V2
from tallyhouse.sources.schemas import LANDING_V2_SCHEMA
from tests.support import day, delivered, landed, rows, make_sale, stopped_at_next_write


def lines(warehouse):
    return rows(
        warehouse.processed_sales.read(), "invoice_no", "quantity", "processed_at"
    )


def test_restatement_propagates_inserts_updates_and_deletes_to_marts(spark, warehouse):
    initial_records = [
        make_sale(invoice_no, "S1") for invoice_no in ("kept", "moved", "withdrawn")
    ]
    land_records(
        landed(spark, *initial_records, make_sale("faulty", None, unitprice=None)),
        warehouse,
    )
    run_models(warehouse, day(5))
    late_df = delivered(
        spark,
        make_sale("added", "S1", landed_at=day(6)),
        make_sale("moved", "S1", "2020-02-01", quantity=2, landed_at=day(6)),
        make_sale("withdrawn", "S1", None, landed_at=day(6)),
        make_sale("kept", "S1", quantity=9, landed_at=day(4)),
        make_sale("faulty", None, landed_at=day(4)),
    )

    with stopped_at_next_write(warehouse.processed_sales):
        restate(warehouse, late_df, day(7))
    restate(warehouse, late_df, day(8))
    restate(warehouse, late_df, day(9))
    assert lines(warehouse) == [
        ("added", 1, day(8)),
        ("kept", 1, day(5)),
        ("moved", 2, day(8)),
    ]

    restate_marts(warehouse)
    fact_rows = rows(
        warehouse.fact_sales.read(), "invoice_no", "quantity", "processed_at"
    )
    assert fact_rows == lines(warehouse)
    assert rows(warehouse.dim_date.read(), "date_key") == [
        (date(2020, 1, 5),),
        (date(2020, 2, 1),),
    ]


def test_only_newer_version_reinstates_withdrawn_line(spark, warehouse):
    def restate_version(day_number, **overrides):
        version = make_sale("A1", None, landed_at=day(day_number), **overrides)
        restate(warehouse, delivered(spark, version), day(20))
        return lines(warehouse)

    assert restate_version(3, unitprice=None) == []
    assert restate_version(2, quantity=2) == []
    assert restate_version(3, quantity=3) == [("A1", 3, day(20))]


def test_early_arriving_line_does_not_block_regular_load_of_its_month(spark, warehouse):
    incremental_models = ["stg_sales", "processed_sales", "fact_sales"]
    land_records(landed(spark, make_sale("first", "S1")), warehouse)
    run_models(warehouse, day(1), select=incremental_models)
    early_df = delivered(
        spark, make_sale("early", "S1", "2020-02-01", landed_at=day(2))
    )
    restate(warehouse, early_df, day(3))

    land_records(landed(spark, make_sale("regular", "S1", "2020-02-02")), warehouse)
    with pytest.raises(StaleRunTimeError):
        run_models(warehouse, day(2), select=incremental_models)
    run_models(warehouse, day(4), select=incremental_models)
    assert lines(warehouse) == [
        ("early", 1, day(3)),
        ("first", 1, day(1)),
        ("regular", 1, day(4)),
    ]
    assert warehouse.fact_sales.read().count() == 3


def test_regular_run_syncs_fact_table_after_restatement(spark, warehouse):
    land_records(
        landed(spark, make_sale("withdrawn", "S1"), make_sale("uncoded", None)),
        warehouse,
    )
    run_models(warehouse, day(1))
    withdrawal = make_sale("withdrawn", "S1", unitprice=None, landed_at=day(2))
    correction = make_sale("uncoded", None, quantity=2, landed_at=day(2))
    restate(warehouse, delivered(spark, withdrawal, correction), day(3))
    land_records(landed(spark, make_sale("new", "S1", "2020-02-01")), warehouse)
    run_models(warehouse, day(4))
    fact_rows = rows(
        warehouse.fact_sales.read(), "invoice_no", "quantity", "processed_at"
    )
    assert fact_rows == lines(warehouse) == [("new", 1, day(4)), ("uncoded", 2, day(3))]


def test_restatement_preserves_fact_column_types_with_new_source_schema(
    spark, warehouse
):
    land_records(landed(spark, make_sale("A1", "S1")), warehouse)
    run_models(warehouse, day(1))
    original_dtypes = warehouse.fact_sales.read().dtypes
    fractional_quantity_df = landed(
        spark, make_sale("A1", "S1", quantity=2.5), schema=LANDING_V2_SCHEMA
    )
    restate(
        warehouse,
        fractional_quantity_df.withColumn("landed_at", lit(day(2))),
        day(3),
        LAYOUT_V2,
    )
    restate_marts(warehouse)
    assert warehouse.fact_sales.read().dtypes == original_dtypes
    assert rows(warehouse.fact_sales.read(), "quantity", "gross_amount") == [(3, 25.0)]


def test_restatement_respects_drop_negative_option_from_initial_build(spark, warehouse):
    land_records(
        landed(spark, make_sale("A1", "S1"), make_sale("A2", "S1", quantity=-1)),
        warehouse,
    )
    run_models(warehouse, day(5), RunOptions(drop_negative=True))
    negative_records = (
        make_sale(invoice_no, "S1", quantity=-1, landed_at=day(7))
        for invoice_no in ("A1", "A3")
    )
    restate(warehouse, delivered(spark, *negative_records), day(8))
    stale_records = [
        make_sale("A1", "S1", landed_at=day(6)),
        make_sale("A2", "S1", landed_at=day(4)),
    ]
    restate(warehouse, delivered(spark, *stale_records), day(9))
    assert lines(warehouse) == []


def test_replayed_or_stale_delivery_writes_nothing(spark, warehouse):
    batch = [
        make_sale("A1", "S1", landed_at=day(2)),
        make_sale("A2", "S1", None, landed_at=day(2)),
    ]
    restate(warehouse, delivered(spark, *batch), day(3))
    table_versions = warehouse.versions(["processed_sales", "invalid_versions"])
    restate(
        warehouse,
        delivered(spark, *batch, make_sale("A1", "S1", landed_at=day(1))),
        day(4),
    )
    assert warehouse.versions(table_versions) == table_versions
