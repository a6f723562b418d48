"""Test the six models across multiple runs, using a small dataset with hand-computed results."""

from datetime import date
from random import Random
from shutil import copytree

import pytest
from pyspark.sql.functions import lit

from tallyhouse.jobs.daily import check_warehouse
from tallyhouse.jobs.loader import land_records
from tallyhouse.jobs.models import (
    MODELS,
    RunOptions,
    run_models,
    update_fact,
    update_processed,
    update_staging,
)
from tallyhouse.jobs.run_reports import build_change_report, build_write_report
from tallyhouse.operators.periods import Month
from tallyhouse.plans.processed import build_processed_columns, processed_sales
from tallyhouse.plans.staging import LAYOUT_V2, LINE_KEY, stg_sales
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import LANDING_V2_SCHEMA
from tallyhouse.sources.sinks import AmbiguousMergeError
from tallyhouse.warehouse import Warehouse
from tests.odd_data import generate_edge_case_sales
from tests.support import day, landed, rows, make_sale, stopped_at_next_write

RECORDS = [
    make_sale("A1", "S1", quantity=2, discount=0.1, shippingcost=5.0),
    make_sale("A1", "S1", quantity=2, discount=0.1, shippingcost=5.0),
    make_sale("A1", "S2", unitprice=4.0, shippingcost=None),
    make_sale(
        "A2",
        "S1",
        "2020-01-06",
        quantity=3,
        customerid=None,
        discount=None,
        shippingcost=2.0,
    ),
    make_sale(
        "A3", "S1", "2020-01-07", quantity=-1, customerid=2.0, returnstatus=" returned "
    ),
    make_sale(
        "A4",
        "S1",
        "2020-01-08",
        customerid=2.0,
        discount=1.0,
        shippingcost=3.0,
        paymentmethod="x",
    ),
    make_sale("A5", "S1", "no date", quantity=None),
    make_sale("A6", "S1", quantity=None, unitprice=None),
    make_sale("A7", "S1", unitprice=None, shippingcost=-1.0),
    make_sale("A8", "S1", discount=2.0, shippingcost=-1.0),
    make_sale(None, "S1", discount=1.5),
    make_sale(None, "S2"),
    make_sale("A9", None, "2021-01-01", customerid=3.0),
]


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    land_records(landed(spark, *RECORDS), warehouse)
    run_models(warehouse, day(1))
    return warehouse


@pytest.fixture
def built(first_build, warehouse):
    """Return a copy of the initial build that a test can safely modify."""
    copytree(first_build.root, warehouse.root)
    return warehouse


def land(warehouse, *records):
    land_records(landed(warehouse.spark, *records), warehouse)


def stage_and_process(warehouse, run_time):
    update_staging(warehouse, run_time)
    update_processed(warehouse, run_time)


def invoice(table, invoice_no, *columns):
    return rows(table.read().where(f"invoice_no = '{invoice_no}'"), *columns)


def test_quality_flag_reports_first_failed_rule(first_build):
    invalid_df = first_build.stg_sales.read().where("data_quality_flag != 'VALID'")
    assert rows(invalid_df, "invoice_no", "data_quality_flag") == [
        ("A5", "INVALID_DATE"),
        ("A6", "INVALID_QUANTITY"),
        ("A7", "INVALID_PRICE"),
        ("A8", "NEGATIVE_SHIPPING"),
        (None, "INVALID_DISCOUNT"),
        (None, "NULL_INVOICE"),
    ]


def test_staging_casts_identifiers_to_string(spark):
    numeric_columns = {
        "invoiceno": lit(536365.0),
        "stockcode": lit(85123),
        "description": lit(1.5),
    }
    staged_df = stg_sales(
        landed(spark, make_sale("A1", "S1")).withColumns(numeric_columns), day(1)
    )
    assert rows(staged_df, *LINE_KEY, "description") == [("536365", "85123", "1.5")]


def test_processed_sales_derives_amounts_and_flags(first_build):
    columns = (
        "gross_amount",
        "net_amount",
        "total_amount",
        "is_returned",
        "is_guest_customer",
    )
    assert rows(
        first_build.processed_sales.read(), "invoice_no", "stock_code", *columns
    ) == [
        ("A1", "S1", 20.0, 18.0, 23.0, False, False),
        ("A1", "S2", 4.0, 4.0, 4.0, False, False),
        ("A2", "S1", 30.0, None, None, False, True),
        ("A3", "S1", -10.0, -10.0, -10.0, True, False),
        ("A4", "S1", 10.0, 0.0, 3.0, False, False),
        ("A9", None, 10.0, 10.0, 10.0, False, False),
    ]


def test_initial_build_row_counts_and_quality_checks(first_build):
    assert [first_build.table(name).read().count() for name in MODELS] == [
        13,
        6,
        6,
        4,
        3,
        5,
    ]
    assert rows(
        check_warehouse(first_build).where("NOT passed"), "check_name", "failures"
    ) == [
        ("processed_sales.invoice_no.unique", 1),
        ("stg_sales.invoice_no.not_null", 2),
    ]


def test_late_arriving_row_is_ignored_until_full_refresh(built):
    land(built, make_sale("LATE", "S1"))
    change_report = build_change_report(run_models(built, day(2)), day(2))
    changed_df = change_report.where(
        "rows_changed + rows_restamped > 0 OR rows_after != rows_before"
    )
    assert rows(changed_df) == [("stg_sales", 13, 13, 0, 1)]

    run_models(built, day(3), RunOptions(full_refresh=True, drop_negative=True))
    assert invoice(built.fact_sales, "LATE", "processed_at") == [(day(3),)]
    assert invoice(built.fact_sales, "A3") == []


def test_new_months_merge_in_one_batch_without_duplicating_moved_key(built):
    duplicate_sale = make_sale("B1", "S1", "2020-03-01")
    land(
        built,
        make_sale("A3", "S1", "2020-02-02", quantity=7),
        duplicate_sale,
        duplicate_sale,
    )
    report = build_write_report(run_models(built, day(2)))
    for table in (built.stg_sales, built.processed_sales, built.fact_sales):
        assert invoice(table, "A3", "quantity") == [(7,)]
    assert (date(2020, 1, 7),) not in rows(built.dim_date.read(), "date_key")
    assert rows(report.where("write_mode = 'merge'").drop("write_mode")) == [
        ("fact_sales", 6, 1, 1, 7),
        ("processed_sales", 6, 1, 1, 7),
        ("stg_sales", 13, 2, 1, 15),
    ]


def test_ambiguous_rows_fail_strict_run_and_are_otherwise_quarantined(built):
    land(
        built,
        *(make_sale("A4", "S1", "2020-02-01", quantity=units) for units in (5, 6)),
    )
    with pytest.raises(AmbiguousMergeError):
        run_models(built, day(2), RunOptions(strict=True))
    assert {built.table(name).version().number for name in MODELS} == {1}

    update_staging(built, day(2))
    assert invoice(built.stg_sales, "A4", "quantity") == [(1,)]
    assert invoice(built.ambiguous_rows, "A4", "quantity") == [(5,), (6,)]


def test_row_with_null_date_and_key_is_not_duplicated_across_runs(built):
    land(built, make_sale(None, "S9", None))
    for run_day in (2, 3):
        update_staging(built, day(run_day))
    assert rows(built.stg_sales.read().where("stock_code = 'S9'"), "stg_loaded_at") == [
        (day(3),)
    ]


def test_invalid_update_does_not_overwrite_processed_row(built):
    land(built, make_sale("A3", "S1", "2020-02-02", unitprice=None))
    stage_and_process(built, day(2))
    assert invoice(built.stg_sales, "A3", "data_quality_flag") == [("INVALID_PRICE",)]
    assert invoice(built.processed_sales, "A3", "processed_at") == [(day(1),)]


def test_row_deduplicated_across_months_stays_excluded_in_later_runs(warehouse):
    land(
        warehouse,
        make_sale("A1", "S1", "2020-01-05"),
        make_sale("A1", "S1", "2020-02-05", quantity=2),
    )
    stage_and_process(warehouse, day(1))
    land(warehouse, make_sale("A2", "S1", "2020-03-05"))
    stage_and_process(warehouse, day(2))
    assert warehouse.processed_sales.months() == {Month(2020, 1), Month(2020, 3)}


def test_fact_update_backfills_missed_runs_and_is_idempotent(built):
    for run_day, month in ((2, "2020-02"), (3, "2020-03")):
        land(built, make_sale(f"B{run_day}", "S1", f"{month}-01"))
        stage_and_process(built, day(run_day))
    for _ in range(2):
        update_fact(built)
        assert (built.fact_sales.read().count(), built.fact_sales.version().number) == (
            8,
            2,
        )


def test_truncated_fact_table_is_repopulated(built):
    built.fact_sales.replace(built.fact_sales.read(months=()))
    update_fact(built)
    assert built.fact_sales.read().count() == 6


def test_rejects_run_time_not_after_high_watermark(built):
    land(built, make_sale("B1", "S1", "2020-02-01"))
    with pytest.raises(ValueError, match="must be after"):
        stage_and_process(built, day(1))


@pytest.mark.parametrize(
    "model", ["stg_sales", "processed_sales", "fact_sales", "dim_date"]
)
def test_next_run_recovers_from_interrupted_run(built, model):
    land(built, make_sale("B1", "S1", "2020-02-01"))
    with stopped_at_next_write(built.table(model)):
        run_models(built, day(2))
    assert built.table(model).version().number == 1

    run_models(built, day(3))
    assert [built.table(name).read().count() for name in MODELS] == [14, 7, 7, 4, 3, 6]


def test_schema_change_propagates_to_staging_and_processed_but_not_fact(spark, built):
    fact_dtypes = built.fact_sales.read().dtypes
    fractional_sale = make_sale(
        "B1", "S1", "2020-02-01", quantity=2.5, couponcode=" Spring"
    )
    land_records(
        landed(spark, fractional_sale, schema=LANDING_V2_SCHEMA), built, LAYOUT_V2
    )
    run_models(built, day(2), RunOptions(layout=LAYOUT_V2))

    for table in (built.stg_sales, built.processed_sales):
        assert "order_priority" not in table.read().columns
        assert invoice(table, "A2", "quantity", "coupon_code") == [(3.0, None)]
        assert invoice(table, "B1", "quantity", "coupon_code") == [(2.5, " Spring")]
    assert built.fact_sales.read().dtypes == fact_dtypes
    assert invoice(built.fact_sales, "B1", "quantity", "gross_amount") == [(3, 25.0)]


def test_initially_empty_models_load_later_rows(warehouse):
    land(warehouse)
    run_models(warehouse, day(1))
    land(warehouse, make_sale("A1", "S1"))
    run_models(warehouse, day(2))
    assert [warehouse.table(name).read().count() for name in MODELS] == [1] * 6


def test_only_selected_models_run_and_others_catch_up_later(built):
    land(built, make_sale("B1", "S1", "2020-02-01"))
    runs = run_models(built, day(2), select=["processed_sales", "stg_sales"])
    assert [run.model for run in runs] == ["stg_sales", "processed_sales"]
    assert invoice(built.fact_sales, "B1") == []

    run_models(built, day(3), select=["fact_sales"])
    assert invoice(built.fact_sales, "B1", "processed_at") == [(day(2),)]
    with pytest.raises(ValueError, match="no model facts"):
        run_models(built, day(3), select=["facts"])


def test_incremental_runs_match_full_refresh_when_no_key_spans_months(warehouse):
    def collect_rows_without_audit_columns():
        model_dfs = (warehouse.table(name).read() for name in MODELS)
        return [rows(df.drop("stg_loaded_at", "processed_at")) for df in model_dfs]

    rng = Random(11)
    for run_day, month in enumerate(["2021-03", "2021-01", "2021-02"], start=1):
        records = [
            record | {"invoiceno": f"{month} {record['invoiceno']}"}
            for record in generate_edge_case_sales(rng, 100, [month], invoices=10)
            if str(record["invoicedate"]).startswith(month)
        ]
        land(warehouse, *records)
        run_models(warehouse, day(run_day))
    incremental_rows = collect_rows_without_audit_columns()

    run_models(warehouse, day(9), RunOptions(full_refresh=True))
    assert collect_rows_without_audit_columns() == incremental_rows


@pytest.fixture(scope="module")
def close_versions(spark):
    """Return staged pairs of same-key rows that differ in one column, in both input orders."""
    higher_values = {
        "invoicedate": "2021-02-05 09:00:00",
        "quantity": 2,
        "unitprice": 11.0,
        "discount": 0.5,
        "shippingcost": 1.0,
        "customerid": None,
        "category": "Toys",
        "returnstatus": "Returned",
        "orderpriority": "Top",
    }
    records = [
        record
        for name, value in higher_values.items()
        for code, step in (("first", 1), ("last", -1))
        for record in [make_sale(name, code), make_sale(name, code) | {name: value}][
            ::step
        ]
    ]
    return materialize(stg_sales(landed(spark, *records), day(1)))


@pytest.mark.parametrize(
    "column",
    [
        "invoice_year",
        "invoice_month",
        "gross_amount",
        "net_amount",
        "total_amount",
        "is_guest_customer",
        "category",
        "is_returned",
        "processed_at",
    ],
)
def test_column_pruning_preserves_values(close_versions, column):
    columns = [*LINE_KEY, column]
    full_df = processed_sales(close_versions, day(1))
    assert rows(build_processed_columns(close_versions, day(1), columns)) == rows(
        full_df, *columns
    )
