"""End-to-end tests for the CLI commands, from argument parsing to exit code."""

from datetime import timedelta
from random import Random

import pytest

from tallyhouse import cli
from tallyhouse.jobs.loader import land_records
from tallyhouse.jobs.models import run_models
from tallyhouse.jobs.reporting import REPORTS
from tallyhouse.warehouse import Warehouse
from tests.odd_data import LOADED_MONTHS, generate_edge_case_sales
from tests.support import (
    day,
    delivered,
    landed,
    rows,
    make_sale,
    stopped_at_next_write,
    write_export,
)

UNIQUE_INVOICE_CHECK = "processed_sales.invoice_no.unique"


@pytest.fixture
def export(tmp_path):
    return write_export(
        tmp_path / "sales.csv",
        make_sale("A1", "S1", "2020-01-05"),
        make_sale("B1", "S1", "2020-02-05"),
        make_sale("B1", "S2", "2020-02-05"),
        make_sale("A1", "S1", "2020-03-05", quantity=3),
        "a damaged line, made up for the test",
    )


@pytest.fixture
def command(warehouse):
    def run_command(name, *args, on=None):
        run_time_args = ["--run-time", day(on).isoformat()] if on else []
        return cli.main(
            [name, "--root", warehouse.root, *map(str, args), *run_time_args]
        )

    return run_command


def test_failed_check_fails_daily_run_without_rollback(command, warehouse, export):
    assert command("daily", "--export", export, on=1) == cli.OK
    assert command("daily", "--export", export, on=2) == cli.CHECK_FAILED

    report_df = warehouse.run_report.read()
    assert report_df.count() == 13
    assert rows(report_df.where("name = 'fact_sales' OR NOT passed")) == [
        ("check", UNIQUE_INVOICE_CHECK, 1, None, False),
        ("table", "fact_sales", 3, 2, True),
    ]
    assert command("test") == cli.CHECK_FAILED
    assert command("test", "--warn", UNIQUE_INVOICE_CHECK) == cli.OK


def test_daily_run_recovers_from_previous_crash(command, warehouse, export):
    command("daily", "--export", export, on=1)
    with stopped_at_next_write(warehouse.processed_sales):
        cli.daily.run_daily_job(export, warehouse, day(2))
    command("daily", "--export", export, on=3)

    timestamps = rows(
        warehouse.processed_sales.read(), "invoice_no", "stg_loaded_at", "processed_at"
    )
    assert timestamps == [
        ("A1", day(3), day(3)),
        ("B1", day(2), day(3)),
        ("B1", day(2), day(3)),
    ]
    assert rows(warehouse.fact_sales.read(), "quantity") == [(1,), (1,), (3,)]


def test_catch_up_backfills_every_month_through_all_layers(command, warehouse, export):
    args = ("--export", export, "--seconds-apart", 60, "--warn", UNIQUE_INVOICE_CHECK)
    assert command("catch-up", *args, on=1) == cli.OK
    second_run_time, third_run_time = (
        day(1) + timedelta(minutes=minutes) for minutes in (1, 2)
    )
    fact_rows = rows(warehouse.fact_sales.read(), "invoice_no", "processed_at")
    assert fact_rows == [
        ("A1", third_run_time),
        ("B1", second_run_time),
        ("B1", second_run_time),
    ]
    assert rows(warehouse.dim_date.read(), "month") == [(2,), (3,)]

    assert command("catch-up", *args, on=2) == cli.OK
    assert warehouse.run_report.version().number == 1


@pytest.mark.parametrize("table", ["fact_sales", "run_report"])
def test_catch_up_recovers_from_crash_in_last_month(
    spark, command, warehouse, tmp_path, table
):
    land_records(landed(spark, make_sale("A1", "S1")), warehouse)
    run_models(warehouse, day(1))
    loaded_export = write_export(tmp_path / "loaded.csv", make_sale("A1", "S1"))
    assert cli.daily.catch_up(loaded_export, warehouse, day(2)) is None

    new_export = write_export(
        tmp_path / "new.csv", *(make_sale("B1", code, "2020-02-05") for code in "ST")
    )
    with stopped_at_next_write(warehouse.table(table)):
        cli.daily.catch_up(new_export, warehouse, day(2))
    assert command("catch-up", "--export", new_export, on=3) == cli.CHECK_FAILED
    assert warehouse.fact_sales.read().count() == 3


@pytest.mark.parametrize(
    ("figures", "columns", "expected"),
    [
        ("dataset_profile", ("row_count", "malformed_lines"), [(4, 1)]),
        (
            "month_load_plan",
            ("mn", "status"),
            [(1, "NEXT"), (2, "PENDING"), (3, "PENDING")],
        ),
        (
            "source_landing_reconciliation",
            ("mn", "missing_rows"),
            [(1, 1), (2, 2), (3, 1)],
        ),
    ],
)
def test_export_can_be_inspected_before_first_load(
    spark, command, warehouse, export, tmp_path, figures, columns, expected
):
    output_path = str(tmp_path / "figures")
    assert (
        command("inspect", figures, "--export", export, "--output", output_path)
        == cli.OK
    )
    assert rows(spark.read.parquet(output_path), *columns) == expected
    assert not warehouse.stored_tables()


def test_load_reload_and_as_of_query(
    spark, command, warehouse, export, tmp_path, capsys
):
    assert command("load", "--export", export) == cli.OK
    assert "UPLOADED" in capsys.readouterr().out
    command("run", on=1)
    updated_export = write_export(
        tmp_path / "fuller.csv", make_sale("A1", "S1"), make_sale("A2", "S1")
    )
    assert command("reload", "--export", updated_export, on=2) == cli.OK

    late_records_path = str(tmp_path / "late")
    output_path = str(tmp_path / "known")
    delivered(spark, make_sale("A2", "S1", quantity=5, landed_at=day(3))).write.parquet(
        late_records_path
    )
    assert command("history", "--deliveries", late_records_path) == cli.OK
    assert command("as-of", day(3).isoformat(), "--output", output_path) == cli.OK
    assert rows(spark.read.parquet(output_path), "invoice_no", "quantity") == [
        ("A1", 1),
        ("A2", 5),
    ]


def test_invalid_input_returns_bad_input_exit_code(command, export):
    assert command("run") == cli.BAD_INPUT
    assert command("load", "--export", export, "--strict") == cli.BAD_INPUT
    assert command("load", "--export", f"{export}.missing") == cli.BAD_INPUT
    assert command("sql", "SELECT nothing") == cli.BAD_INPUT


def test_load_land_run_and_restate_workflow(
    spark, command, warehouse, export, tmp_path, capsys
):
    late_records_path = tmp_path / "late"
    correction = make_sale("B1", "S2", "2020-02-05", quantity=2, landed_at=day(2))
    delivered(spark, make_sale("L1", "S1", landed_at=day(2)), correction).write.parquet(
        str(late_records_path)
    )

    assert command("load", "--export", export, "--all") == cli.OK
    assert command("run", on=1) == cli.OK
    assert command("land", "--records", late_records_path) == cli.OK
    assert command("restate", "--records", late_records_path, on=3) == cli.OK
    assert command("compact", "--max-writes", 1) == cli.OK
    assert command("run", "--select", "dim_date", on=4) == cli.OK
    assert command("stream", "quality", "--inbox", late_records_path) == cli.OK
    assert (
        command("report", "invoice_totals", "--output", tmp_path / "totals") == cli.OK
    )

    totals_df = spark.read.parquet(str(tmp_path / "totals"))
    assert rows(totals_df, "invoice_no", "total_amount") == [
        ("A1", 10.0),
        ("B1", 30.0),
        ("L1", 10.0),
    ]
    assert warehouse.raw_sales.read().count() == 6
    assert warehouse.daily_quality.read().count() == 1
    capsys.readouterr()
    assert command("unused") == cli.OK
    assert "processed_sales/data" in capsys.readouterr().out


@pytest.fixture(scope="module")
def odd_warehouse(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("odd")))
    price_outlier = make_sale("Z1", "S1", unitprice=250.0)
    land_records(
        landed(
            spark,
            *generate_edge_case_sales(Random(9), 400, LOADED_MONTHS),
            price_outlier,
        ),
        warehouse,
    )
    run_models(warehouse, day(1))
    land_records(landed(spark, make_sale("LATE", "S1")), warehouse)
    return warehouse


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_returns_rows_from_stored_tables(odd_warehouse, name):
    assert REPORTS[name](odd_warehouse).toArrow().num_rows > 0


def test_stored_tables_can_be_queried_by_name(spark, odd_warehouse, tmp_path):
    query = "SELECT count(*) AS sales FROM fact_sales JOIN dim_date USING (date_key)"
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["sql", query, "--root", odd_warehouse.root, "--output", output_path])
        == cli.OK
    )
    assert rows(spark.read.parquet(output_path)) == [
        (odd_warehouse.fact_sales.read().count(),)
    ]
