"""Tests for loading the export into the landing table by month. The malformed lines are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.jobs.loader import (
    Loader,
    LoadSummary,
    land_records,
    load_all_months,
    load_and_report,
    load_next_month,
)
from tallyhouse.operators.clean import normalize_headers
from tallyhouse.operators.periods import Month
from tallyhouse.sources.export import MalformedExportError
from tallyhouse.sources.schemas import LANDING_SCHEMA, LANDING_V2_SCHEMA, UNTYPED_SCHEMA
from tallyhouse.sources.tables import SchemaMismatchError
from tests.support import landed, rows, make_sale, stopped_at_next_write, write_export

RECORDS = [
    make_sale("C1", "S1", "2020-03-08 02:30:00"),
    make_sale("A1", "S1", "2020-01-05"),
    make_sale("B1", "S1", "2020-02-05"),
    make_sale("B1", "S1", "2020-02-05"),
]


@pytest.fixture
def export(tmp_path):
    invalid_records = [
        make_sale("U1", "S1", None),
        make_sale("D1", "S1", "2019-12-01", quantity="many"),
    ]
    return write_export(tmp_path / "sales.csv", *RECORDS, *invalid_records)


@pytest.mark.parametrize(
    ("loaded", "expected"),
    [
        ([], LoadSummary(Month(2020, 1), 1, 0)),
        ([1, 3], LoadSummary(Month(2020, 2), 2, 1)),
        ([1, 2, 3, 4], LoadSummary(None, 0, 3)),
    ],
)
def test_single_run_loads_earliest_missing_month(
    spark, warehouse, export, loaded, expected
):
    land_records(
        landed(spark, *(make_sale("X", "S1", f"2020-0{n}-01") for n in loaded)),
        warehouse,
    )
    assert load_next_month(export, warehouse) == expected
    assert warehouse.raw_sales.read().count() == len(loaded) + expected.uploaded_rows


def test_interrupted_backfill_resumes_without_losing_or_duplicating_rows(
    spark, warehouse, export
):
    load_next_month(export, warehouse)
    with stopped_at_next_write(warehouse.raw_sales):
        load_all_months(export, warehouse)
    assert warehouse.raw_sales.months() == {Month(2020, 1)}

    assert [str(run.month) for run in load_all_months(export, warehouse)] == [
        "2020-02",
        "2020-03",
    ]
    assert load_all_months(export, warehouse) == []
    assert warehouse.raw_sales.read().schema == LANDING_SCHEMA
    assert rows(warehouse.raw_sales.read()) == rows(landed(spark, *RECORDS))
    assert rows(warehouse.rejected_lines.read(), "reason") == [
        ("BAD_NUMBER",),
        ("NO_DATE",),
    ]


def test_strict_mode_fails_on_malformed_line_before_loading(warehouse, export):
    with pytest.raises(MalformedExportError, match="1 malformed"):
        load_next_month(export, warehouse, strict=True)
    assert not warehouse.raw_sales.exists()


def test_strict_mode_tolerates_undated_lines(warehouse, tmp_path):
    export = write_export(
        tmp_path / "sales.csv", make_sale("A1", "S1"), make_sale("U1", "S1", None)
    )
    assert load_next_month(export, warehouse, strict=True).uploaded_months == 1


def test_corrupt_landing_table_is_not_treated_as_empty(warehouse, export):
    versions_dir = Path(warehouse.raw_sales.path.removeprefix("file:")) / "versions"
    versions_dir.mkdir(parents=True)
    (versions_dir / "0000000001.json").write_text("{ damaged")
    with pytest.raises(ValueError):
        load_next_month(export, warehouse)


def test_already_loaded_month_uses_one_scratch_row_regardless_of_size(
    spark, warehouse, export
):
    land_records(landed(spark, *RECORDS), warehouse)
    assert Loader(export, warehouse)._export.read([Month(2020, 2)]).count() == 1


def test_load_report_covers_every_export_month(spark, warehouse, export):
    land_records(
        landed(spark, make_sale("X", "S1"), make_sale("Y", "S1", "2019-01-01")),
        warehouse,
    )
    january = datetime(2020, 1, 5, 9)
    february = datetime(2020, 2, 5, 9)
    march = datetime(2020, 3, 8, 2, 30)
    assert rows(load_and_report(export, warehouse)) == [
        ("2020-01 (January 2020)", "SKIPPED", 1, january, january, 0, 1, 1, 1),
        ("2020-02 (February 2020)", "UPLOADED", 2, february, february, 2, 2, 0, 0),
        ("2020-03 (March 2020)", "NOT_REACHED", 1, march, march, 0, 0, 1, 0),
        ("ALL", None, 5, january, march, 2, 3, 2, 1),
    ]


@pytest.mark.parametrize(
    ("time", "text"),
    [
        ("TIMESTAMP_NTZ '2020-03-08 02:30:00.5'", "2020-03-08 02:30:00"),
        ("TIMESTAMP '2020-03-08 02:30:00Z'", "2020-03-08 02:30:00"),
        ("DATE '2020-03-08'", "2020-03-08 00:00:00"),
    ],
)
def test_delivery_with_different_types_preserves_existing_values_schema_and_files(
    spark, warehouse, time, text
):
    land_records(
        landed(spark, make_sale("CN1", "S1"), make_sale("007", "S1")), warehouse
    )
    files_before = set(warehouse.raw_sales.read().inputFiles())
    retyped_columns = {
        "invoiceno": lit(42),
        "invoicedate": expr(time),
        "quantity": lit(3.0),
    }
    assert (
        land_records(
            landed(spark, make_sale("", "S1")).withColumns(retyped_columns), warehouse
        )
        == 0
    )

    stored_df = warehouse.raw_sales.read()
    assert stored_df.schema == LANDING_SCHEMA and files_before < set(
        stored_df.inputFiles()
    )
    assert rows(stored_df, "invoiceno", "quantity") == [
        ("007", 1),
        ("42", 3),
        ("CN1", 1),
    ]
    assert rows(stored_df.where("invoiceno = '42'"), "invoicedate") == [(text,)]


def test_unconvertible_records_are_quarantined_unchanged(spark, warehouse):
    def make_untyped_sale(quantity):
        return {
            name: str(value)
            for name, value in make_sale("A1", "S1", quantity=quantity).items()
        }

    untyped_df = landed(
        spark, *map(make_untyped_sale, (" +2 ", "2.5", "")), schema=UNTYPED_SCHEMA
    )
    delivery_df = normalize_headers(untyped_df, str.upper)
    with pytest.raises(SchemaMismatchError, match="2 delivered records"):
        land_records(delivery_df, warehouse, strict=True)
    assert not warehouse.raw_sales.exists()

    assert land_records(delivery_df, warehouse) == 2
    fractional_df = landed(spark, make_sale("A2", "S1")).withColumn(
        "quantity", lit(2.5)
    )
    assert land_records(fractional_df, warehouse) == 1
    assert rows(warehouse.raw_sales.read(), "quantity") == [(2,)]
    quarantined_df = warehouse.unconvertible_records(delivery_df.schema).read()
    assert (quarantined_df.columns, rows(quarantined_df, "QUANTITY")) == (
        delivery_df.columns,
        [("",), ("2.5",)],
    )


def test_different_schema_is_rejected_unless_specified(spark, warehouse):
    with pytest.raises(SchemaMismatchError, match="couponcode"):
        land_records(
            landed(spark, make_sale("A1", "S1"), schema=LANDING_V2_SCHEMA), warehouse
        )
