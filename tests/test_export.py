"""Tests for reading the CSV export. The malformed lines are synthetic."""

import csv
import gzip
from datetime import datetime
from random import Random

import pytest

from tallyhouse.sources import export
from tallyhouse.sources.schemas import LANDING_SCHEMA
from tests.support import to_csv_line, make_df, rows, make_sale, write_export

CSV_HEADER = ",".join(LANDING_SCHEMA.names)
VALID_LINE = to_csv_line(make_sale("A1", "S1"))


def parse_csv_lines(spark, lines):
    return export.parse_lines(
        make_df(spark, "line_no bigint, csv_text string", enumerate(lines))
    )


def test_each_line_gets_first_applicable_reject_reason(spark):
    expected = {
        VALID_LINE: None,
        to_csv_line(make_sale("A1", "S1", quantity=" +2 ", unitprice="NA")): None,
        "": "BAD_SHAPE",
        f"{VALID_LINE},": "BAD_SHAPE",
        VALID_LINE.replace("Mug", 'M"ug'): "BAD_SHAPE",
        VALID_LINE.replace("Mug", '"Mug" '): "BAD_SHAPE",
        VALID_LINE.replace("Mug", '"M\nug"'): "BAD_SHAPE",
        f"{VALID_LINE}\n": "BAD_SHAPE",
        to_csv_line(make_sale("A1", "S1", "2020-02-30", quantity="two")): "BAD_DATE",
        to_csv_line(make_sale("A1", "S1", None, quantity="2.0")): "BAD_NUMBER",
        to_csv_line(make_sale("A1", "S1", discount=" NA")): "BAD_NUMBER",
        to_csv_line(make_sale("A1", "S1", "NULL")): "NO_DATE",
    }
    assert (
        dict(rows(parse_csv_lines(spark, expected), "csv_text", "reason")) == expected
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_arbitrary_text_round_trips(spark, quoting):
    rng = Random(quoting)
    fragments = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "\U0001f600",
        "\0",
        " ",
        "NA",
        "'",
    ]
    columns = ("invoiceno", "stockcode", "description", "orderpriority")
    text_rows = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in columns]
        for _ in range(3000)
    ]
    text_rows.append(["A1", "S1", 'a ""long"", text' * 20_000, "Low"])
    lines = [
        to_csv_line(make_sale(None, None) | dict(zip(columns, row)), quoting)
        for row in text_rows
    ]

    parsed_rows = (
        parse_csv_lines(spark, lines)
        .orderBy("line_no")
        .select("reason", *columns)
        .collect()
    )

    expected = [
        (None, *(None if t in export.NULL_TOKENS else t for t in row))
        for row in text_rows
    ]
    assert [tuple(row) for row in parsed_rows] == expected


def test_unclosed_quote_does_not_affect_next_line(spark, tmp_path):
    input_lines = ['A0,S0,"open', make_sale("A1", "S1"), "", make_sale("A2", "S1")]
    lines_df = export.read_export(
        spark, write_export(tmp_path / "sales.csv", *input_lines)
    )
    assert rows(export.records(lines_df), "invoiceno") == [("A1",), ("A2",)]
    assert rows(export.rejected_lines(lines_df), "csv_text") == [
        ("",),
        ('A0,S0,"open',),
    ]


def test_columns_are_resolved_by_name_ignoring_order_and_case(spark, tmp_path):
    header = ",".join(
        ["Note", *(f'"{name.title()}"' for name in reversed(LANDING_SCHEMA.names))]
    )
    line = ",".join(["ignored", *reversed(VALID_LINE.split(","))])
    (tmp_path / "a.csv").write_bytes(f"﻿{header}\r\n{line}\r\n".encode())
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(f"{header.upper()}\n{line}".encode())
    )
    records_df = export.read_export_records(spark, str(tmp_path))
    assert records_df.columns == LANDING_SCHEMA.names
    expected = ("A1", datetime(2020, 1, 5, 9), "Low")
    assert (
        rows(records_df, "invoiceno", "invoicedate", "orderpriority") == [expected] * 2
    )
    assert export.read_export(spark, str(tmp_path)).count() == 2


def test_file_read_in_many_splits_keeps_all_lines(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    path = write_export(
        tmp_path / "sales.csv", *(make_sale(f"A{n}", "S1") for n in range(200))
    )
    records_df = export.read_export_records(spark, path)
    assert records_df.select("invoiceno").distinct().count() == 200
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 10


def test_column_order_is_resolved_per_file(spark, tmp_path):
    write_export(tmp_path / "a.csv", make_sale("A1", "S1"))
    swapped_header = CSV_HEADER.replace("invoiceno,stockcode", "stockcode,invoiceno")
    (tmp_path / "b b.csv").write_text(
        f"{swapped_header}\n{to_csv_line(make_sale('S2', 'A2'))}\n"
    )
    records_df = export.read_export_records(spark, str(tmp_path))
    assert rows(records_df, "invoiceno", "stockcode") == [("A1", "S1"), ("A2", "S2")]


@pytest.mark.parametrize("split_bytes", ["1m", "100"])
def test_only_first_line_is_treated_as_header(spark, settings, tmp_path, split_bytes):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    header = CSV_HEADER.upper()
    sale_with_header = make_sale("A1", "S1", description=f"x,{CSV_HEADER},x")
    path = write_export(
        tmp_path / "sales.csv",
        f"{header},",
        header,
        sale_with_header,
        header,
        make_sale("A2", "S1"),
    )
    lines_df = export.read_export(spark, path)
    assert rows(export.records(lines_df), "invoiceno") == [("A1",), ("A2",)]
    rejects = rows(export.rejected_lines(lines_df), "csv_text", "reason")
    assert rejects == [
        (header, "BAD_DATE"),
        (header, "BAD_DATE"),
        (f"{header},", "BAD_SHAPE"),
    ]


def test_raises_when_header_is_not_on_first_line(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(f"{VALID_LINE}\n{CSV_HEADER}\n{VALID_LINE}\n")
    with pytest.raises(export.MalformedExportError, match="sales.csv is not a header"):
        export.read_export_records(spark, str(tmp_path))


@pytest.mark.parametrize(
    "header", [CSV_HEADER.replace("discount", "rebate"), f"{CSV_HEADER},Discount"]
)
def test_raises_on_missing_or_duplicate_header_column(spark, tmp_path, header):
    (tmp_path / "sales.csv").write_text(f"{header}\n{VALID_LINE}\n")
    with pytest.raises(export.MalformedExportError, match="discount"):
        export.read_export_records(spark, str(tmp_path))


def test_empty_file_has_no_records(spark, tmp_path):
    (tmp_path / "sales.csv").touch()
    assert export.read_export_records(spark, str(tmp_path)).count() == 0
