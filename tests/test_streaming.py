"""Test that streaming results match batch results regardless of micro-batch size or restarts."""

from random import Random

import pyarrow.parquet as pq
import pytest

from tallyhouse.audits.quality import daily_quality
from tallyhouse.jobs.loader import land_records
from tallyhouse.plans.processed import processed_sales
from tallyhouse.plans.staging import stage_deliveries
from tallyhouse.reports.revenue import daily_revenue
from tallyhouse.sources.schemas import DELIVERY_SCHEMA, LANDING_SCHEMA
from tallyhouse.streaming import deliveries
from tallyhouse.streaming.batches import FileStreamSource
from tallyhouse.streaming.landing import land_export_files
from tests.odd_data import generate_edge_case_deliveries
from tests.support import (
    to_arrow_table,
    to_csv_line,
    day,
    delivered,
    landed,
    rows,
    make_sale,
    stopped_at_next_write,
    write_export,
)

INTERRUPTION_POINTS = pytest.mark.parametrize(
    "published", [False, True], ids=["before", "after"]
)


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    rng = Random(8)
    for file_index in range(3):
        arrow_table = to_arrow_table(
            generate_edge_case_deliveries(rng, 60), DELIVERY_SCHEMA
        )
        pq.write_table(arrow_table, input_dir / f"{file_index}.parquet")
    return FileStreamSource(str(input_dir), files_per_batch=1)


@pytest.fixture
def staged(spark, inbox):
    return stage_deliveries(spark.read.parquet(inbox.path))


def run_stream_with_interruption(start_stream, inbox, warehouse, table, published):
    """Interrupt the stream at its first write to the table, then restart it to replay the batch."""
    with stopped_at_next_write(table, published=published):
        start_stream(inbox, warehouse).awaitTermination()
    start_stream(inbox, warehouse).awaitTermination()


@INTERRUPTION_POINTS
def test_each_record_is_staged_exactly_once(inbox, warehouse, staged, published):
    table = warehouse.stg_sales
    run_stream_with_interruption(
        deliveries.stage_continuously, inbox, warehouse, table, published
    )
    assert rows(table.read()) == rows(staged)


def test_streaming_upsert_matches_batch_deduplication(inbox, warehouse, staged):
    expected_df = processed_sales(staged, day(1))
    table = warehouse.processed_sales
    table.create_if_absent(expected_df.schema)
    run_stream_with_interruption(
        deliveries.upsert_processed, inbox, warehouse, table, published=True
    )
    assert rows(table.read().drop("processed_at")) == rows(
        expected_df.drop("processed_at")
    )


def test_revenue_counts_only_deduplicated_records(inbox, warehouse, staged):
    table = warehouse.daily_revenue
    run_stream_with_interruption(
        deliveries.track_revenue, inbox, warehouse, table, published=False
    )
    assert rows(table.read()) == rows(daily_revenue(processed_sales(staged, day(1))))


def test_revenue_is_complete_after_another_stream_consumes_same_source(
    inbox, warehouse, staged
):
    single_batch_source = FileStreamSource(inbox.path)
    deliveries.upsert_processed(single_batch_source, warehouse).awaitTermination()
    deliveries.track_revenue(single_batch_source, warehouse).awaitTermination()
    expected_df = daily_revenue(processed_sales(staged, day(1)))
    assert rows(warehouse.daily_revenue.read()) == rows(expected_df)


@INTERRUPTION_POINTS
def test_quality_metrics_count_each_record_once(inbox, warehouse, staged, published):
    table = warehouse.daily_quality
    run_stream_with_interruption(
        deliveries.monitor_quality, inbox, warehouse, table, published
    )
    assert rows(table.read()) == rows(daily_quality(staged))


def test_daily_quality_alerts_above_10_percent_and_breaks_ties_by_first_flag(spark):
    def make_daily_records(day_number, valid_count, *invalid_overrides):
        record_overrides = [{}] * valid_count + list(invalid_overrides)
        return [
            make_sale("A1", "S1", landed_at=day(day_number), **overrides)
            for overrides in record_overrides
        ]

    records = [
        *make_daily_records(1, 1),
        *make_daily_records(2, 9, {"quantity": None}),
        *make_daily_records(3, 17, {"quantity": None}, {"discount": 2.0}),
    ]
    metrics_df = daily_quality(stage_deliveries(delivered(spark, *records)))
    assert [row[1:] for row in rows(metrics_df)] == [
        (1, 0, 0.0, None, False),
        (10, 1, 0.1, "INVALID_QUANTITY", False),
        (19, 2, 2 / 19, "INVALID_DISCOUNT", True),
    ]


@INTERRUPTION_POINTS
def test_month_first_loaded_by_stream_accepts_later_batches(
    spark, warehouse, tmp_path, published
):
    land_records(landed(spark, make_sale("loaded", "S1", "2020-01-01")), warehouse)
    input_dir = tmp_path / "inbox"
    inbox = FileStreamSource(str(input_dir))
    late_sale = make_sale("late", "S1", "2020-01-02")
    undated_sale = make_sale("undated", "S1", None)

    write_export(
        input_dir / "1.csv",
        make_sale("first", "S1", "2020-02-01"),
        late_sale,
        undated_sale,
    )
    run_stream_with_interruption(
        land_export_files, inbox, warehouse, warehouse.raw_sales, published
    )
    write_export(
        input_dir / "2.csv", make_sale("second", "S1", "2020-02-02"), late_sale
    )
    land_export_files(inbox, warehouse).awaitTermination()

    assert rows(warehouse.raw_sales.read(), "invoiceno") == [
        ("first",),
        ("loaded",),
        ("second",),
    ]
    assert rows(warehouse.rejected_stream_lines.read(), "reason") == [("NO_DATE",)]


def test_each_file_is_parsed_using_its_own_header(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    header = ",".join(LANDING_SCHEMA.names).upper()
    write_export(input_dir / "1.csv", f"{header},", make_sale("A1", "S1"), header)
    reordered_header = header.replace("INVOICENO,STOCKCODE", "STOCKCODE,INVOICENO")
    (input_dir / "2.csv").write_text(
        f"{reordered_header}\n{to_csv_line(make_sale('S2', 'A2'))}\n"
    )
    land_export_files(FileStreamSource(str(input_dir)), warehouse).awaitTermination()
    assert rows(warehouse.raw_sales.read(), "invoiceno") == [("A1",), ("A2",)]
    assert rows(warehouse.rejected_stream_lines.read(), "reason") == [
        ("BAD_DATE",),
        ("BAD_SHAPE",),
    ]


def test_file_without_valid_header_does_not_block_stream(warehouse, tmp_path):
    # The malformed files are synthetic test data.
    input_dir = tmp_path / "inbox"
    header = ",".join(LANDING_SCHEMA.names)
    line = to_csv_line(make_sale("A0", "S1"))
    invalid_header = header.replace("discount", "rebate")
    write_export(input_dir / "good.csv", make_sale("A1", "S1"))
    (input_dir / "headless.csv").write_text(f"{line}\n")
    (input_dir / "misnamed.csv").write_text(f"{invalid_header}\n{line}\n")
    (input_dir / "unbroken.csv").write_text(f"{header}\r{line}")
    land_export_files(FileStreamSource(str(input_dir)), warehouse).awaitTermination()
    write_export(input_dir / "later.csv", make_sale("A2", "S1"))
    land_export_files(FileStreamSource(str(input_dir)), warehouse).awaitTermination()

    assert rows(warehouse.raw_sales.read(), "invoiceno") == [("A1",), ("A2",)]
    rejected_rows = rows(warehouse.rejected_stream_lines.read(), "csv_text", "reason")
    expected_rejected_lines = (line, invalid_header, line, f"{header}\r{line}")
    assert sorted(rejected_rows) == sorted(
        (text, "BAD_HEADER") for text in expected_rejected_lines
    )
