"""Large writes produce the same tables as small ones, without shuffling wide rows."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tallyhouse.jobs.loader import land_records, load_next_month
from tallyhouse.jobs.models import run_models, update_processed
from tallyhouse.jobs.reload import reload_months
from tallyhouse.operators.joins import split_by_hash
from tallyhouse.operators.merge import Upsert
from tallyhouse.plans.marts import fact_sales
from tallyhouse.plans.processed import PROCESSED_AT, processed_sales
from tallyhouse.plans.staging import LINE_KEY, stg_sales
from tallyhouse.sources.sinks import merge_into
from tallyhouse.sources.tables import Table
from tests.support import (
    day,
    landed,
    rows,
    make_sale,
    measure_shuffle_writes,
    write_export,
)

LAYERS = ("stg_sales", "processed_sales", "fact_sales")
LINES, WIDTH = 400, 2000

pytestmark = pytest.mark.usefixtures("small_files")


def make_wide_sales(prefix, date):
    """Build sales records with synthetic random descriptions large enough to dominate shuffle size."""
    random_bytes = Random(prefix).randbytes
    lines = [make_sale(f"{prefix}{n}", "S1", date) for n in range(LINES)]
    lines += [
        make_sale(f"{prefix}1", code, date, quantity=q)
        for code in ("S1", None)
        for q in (0, 2)
    ]
    return [line | {"description": random_bytes(WIDTH // 2).hex()} for line in lines]


def measure_shuffled_fraction(spark, action):
    return sum(size for _, size in measure_shuffle_writes(spark, action)) / (
        LINES * WIDTH
    )


def assert_layers_consistent(warehouse, expected_count):
    expected_df = processed_sales(warehouse.stg_sales.read(), day(1)).drop(PROCESSED_AT)
    stored_df = warehouse.processed_sales.read()
    assert (
        rows(stored_df.drop(PROCESSED_AT)) == rows(expected_df)
        and stored_df.count() == expected_count
    )
    assert rows(warehouse.fact_sales.read()) == rows(fact_sales(stored_df))


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_split_preserves_rows_at_any_saturation(spark, words):
    df, key_hash = spark.range(2000), xxhash64("id")
    candidates_df, unmatched_df = split_by_hash(
        df, key_hash, df.where("id < 50").select(key_hash), words
    )
    assert (
        rows(candidates_df.union(unmatched_df)) == rows(df)
        and unmatched_df.where("id < 50").isEmpty()
    )


def test_build_and_reload_shuffle_only_duplicate_candidates(spark, warehouse, tmp_path):
    records = make_wide_sales("A", "2020-01-05")
    out_of_month_records = [
        make_sale("A7", "S1", "2020-02-05", description=""),
        make_sale("A8", "S1", None),
    ]

    def build():
        land_records(
            landed(spark, *records[3:], *out_of_month_records).coalesce(1), warehouse
        )
        run_models(warehouse, day(1), select=LAYERS)

    assert measure_shuffled_fraction(spark, build) < 0.25
    export = write_export(tmp_path / "export" / "sales.csv", *records)
    # The limit is higher because the product dimension shuffles each description once.
    assert (
        measure_shuffled_fraction(
            spark, lambda: reload_months(export, warehouse, day(2))
        )
        < 1.5
    )
    assert_layers_consistent(warehouse, LINES + 1)


def test_merge_above_broadcast_limit_does_not_shuffle_unmatched_rows(spark, warehouse):
    land_records(
        landed(spark, *make_wide_sales("A", "2020-01-05")).coalesce(1), warehouse
    )
    run_models(warehouse, day(1), select=["stg_sales"])
    table = warehouse.stg_sales
    is_changed = col("invoice_no").rlike("^A2.?$")
    updated_df = table.read().withColumn(
        "discount", when(is_changed, 0.5).otherwise(0.0)
    )

    def merge():
        merge_into(table, updated_df.where(is_changed), LINE_KEY, max_broadcast_bytes=0)

    assert measure_shuffled_fraction(spark, merge) < 0.25
    assert rows(table.read()) == rows(updated_df)


def test_external_landing_records_are_staged_without_full_shuffle(spark, warehouse):
    landing_df = landed(spark, *make_wide_sales("A", "2020-01-05")).coalesce(1)

    def build():
        run_models(warehouse, day(1), select=LAYERS, landing=landing_df)

    assert measure_shuffled_fraction(spark, build) < 0.25
    assert_layers_consistent(warehouse, LINES + 1)
    assert not warehouse.raw_sales.lie_together(landing_df.repartition(50))


def test_new_month_is_merged_without_full_shuffle(spark, warehouse):
    land_records(landed(spark, make_sale("A1", "S1"), make_sale("B9", "S1")), warehouse)
    run_models(warehouse, day(1), select=LAYERS)
    land_records(
        landed(spark, *make_wide_sales("B", "2020-02-05")).coalesce(1), warehouse
    )
    assert (
        measure_shuffled_fraction(
            spark, lambda: run_models(warehouse, day(2), select=LAYERS)
        )
        < 0.25
    )
    assert_layers_consistent(warehouse, LINES + 2)


def test_single_row_update_does_not_rewrite_large_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path / "month"), lambda: col("day"))
    month_df = spark.range(0, 600_000, 1, 1).selectExpr(
        "id", "DATE'2020-01-05' AS day", "0 AS value"
    )
    table.replace(month_df, clustered=True)
    files_before = set(table.read().inputFiles())
    merge_into(table, month_df.where("id = 7").withColumn("value", lit(1)), ["id"])
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - files_before).count()
        <= 250_000
    )
    assert rows(table.read().groupBy("value").count()) == [(0, 599_999), (1, 1)]


def test_export_month_is_loaded_without_shuffling_records(spark, warehouse, tmp_path):
    loaded_record = make_sale("A1", "S1")
    records = make_wide_sales("B", "2020-02-05")
    land_records(landed(spark, loaded_record), warehouse)
    export = write_export(tmp_path / "export" / "sales.csv", loaded_record, *records)
    runs = []
    assert (
        measure_shuffled_fraction(
            spark, lambda: runs.append(load_next_month(export, warehouse))
        )
        < 0.25
    )
    assert (runs[0].uploaded_rows, runs[0].skipped_months) == (len(records), 1)
    assert rows(warehouse.raw_sales.read()) == rows(
        landed(spark, loaded_record, *records)
    )


def test_ambiguous_matches_do_not_shuffle_entire_source(spark, warehouse, settings):
    stored_records = [
        make_sale("B1", "S1"),
        make_sale("B2", "S1"),
        make_sale("B2", "S1"),
    ]
    records = make_wide_sales("B", "2020-02-05")
    land_records(landed(spark, *stored_records), warehouse)
    run_models(warehouse, day(1), select=LAYERS[:1])
    land_records(landed(spark, *records).coalesce(1), warehouse)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        measure_shuffled_fraction(
            spark, lambda: run_models(warehouse, day(1), select=LAYERS[:1])
        )
        < 0.25
    )

    unambiguous = [
        line
        for line in records
        if (line["invoiceno"], line["stockcode"]) != ("B1", "S1")
    ]
    expected_df = stg_sales(
        landed(spark, stored_records[0], records[2], *unambiguous), day(1)
    )
    assert rows(warehouse.stg_sales.read()) == rows(expected_df)
    assert rows(warehouse.ambiguous_rows.read(), *LINE_KEY) == [("B1", "S1")] * 3


def test_large_upsert_does_not_shuffle_unmatched_target_keys_in_range(
    spark, monkeypatch
):
    monkeypatch.setattr("tallyhouse.operators.merge.MAX_BROADCAST_KEYS", 600)
    target_df = spark.range(100_000, 150_000)
    upserts = []
    source_df = target_df.where("id % 50 = 0")
    shuffles = measure_shuffle_writes(
        spark, lambda: upserts.append(Upsert.against(target_df, source_df, ["id"]))
    )
    assert sum(count for count, _ in shuffles) < 5000
    assert rows(upserts[0].matches) == [(key, 1, 1) for (key,) in rows(source_df)]


def test_deduplicated_rows_are_partitioned_by_month_before_deriving_amounts(
    spark, warehouse, settings
):
    random_price = Random(0).uniform
    lines = [
        make_sale(f"A{n}", "S1", quantity=3, discount=0.1, shippingcost=1.3)
        for n in range(LINES)
    ]
    records = [line | {"unitprice": random_price(1, 1000)} for line in lines] * 2
    run_models(
        warehouse,
        day(1),
        select=LAYERS[:1],
        landing=landed(spark, *records).coalesce(1),
    )
    settings({"spark.sql.shuffle.partitions": "2"})
    shuffles = measure_shuffle_writes(
        spark, lambda: update_processed(warehouse, day(1))
    )
    *_, second_largest_bytes, largest_bytes = sorted(
        size for count, size in shuffles if count == LINES
    )
    assert largest_bytes < 1.3 * second_largest_bytes
    assert warehouse.processed_sales.read().count() == LINES
