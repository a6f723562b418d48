"""Test in-memory and stored-table upserts against a row-by-row reference merge."""

from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators import merge
from tallyhouse.operators.periods import Month
from tallyhouse.operators.schema import OnSchemaChange
from tallyhouse.sources.sinks import AmbiguousMergeError, MergeResult, merge_into
from tallyhouse.sources.tables import Table
from tests.support import make_df, rows, stopped_at_next_write

SCHEMA = "invoice int, code string, day date, units bigint"
MERGE_KEY = ["invoice", "code"]
JAN, FEB, MAR = (date(2020, month, 1) for month in (1, 2, 3))


def generate_random_rows(rng, count):
    values = (
        [None, *range(15)],
        [None, "", "a", "A"],
        [None, JAN, FEB, MAR],
        [None, 1, 2],
    )
    return [tuple(map(rng.choice, values)) for _ in range(count)]


def compute_expected_merge(target, source):
    """Return the merged rows, each tagged with its action, and the ambiguous source rows."""

    def find_matches(row, others):
        return [
            other for other in others if None not in row[:2] and other[:2] == row[:2]
        ]

    merged = [(*row, "INSERTED") for row in source if not find_matches(row, target)]
    for row in target:
        matches = find_matches(row, source)
        merged.append((*matches[0], "UPDATED") if len(matches) == 1 else (*row, "KEPT"))
    return merged, [
        row
        for row in source
        if find_matches(row, target) and len(find_matches(row, source)) > 1
    ]


@pytest.fixture
def stored(spark, tmp_path):
    def create_table(*values):
        table = Table(spark, str(tmp_path / "target"), lambda: col("day"))
        table.replace(make_df(spark, SCHEMA, values))
        return table

    return create_table


@pytest.mark.parametrize("broadcast_limit", [10 << 20, -1])
def test_merge_matches_reference_implementation(
    spark, settings, stored, tmp_path, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = Random(broadcast_limit)
    target_rows = generate_random_rows(rng, 70)
    source_rows = generate_random_rows(rng, 60)
    expected, ambiguous = compute_expected_merge(target_rows, source_rows)
    table = stored(*target_rows)
    source = make_df(spark, SCHEMA, source_rows)
    quarantine = Table(spark, str(tmp_path / "aside"))
    table.replace(table.read().withColumn(merge.ACTION_COLUMN, lit(merge.KEPT)))
    source = source.withColumn(merge.ACTION_COLUMN, lit(""))

    result = merge_into(
        table,
        source,
        MERGE_KEY,
        set_aside=quarantine,
        max_broadcast_bytes=broadcast_limit,
    )
    assert Counter(rows(table.read())) == Counter(expected)
    assert Counter(rows(quarantine.read().drop(merge.ACTION_COLUMN))) == Counter(
        ambiguous
    )
    assert result == MergeResult(
        sum(row[-1] == "UPDATED" for row in expected), len(ambiguous)
    )


def test_merge_moves_key_across_partitions_without_rewriting_others(spark, stored):
    table = stored((1, "a", JAN, 1), (2, "a", FEB, 1))
    february_files = table.read([Month(2020, 2)]).inputFiles()
    merge_into(table, make_df(spark, SCHEMA, [(1, "a", MAR, 5)]), MERGE_KEY)
    assert rows(table.read()) == [(1, "a", MAR, 5), (2, "a", FEB, 1)]
    assert table.months() == {Month(2020, 2), Month(2020, 3)}
    assert table.read([Month(2020, 2)]).inputFiles() == february_files


def test_merge_updates_duplicate_keys_in_every_partition(spark, stored):
    table = stored(
        *((1, "a", day, 1) for day in (JAN, FEB, MAR, None)), (2, "a", FEB, 1)
    )
    result = merge_into(table, make_df(spark, SCHEMA, [(1, "a", JAN, 5)]), MERGE_KEY)
    assert rows(table.read()) == [(1, "a", JAN, 5)] * 4 + [(2, "a", FEB, 1)]
    assert result == MergeResult(rows_updated=4)


def test_merge_skips_partitions_between_matched_months(spark, stored):
    table = stored(
        (1, "a", JAN, 1), (1, "a", JAN, 1), (1, "a", MAR, 1), (2, "a", FEB, 1)
    )
    previous_version = table.version()
    merge_into(table, make_df(spark, SCHEMA, [(1, "a", MAR, 5)]), MERGE_KEY)
    assert table.version().changed_since(previous_version) == {
        Month(2020, 1),
        Month(2020, 3),
    }


def test_merge_rewrites_only_files_with_matching_keys(spark, settings, stored):
    settings({"spark.sql.files.maxRecordsPerFile": "10"})
    table = stored(*((number, "a", JAN, 1) for number in range(50)))
    original_files = set(table.read().inputFiles())
    for units in (5, 6):
        merge_into(table, make_df(spark, SCHEMA, [(7, "a", JAN, units)]), MERGE_KEY)
    assert len(original_files & set(table.read().inputFiles())) == 4
    assert Counter(rows(table.read(), "units")) == {(1,): 49, (6,): 1}

    (replaced_file,) = original_files - set(table.read().inputFiles())
    unused_file, unused_folder = table.unused_parts()
    assert replaced_file.endswith(unused_file.removeprefix("file:"))
    assert "write=v0000000002" in unused_folder


def test_merge_without_broadcast_does_not_fragment_files(spark, settings, stored):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = stored(
        *((number, "a", (JAN, FEB, MAR)[number % 3], 1) for number in range(300))
    )
    source = (
        table.read()
        .where("invoice % 10 = 0")
        .withColumn("units", lit(5).cast("bigint"))
    )
    merge_into(table, source, MERGE_KEY, max_broadcast_bytes=0)
    assert len(table.read().inputFiles()) == 3
    assert Counter(rows(table.read(), "units")) == {(1,): 270, (5,): 30}


def test_merge_records_action_per_row(spark, stored):
    table = stored((1, "a", JAN, 1), (2, "a", JAN, 1))
    table.replace(table.read().withColumn(merge.ACTION_COLUMN, lit(merge.KEPT)))
    source = make_df(spark, SCHEMA, [(2, "a", FEB, 5), (3, "a", FEB, 5)])
    merge_into(table, source.withColumn(merge.ACTION_COLUMN, lit("")), MERGE_KEY)
    actions = rows(table.read(), "invoice", merge.ACTION_COLUMN)
    assert actions == [(1, "KEPT"), (2, "UPDATED"), (3, "INSERTED")]


def test_merge_into_unpartitioned_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "plain"))
    table.replace(make_df(spark, SCHEMA, [(1, "a", JAN, 1), (2, "a", FEB, 1)]))
    merge_into(
        table, make_df(spark, SCHEMA, [(2, "a", MAR, 5), (3, "a", MAR, 5)]), MERGE_KEY
    )
    assert rows(table.read(), "invoice", "units") == [(1, 1), (2, 5), (3, 5)]


def test_strict_merge_fails_before_writing(spark, stored):
    table = stored((1, "a", JAN, 1))
    source = make_df(
        spark, SCHEMA, [(1, "a", FEB, 2), (1, "a", FEB, 2), (2, "a", FEB, 3)]
    )
    with pytest.raises(AmbiguousMergeError, match="2 source rows"):
        merge_into(table, source, MERGE_KEY, strict=True)
    assert table.version().number == 1


def test_ambiguous_rows_are_quarantined_exactly_once_per_merge(spark, stored, tmp_path):
    table = stored((1, "a", JAN, 1))
    quarantine = Table(spark, str(tmp_path / "aside"))
    source = make_df(spark, SCHEMA, [(1, "a", FEB, 2), (1, "a", FEB, 3)])
    with pytest.raises(AmbiguousMergeError):
        merge_into(table, source, MERGE_KEY)

    for merge_count in (1, 2):
        with stopped_at_next_write(table):
            merge_into(table, source, MERGE_KEY, set_aside=quarantine)
        merge_into(table, source, MERGE_KEY, set_aside=quarantine)
        assert (
            rows(quarantine.read(), "units")
            == [(2,)] * merge_count + [(3,)] * merge_count
        )


def test_interrupted_merge_leaves_table_unchanged(spark, stored):
    table = stored((1, "a", JAN, 1))
    with stopped_at_next_write(table):
        merge_into(
            table,
            make_df(spark, SCHEMA, [(1, "a", FEB, 2), (2, "a", MAR, 3)]),
            MERGE_KEY,
        )
    assert rows(table.read()) == [(1, "a", JAN, 1)]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (
            OnSchemaChange.FOLLOW_SOURCE,
            [(1, "a", JAN, 1.0, None), (2, "a", MAR, 2.5, "x")],
        ),
        (OnSchemaChange.KEEP_TARGET, [(1, "a", JAN, 1), (2, "a", MAR, 3)]),
    ],
)
def test_merge_applies_schema_change_policy(spark, stored, policy, expected):
    table = stored((1, "a", JAN, 1), (2, "a", FEB, 1))
    evolved_schema = "invoice int, code string, day date, units double, coupon string"
    source = make_df(spark, evolved_schema, [(2, "a", MAR, 2.5, "x")])
    merge_into(table, source, MERGE_KEY, on_schema_change=policy)
    assert rows(table.read()) == expected
