"""Test the generic operators against plain Python reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tallyhouse.operators import checks, dedupe, periods
from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.operators.joins import asof_join, possible_matches
from tallyhouse.operators.linkage import group_by_shared_value
from tallyhouse.operators.ordering import compute_exact_percentiles, add_running_totals
from tallyhouse.operators.repeat import repeat_rows
from tests.support import day, make_df, rows


@pytest.fixture
def many_partitions(settings):
    """Prevent AQE from coalescing the small test datasets into a single partition."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def months(spark, *month_numbers):
    return make_df(
        spark,
        "invoice_year int, invoice_month int",
        [(n and 2020, n) for n in month_numbers],
    )


@pytest.mark.parametrize(
    ("held", "through_gate", "through_not_in"),
    [
        ([], [1, 2, 2, None], [1, 2, 2, None]),
        ([1, 1, 3], [2, 2, None], [2, 2]),
        ([1, None], [2, 2, None], []),
        ([None], [1, 2, 2, None], []),
    ],
)
def test_period_filters_exclude_loaded_months(
    spark, held, through_gate, through_not_in
):
    source = months(spark, 1, 2, 2, None)
    target = months(spark, *held)
    assert [
        month for _, month in rows(periods.new_periods(source, target))
    ] == through_gate
    filtered_df = source.where(
        periods.build_not_in_period_filter(periods.collect_months(target))
    )
    assert [month for _, month in rows(filtered_df)] == through_not_in


@pytest.mark.parametrize(
    ("kind", "mark"),
    [
        ("timestamp_ntz", datetime(2020, 3, 8, 2, 30)),
        ("timestamp", datetime(2020, 11, 1, 6, 30, 0, 5, tzinfo=UTC)),
    ],
    ids=["a skipped local hour", "a repeated local hour"],
)
def test_keeps_only_rows_strictly_above_high_watermark(spark, kind, mark):
    def make_time_df(*values):
        return make_df(spark, f"time {kind}", [(value,) for value in values])

    microsecond = timedelta(microseconds=1)
    source = make_time_df(mark - microsecond, mark, mark + microsecond, None)
    filtered_df = periods.filter_above_high_watermark(
        source, make_time_df(mark, None), col("time")
    )
    assert rows(filtered_df) == [(mark + microsecond,)]
    assert (
        periods.filter_above_high_watermark(
            source, make_time_df(None), col("time")
        ).count()
        == 4
    )


def test_dedupe_separates_latest_and_superseded_rows(spark, many_partitions):
    rng = Random(3)
    choices = (
        [None, 0, 0, 0, *range(40)],
        [None, day(1), day(2)],
        [None, 1.0, 2.0, math.nan],
    )
    records = [tuple(map(rng.choice, choices)) for _ in range(200)]
    df = make_df(spark, "key int, at timestamp, price double", records).repartition(5)
    order = dedupe.DedupeOrder("at", ["price"])

    rows_by_key = defaultdict(list)
    for record in rows(df):
        rows_by_key[record[0]].append(record)
    time_order = [day(2), day(1), None]
    price_order = [1.0, 2.0, "NaN", None]
    latest_rows = [
        min(
            group, key=lambda row: (time_order.index(row[1]), price_order.index(row[2]))
        )
        for group in rows_by_key.values()
    ]

    assert Counter(rows(dedupe.dedupe_latest(df, ["key"], order))) == Counter(
        latest_rows
    )
    latest_with_counts = Counter(
        (*row, len(rows_by_key[row[0]])) for row in latest_rows
    )
    assert (
        Counter(rows(dedupe.dedupe_and_count(df, ["key"], order))) == latest_with_counts
    )
    superseded_rows = Counter(rows(df)) - Counter(latest_rows)
    assert (
        Counter(rows(dedupe.find_superseded_rows(df, ["key"], order)))
        == superseded_rows
    )


@pytest.mark.parametrize("limit", [100, 1])
def test_key_prefilter_never_drops_a_match(spark, limit):
    target_rows = [
        (number, code) for number in (None, *range(12)) for code in (None, "a", "b")
    ]
    lookup_keys = [(None, "a"), (9, None), (9, "b"), (10, "a")]
    target_df = make_df(spark, "number bigint, code string", target_rows)
    keys_df = make_df(spark, "number int, code string", lookup_keys)
    candidates = set(
        rows(possible_matches(target_df, keys_df, ["number", "code"], limit))
    )
    assert (
        set(lookup_keys)
        <= candidates
        <= {row for row in target_rows if row[0] in (None, 9, 10)}
    )
    assert (
        possible_matches(target_df, keys_df.limit(0), ["number", "code"], limit).count()
        == 0
    )


def test_key_prefilter_stays_selective_with_outlier_key_above_broadcast_limit(spark):
    history_df = spark.range(100_000, 200_000).selectExpr(
        "string(id) AS invoice", "'S1' AS code"
    )
    keys_df = history_df.where("invoice = '100007' OR invoice >= '199000'")
    candidates_df = possible_matches(
        history_df, keys_df, ["invoice", "code"], max_broadcast=50
    )
    assert keys_df.subtract(candidates_df).isEmpty()
    assert candidates_df.count() == 93 + 1000


def test_key_prefilter_keeps_invalid_utf8_key(spark):
    # Synthetic key whose bytes are not valid UTF-8.
    malformed_df = spark.range(1).select(lit(b"A\xff").cast("string").alias("key"))
    assert possible_matches(malformed_df, malformed_df, ["key"]).count() == 1


def test_repeat_rows_numbers_copies_and_distributes_them_across_tasks(spark):
    df = make_df(
        spark, "key string, times bigint", [("hot", 1005), (None, 1), ("even", 20)]
    )
    repeated_df = repeat_rows(df, ["key"], col("times"), "copy", run_length=10)
    expected = [
        (key, times, copy) for key, times in rows(df) for copy in range(1, times + 1)
    ]
    assert Counter(rows(repeated_df)) == Counter(expected)
    partition_counts = repeated_df.groupBy(spark_partition_id()).count()
    assert max(size for _, size in rows(partition_counts)) < 300


def test_check_suite_reports_all_results_and_identifies_blocking_failures(spark):
    df = make_df(
        spark, "a string, b int", [("", 1), ("", 2), ("x", 3), (None, 4), (None, 5)]
    )
    suite = [
        checks.Check("t", "a", checks.NOT_NULL, blocking=False),
        checks.Check("t", "a", checks.UNIQUE),
        checks.Check("t", "b", checks.UNIQUE),
    ]
    report = checks.run_checks({"t": df}, suite)
    expected = [
        ("t.a.not_null", 2, False),
        ("t.a.unique", 1, False),
        ("t.b.unique", 0, True),
    ]
    assert rows(report) == expected
    assert checks.get_blocking_failures(report, suite) == ["t.a.unique"]


def test_checks_support_composite_keys(spark):
    values = [("x", 1), ("x", 2), ("x", 2), ("y", 2), ("y", None), ("y", None)]
    suite = [
        checks.Check("t", ("a", "b"), check_type)
        for check_type in (checks.NOT_NULL, checks.UNIQUE)
    ]
    report = checks.run_checks({"t": make_df(spark, "a string, b int", values)}, suite)
    assert rows(report) == [("t.a+b.not_null", 2, False), ("t.a+b.unique", 1, False)]


def test_rejects_unknown_check_type():
    with pytest.raises(ValueError, match="positive"):
        checks.Check("t", "a", "positive")


def test_asof_join_matches_latest_event_at_or_before_probe(spark, many_partitions):
    rng = Random(4)

    def generate_timestamped_rows(count):
        keys = [None, 1, 1, 1, 2, 3]
        start = datetime(2020, 1, 1)
        return [
            (rng.choice(keys), start + timedelta(hours=8 * rng.randrange(60)), number)
            for number in range(count)
        ]

    probes = generate_timestamped_rows(80)
    events = generate_timestamped_rows(90)
    schema = "key int, time timestamp_ntz, number int"
    joined_df = asof_join(
        make_df(spark, schema, probes),
        make_df(spark, schema, events),
        ["key"],
        "time",
        "event",
    )

    def find_expected_event(key, time):
        prior_events = [
            (ts, n)
            for k, ts, n in events
            if key is not None and k == key and ts <= time
        ]
        return max(prior_events)[1] if prior_events else None

    expected = Counter(
        (number, find_expected_event(key, time)) for key, time, number in probes
    )
    assert (
        Counter(map(tuple, joined_df.select("number", "event.number").collect()))
        == expected
    )


def test_running_totals_carry_across_range_partitions(spark, many_partitions):
    entries = [
        (None if n < 40 else "hot" if n < 280 else "small", n) for n in range(300)
    ]
    df = make_df(spark, "team string, n int", entries)
    totals_df = add_running_totals(df, ["team"], [desc("n")], {"n": col("n")})
    result = rows(totals_df, "team", "n", "running_n", "total_n")
    assert len(result) == len(entries)
    for team, n, running, total in result:
        values = [value for name, value in entries if name == team]
        assert (running, total) == (
            sum(value for value in values if value >= n),
            sum(values),
        )


def test_exact_percentiles(spark, many_partitions):
    rng = Random(5)
    group_sizes = {None: 20, "one": 1, "two": 2, "hot": 999}
    values = {
        name: sorted(rng.randrange(200) for _ in range(n))
        for name, n in group_sizes.items()
    }
    df = make_df(
        spark, "name string, value int", [(k, v) for k in values for v in values[k]]
    )
    histogram = df.groupBy("name", "value").count()
    percentiles_df = compute_exact_percentiles(
        histogram, ["name"], "value", {"median": 50, "high": 95}
    )
    assert set(rows(percentiles_df)) == {
        (
            name,
            n,
            *(values[name][math.ceil(percent * n / 100) - 1] for percent in (50, 95)),
        )
        for name, n in group_sizes.items()
    }


def test_transitive_links_form_one_connected_component(spark):
    chain = Random(6).sample(range(100, 164), k=64)
    edges = [
        (member, f"link {n}")
        for n, pair in enumerate(pairwise(chain))
        for member in pair
    ]
    edges += [(member, "hub") for member in range(10, 40)] + [
        (1, None),
        (2, None),
        (3, "alone"),
    ]
    components_df = group_by_shared_value(
        make_df(spark, "member int, name string", edges), "member", "name", "leader"
    )
    expected = (
        dict.fromkeys(chain, 100)
        | dict.fromkeys(range(10, 40), 10)
        | {1: 1, 2: 2, 3: 3}
    )
    assert sorted(rows(components_df)) == sorted(expected.items())


@pytest.mark.parametrize(
    ("min_shared", "block_size"), [(3, 4), (2, 1), (1, 4), (3, 128)]
)
def test_pair_counts_are_exact_across_support_thresholds_and_block_sizes(
    spark, min_shared, block_size
):
    rng = Random(7)
    baskets = [
        rng.sample(range(30), k=size)
        for size in (30, 25, 25, 12, 9, *[1, 2, 3, 5] * 10)
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    item_counts = Counter(item for _, item in basket_items)

    pairs_df = find_frequent_pairs(
        make_df(spark, "basket int, item int", basket_items), min_shared, block_size
    )

    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    assert sorted(rows(pairs_df)) == sorted(expected)
