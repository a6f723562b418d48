"""Test the physical plan properties that the jobs rely on to scale."""

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when, xxhash64

from tallyhouse.operators.baskets import generate_candidate_pairs, find_frequent_pairs
from tallyhouse.operators.joins import lookup_join, possible_matches
from tallyhouse.operators.linkage import link_to_min_member
from tallyhouse.operators.merge import match_keys
from tallyhouse.operators.periods import filter_above_high_watermark
from tallyhouse.queries import loading, merging, reports
from tallyhouse.queries.dataset import Dataset
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import LANDING_KEY
from tests.support import get_dataset_folder, day, get_executed_plan, make_df, rows


@pytest.fixture
def folder(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    return get_dataset_folder("sf0.001")


@pytest.fixture
def hot_rows(spark, settings):
    """Return a skewed DataFrame with half its rows on one key, and disable auto-broadcast joins."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(xxhash64("id") > 0, col("id")).otherwise(-1)
    ids_df = spark.range(0, 40_000, 1, 8)
    return materialize(
        ids_df.select(skewed_key.alias("key"), xxhash64("id").alias("load"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_on_aggregate_uses_skew_join(hot_rows, how):
    counts_df = hot_rows.groupBy("key").count().where("count > 1")
    joined_df = lookup_join(hot_rows.where("key IS NOT NULL"), counts_df, ["key"], how)
    assert "skew=true" in get_executed_plan(joined_df)


def test_deduplication_shuffles_once_after_partial_window_group_limit(spark, folder):
    plan = get_executed_plan(Dataset(spark, folder).processed())
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert (
        "Final" in post_shuffle
        and "WindowGroupLimit" in pre_shuffle
        and "Partial" in pre_shuffle
    )
    assert "Python" not in plan


def test_top_products_applies_partial_limit_before_shuffle(spark, folder):
    assert "row_number(), 5, Partial" in get_executed_plan(
        reports.top_products(spark, folder)
    )


def test_match_keys_scans_only_key_columns(spark, folder):
    dataset = Dataset(spark, folder)
    plan = get_executed_plan(
        match_keys(dataset.landed(), dataset.arrivals(), LANDING_KEY)
    )
    assert (
        plan.count("FileScan")
        == plan.count("struct<invoiceno:string,stockcode:string>")
        == 2
    )


@pytest.mark.parametrize(("limit", "key_scans"), [(10_000, 2), (10, 1)])
def test_key_prefilter_broadcasts_keys_only_within_limit(
    spark, folder, limit, key_scans
):
    dataset = Dataset(spark, folder)
    candidates_df = possible_matches(
        dataset.landed(), dataset.arrivals(), LANDING_KEY, limit
    )
    plan = get_executed_plan(candidates_df.select(*LANDING_KEY))
    assert plan.count("struct<invoiceno:string,stockcode:string>") == key_scans
    assert (
        plan.count("struct<range:bigint>")
        == plan.count("FileScan") - key_scans
        == 2 - key_scans
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
    assert "GreaterThanOrEqual(invoiceno," in plan


def test_report_prunes_irrelevant_tie_breaker_columns(spark, folder):
    plan = get_executed_plan(reports.monthly_revenue_growth(spark, folder))
    assert plan.count("FileScan") == 1
    assert "country" not in plan


def test_new_periods_filter_does_not_shuffle_source(spark, folder, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(merging.new_periods(spark, folder))
    assert (
        "BroadcastHashJoin" in plan and "ReadSchema: struct<invoicedate:string>" in plan
    )


def test_high_watermark_filter_is_pushed_down_to_scan(spark, folder):
    timestamps_df = materialize(
        make_df(spark, "stamp timestamp", [(day(1),), (day(2),)])
    )
    assert "GreaterThan(stamp," in get_executed_plan(
        filter_above_high_watermark(timestamps_df, timestamps_df, col("stamp"))
    )


def test_csv_line_is_parsed_once_regardless_of_filters(spark, folder):
    assert get_executed_plan(loading.month_counts(spark, folder)).count("from_csv") == 1


def test_frequent_pairs_avoids_pair_explosion_for_large_baskets(spark):
    """Enumerating every pair in the two large baskets would produce ten billion rows."""
    items_df = spark.range(100_000).withColumnRenamed("id", "item")
    large_baskets_df = items_df.select(explode(lit([-1, -2])).alias("basket"), "item")
    baskets_df = large_baskets_df.unionByName(
        make_df(spark, "basket int, item bigint", [(1, 7), (1, 8)])
    )
    assert rows(find_frequent_pairs(baskets_df, min_shared=3)) == [(7, 8, 3, 3, 3)]


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in rows(partition_counts)]
    return max(sizes) / sum(sizes)


def test_pair_generation_for_large_baskets_is_distributed_across_tasks(spark):
    baskets_df = spark.range(0, 3 * 600, 1, 1).selectExpr(
        "id % 3 AS basket", "id DIV 3 AS item", "id % 3 > 0 AS defers", "40L AS blocks"
    )
    candidates_df = generate_candidate_pairs(materialize(baskets_df))
    assert candidates_df.count() == 600 * 599 / 2
    assert get_max_partition_share(candidates_df) < 0.3


def test_linking_on_skewed_value_is_distributed_across_tasks(hot_rows, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert get_max_partition_share(link_to_min_member(hot_rows, "load", "key")) < 0.25
