"""Standalone upsert, incremental filter and deduplication queries on the raw incoming batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.audits.reconciliation import not_in_filter_audit
from tallyhouse.operators import merge, periods
from tallyhouse.operators.dedupe import DedupeOrder, dedupe_and_count
from tallyhouse.queries.dataset import Dataset, create_scratch_warehouse
from tallyhouse.sources.schemas import (
    LANDING_SCHEMA,
    LANDING_KEY,
    invoice_time,
    with_period,
)
from tallyhouse.sources.sinks import merge_into


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming rows into a copy of the landing table, recording each row's merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    table = warehouse.raw_sales
    table.replace(dataset.landed().withColumn(merge.ACTION_COLUMN, lit(merge.KEPT)))
    source = dataset.arrivals().withColumn(merge.ACTION_COLUMN, lit(merge.INSERTED))
    merge_into(table, source, LANDING_KEY, set_aside=warehouse.ambiguous_rows)
    return table.read()


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the upsert inserts, updates, actually changes, keeps and quarantines."""
    dataset = Dataset(spark, data_dir)
    return merge.count_merge_actions(dataset.landed(), dataset.arrivals(), LANDING_KEY)


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target keys that match multiple source rows, which a strict merge rejects."""
    dataset = Dataset(spark, data_dir)
    return merge.find_merge_conflicts(dataset.landed(), dataset.arrivals(), LANDING_KEY)


def new_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming rows that have no valid date or whose month is not in the landing table."""
    dataset = Dataset(spark, data_dir)
    return periods.new_periods(
        with_period(dataset.deliveries()), with_period(dataset.landed())
    )


def new_periods_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a `NOT IN` month filter passes; one null target period blocks all rows."""
    dataset = Dataset(spark, data_dir)
    return not_in_filter_audit(
        with_period(dataset.deliveries()), with_period(dataset.landed())
    )


def after_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming rows whose invoice time is above the landing table's high watermark."""
    dataset = Dataset(spark, data_dir)
    return periods.filter_above_high_watermark(
        dataset.deliveries(), dataset.landed(), invoice_time()
    )


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest ingested version of each invoice line, with its version count."""
    tiebreakers = [name for name in LANDING_SCHEMA.names if name not in LANDING_KEY]
    incoming_df = Dataset(spark, data_dir).deliveries()
    return dedupe_and_count(
        incoming_df, LANDING_KEY, DedupeOrder("landed_at", tiebreakers)
    )
