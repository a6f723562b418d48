"""Streaming jobs that read a directory of Parquet deliveries.

None of them uses a watermark, so corrections are applied no matter how late they arrive. Results
do not depend on file order, micro-batch boundaries or restarts.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.audits.quality import daily_quality
from tallyhouse.jobs.restatement import restate
from tallyhouse.plans.staging import stage_deliveries
from tallyhouse.reports.revenue import daily_revenue
from tallyhouse.sources.schemas import DELIVERY_SCHEMA
from tallyhouse.sources.sinks import refresh_changed_dates
from tallyhouse.streaming.batches import FileStreamSource, append_once, start
from tallyhouse.warehouse import Warehouse


def _read_delivery_stream(spark: SparkSession, inbox: FileStreamSource) -> DataFrame:
    return inbox.reader(spark).schema(DELIVERY_SCHEMA).parquet(inbox.path)


def stage_continuously(inbox: FileStreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Cast, normalize and flag each delivered record, then append it to staging exactly once."""
    table = warehouse.stg_sales
    staged_df = stage_deliveries(_read_delivery_stream(warehouse.spark, inbox))
    return start(staged_df, inbox, table, partial(append_once, table))


def upsert_processed(inbox: FileStreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Upsert the latest valid version of each delivered line into the processed table.

    The stored tables hold all state, so lines are not duplicated in a state store, and replaying
    a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        restate(warehouse, batch_df, datetime.now(UTC))

    return start(
        _read_delivery_stream(warehouse.spark, inbox),
        inbox,
        warehouse.processed_sales,
        upsert_batch,
    )


def track_revenue(inbox: FileStreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Upsert like `upsert_processed`, and also refresh revenue by date and channel.

    Revenue is recomputed for every date on which a line may have changed, so a correction retracts
    the previous version's contribution, even from another date. The stream has its own checkpoint
    and first catches up on changes made by other writers since its last run.
    """
    sales_table = warehouse.processed_sales
    revenue_table = warehouse.daily_revenue

    def upsert_and_refresh(batch_df: DataFrame, _batch_id: int) -> None:
        restate(warehouse, batch_df, datetime.now(UTC))
        refresh_changed_dates(sales_table, revenue_table, daily_revenue)

    if sales_table.exists():
        refresh_changed_dates(sales_table, revenue_table, daily_revenue)
    return start(
        _read_delivery_stream(warehouse.spark, inbox),
        inbox,
        revenue_table,
        upsert_and_refresh,
    )


def monitor_quality(inbox: FileStreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Maintain the invalid-record rate and alert status for each delivery day.

    This is a streaming aggregation whose state is one row of counters per day.
    """
    table = warehouse.daily_quality
    metrics_df = daily_quality(
        stage_deliveries(_read_delivery_stream(warehouse.spark, inbox))
    )
    return start(
        metrics_df,
        inbox,
        table,
        lambda batch_df, _batch_id: table.replace(batch_df),
        "complete",
    )
