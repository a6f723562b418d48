"""Incremental runs: build the models from the landed records, then load later arrivals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import reconciliation
from tallyhouse.jobs.models import (
    DEFAULT_OPTIONS,
    RunOptions,
    rebuild_dimension,
    run_models,
    update_fact,
    update_processed,
    update_staging,
)
from tallyhouse.jobs.reporting import write_line_history
from tallyhouse.jobs.restatement import restate, restate_marts
from tallyhouse.jobs.run_reports import build_change_report, build_write_report
from tallyhouse.operators.quality import is_valid
from tallyhouse.plans.processed import PROCESSED_AT
from tallyhouse.plans.staging import LAYOUT_V2, stage_deliveries
from tallyhouse.queries.dataset import (
    FIRST_RUN,
    SECOND_RUN,
    Dataset,
    create_scratch_warehouse,
)
from tallyhouse.queries.models import create_warehouse_with_processed
from tallyhouse.warehouse import Warehouse

# (run time, run options, contents of the landing table at that time)
PipelineRun = tuple[datetime, RunOptions, DataFrame]


def _build_runs_with_arrivals(spark: SparkSession, data_dir: str) -> list[PipelineRun]:
    dataset = Dataset(spark, data_dir)
    return [
        (FIRST_RUN, DEFAULT_OPTIONS, dataset.landed()),
        (SECOND_RUN, DEFAULT_OPTIONS, dataset.landed_with_arrivals()),
    ]


def _build_runs_with_layout_change(
    spark: SparkSession, data_dir: str
) -> list[PipelineRun]:
    dataset = Dataset(spark, data_dir)
    combined_landing = dataset.landed().unionByName(
        dataset.second_layout(), allowMissingColumns=True
    )
    return [
        (FIRST_RUN, DEFAULT_OPTIONS, dataset.landed()),
        (SECOND_RUN, RunOptions(layout=LAYOUT_V2), combined_landing),
    ]


def _run_through_staging(spark: SparkSession, runs: list[PipelineRun]) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    for run_time, options, landing in runs:
        update_staging(warehouse, run_time, options, landing=landing)
    return warehouse


def _run_through_fact(spark: SparkSession, runs: list[PipelineRun]) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    for run in runs:
        _stage_and_process(warehouse, *run)
        update_fact(warehouse)
    return warehouse


def _stage_and_process(
    warehouse: Warehouse, run_time: datetime, options: RunOptions, landing: DataFrame
) -> None:
    update_staging(warehouse, run_time, options, landing=landing)
    update_processed(warehouse, run_time, options)


def stg_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after merging in the months not yet loaded."""
    return _run_through_staging(
        spark, _build_runs_with_arrivals(spark, data_dir)
    ).stg_sales.read()


def processed_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table after merging in the newly staged months."""
    warehouse = create_scratch_warehouse(spark)
    for run in _build_runs_with_arrivals(spark, data_dir):
        _stage_and_process(warehouse, *run)
    return warehouse.processed_sales.read()


def fact_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after merging in the lines above its high-water mark."""
    return _run_through_fact(
        spark, _build_runs_with_arrivals(spark, data_dir)
    ).fact_sales.read()


def dim_customers_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, rebuilt after an incremental run has upserted sales."""
    warehouse = create_scratch_warehouse(spark)
    for run in _build_runs_with_arrivals(spark, data_dir):
        _stage_and_process(warehouse, *run)
        rebuild_dimension(warehouse, "dim_customers")
    return warehouse.dim_customers.read()


def stg_sales_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after a v2 delivery, with all months migrated to the new schema."""
    return _run_through_staging(
        spark, _build_runs_with_layout_change(spark, data_dir)
    ).stg_sales.read()


def fact_sales_schema_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a v2 delivery, with its original schema preserved."""
    return _run_through_fact(
        spark, _build_runs_with_layout_change(spark, data_dir)
    ).fact_sales.read()


def model_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows inserted and updated by each of the six models when loading the arrivals."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    run_models(warehouse, FIRST_RUN, landing=dataset.landed())
    return build_write_report(
        run_models(warehouse, SECOND_RUN, landing=dataset.landed_with_arrivals())
    )


def model_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on idempotency: a rerun with no new data should change no business values."""
    landed = Dataset(spark, data_dir).landed()
    warehouse = create_scratch_warehouse(spark)
    run_models(warehouse, FIRST_RUN, landing=landed)
    return build_change_report(
        run_models(warehouse, SECOND_RUN, landing=landed), SECOND_RUN
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a full refresh of all six models, including late-arriving rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    run_models(warehouse, FIRST_RUN, landing=dataset.landed())
    refresh_options = RunOptions(full_refresh=True)
    run_models(
        warehouse, SECOND_RUN, refresh_options, landing=dataset.landed_with_arrivals()
    )
    return warehouse.fact_sales.read()


def _restate_arrivals(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> None:
    dataset = Dataset(spark, data_dir)
    warehouse.invalid_versions.replace(dataset.staged().where(~is_valid()))
    restate(warehouse, dataset.deliveries(), SECOND_RUN)


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table with all months restated for late lines and corrections."""
    warehouse = create_warehouse_with_processed(spark, data_dir)
    _restate_arrivals(spark, data_dir, warehouse)
    return warehouse.processed_sales.read().drop(PROCESSED_AT)


def fact_sales_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after propagating the restatement, including line withdrawals."""
    warehouse = create_warehouse_with_processed(spark, data_dir)
    update_fact(warehouse)
    _restate_arrivals(spark, data_dir, warehouse)
    restate_marts(warehouse)
    return warehouse.fact_sales.read()


def invoice_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each line across the initial load and all deliveries."""
    dataset = Dataset(spark, data_dir)
    staged = dataset.staged().unionByName(stage_deliveries(dataset.deliveries()))
    return write_line_history(create_scratch_warehouse(spark), staged)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and amounts from landing to fact after the incremental run."""
    warehouse = _run_through_fact(spark, _build_runs_with_arrivals(spark, data_dir))
    return reconciliation.layer_reconciliation(
        Dataset(spark, data_dir).landed_with_arrivals(),
        warehouse.stg_sales.read(),
        warehouse.processed_sales.read(),
        warehouse.fact_sales.read(),
    )


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the incrementally loaded fact table and a full refresh."""
    warehouse = _run_through_fact(spark, _build_runs_with_arrivals(spark, data_dir))
    landed = Dataset(spark, data_dir).landed_with_arrivals()
    return reconciliation.incremental_drift(landed, warehouse.fact_sales.read())
