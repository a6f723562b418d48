"""Daily job: load one month of the export, update all models, run data quality checks and report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.jobs.loader import LAST_LOAD, Loader
from tallyhouse.jobs.models import (
    DEFAULT_OPTIONS,
    MODELS,
    ModelRun,
    RunOptions,
    has_stale_models,
    run_models,
    update_fact,
    update_processed,
    update_staging,
)
from tallyhouse.jobs.run_reports import count_table_rows
from tallyhouse.operators.checks import (
    NOT_NULL,
    UNIQUE,
    Check,
    get_blocking_failures,
    run_checks,
)
from tallyhouse.sources.sinks import SOURCE_VERSION
from tallyhouse.sources.tables import TableVersion
from tallyhouse.warehouse import Warehouse

# Data quality checks. The grain is one row per invoice and product, so the uniqueness check fails
# for any invoice with multiple products; make it non-blocking where such invoices are expected.
SALES_CHECKS = (
    Check("stg_sales", "invoice_no", NOT_NULL),
    Check("processed_sales", "invoice_no", NOT_NULL),
    Check("processed_sales", "invoice_no", UNIQUE),
    Check("processed_sales", "invoice_date", NOT_NULL),
    Check("processed_sales", "quantity", NOT_NULL),
    Check("processed_sales", "unit_price", NOT_NULL),
)

# Columns covered by at least one not-null check.
REQUIRED_COLUMNS = sorted(
    {check.column for check in SALES_CHECKS if check.test == NOT_NULL}
)

_REPORTED_TABLES = ("raw_sales", *MODELS)


@dataclass(frozen=True)
class RunResult:
    """The report and failed blocking checks of a completed run."""

    report: DataFrame
    failed_checks: list[str]

    @property
    def passed(self) -> bool:
        """Whether all blocking checks passed."""
        return not self.failed_checks


def check_warehouse(
    warehouse: Warehouse, checks: Sequence[Check] = SALES_CHECKS
) -> DataFrame:
    """Run the checks against the stored tables without modifying them."""
    table_names = {check.table for check in checks}
    return run_checks(
        {name: warehouse.table(name).read() for name in table_names}, checks
    )


def run_daily_job(
    export_path: str,
    warehouse: Warehouse,
    run_time: datetime,
    options: RunOptions = DEFAULT_OPTIONS,
    checks: Sequence[Check] = SALES_CHECKS,
) -> RunResult:
    """Load the earliest missing month of the export and process it through all layers.

    The models run even when no new data is loaded, which completes any interrupted run. Checks
    run after all writes: a failure marks the run as failed but does not roll anything back.
    """
    versions_before = warehouse.versions(_REPORTED_TABLES)
    Loader(export_path, warehouse, strict=options.strict).load_next_month()
    run_models(warehouse, run_time, options)
    return _finalize_run(warehouse, versions_before, checks)


def catch_up(
    export_path: str,
    warehouse: Warehouse,
    first_run_time: datetime,
    options: RunOptions = DEFAULT_OPTIONS,
    checks: Sequence[Check] = SALES_CHECKS,
    *,
    interval: timedelta = timedelta(days=1),
) -> RunResult | None:
    """Backfill all missing months with one daily run each, with run times `interval` apart.

    The export is read once. Dimensions and checks depend only on the final state, so they are
    deferred to the last run. If no month is missing, a single run completes any interrupted run;
    if there is none, nothing runs and the result is `None`.
    """
    versions_before = warehouse.versions(_REPORTED_TABLES)
    loader = Loader(export_path, warehouse, strict=options.strict)
    if not loader.missing_months() and not _has_unfinished_run(warehouse):
        return None
    run_time = first_run_time
    for _ in loader.runs():
        if loader.missing_months():
            update_staging(warehouse, run_time, options)
            update_processed(warehouse, run_time, options)
            update_fact(warehouse, options)
            run_time += interval
    run_models(warehouse, run_time, options)
    return _finalize_run(warehouse, versions_before, checks)


def _has_unfinished_run(warehouse: Warehouse) -> bool:
    """Return whether the landing table has a load that no run has fully processed and reported."""
    landing = warehouse.raw_sales
    reported_version = warehouse.run_report.note(SOURCE_VERSION, 0)
    if landing.version().number == reported_version:
        return False
    return landing.note(LAST_LOAD, 0) > reported_version or has_stale_models(warehouse)


def _finalize_run(
    warehouse: Warehouse,
    versions_before: dict[str, TableVersion],
    checks: Sequence[Check],
) -> RunResult:
    """Write one report row per table and per check, and derive the run status from the report."""
    versions_after = warehouse.versions(_REPORTED_TABLES)
    runs = [
        ModelRun(name, versions_before.get(name), version, None)
        for name, version in versions_after.items()
    ]
    row_counts = count_table_rows(runs).select(
        lit("table").alias("kind"),
        col("model").alias("name"),
        col("rows_after").alias("row_count"),
        (col("rows_after") - col("rows_before")).alias("row_growth"),
        lit(True).alias("passed"),
    )
    check_results = check_warehouse(warehouse, checks).select(
        lit("check").alias("kind"),
        col("check_name").alias("name"),
        col("failures").alias("row_count"),
        "passed",
    )
    notes = {SOURCE_VERSION: versions_after["raw_sales"].number}
    warehouse.run_report.replace(
        row_counts.unionByName(check_results, allowMissingColumns=True), notes=notes
    )
    report = warehouse.run_report.read()
    failed_checks = get_blocking_failures(
        report.withColumnRenamed("name", "check_name"), checks
    )
    return RunResult(report, failed_checks)
