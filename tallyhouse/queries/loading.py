"""Pre-load profiling and validation queries for the CSV export and the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.audits import profiles, quality, reconciliation
from tallyhouse.jobs.loader import quarantine_lines
from tallyhouse.operators import clean, periods
from tallyhouse.queries.dataset import Dataset, create_scratch_warehouse
from tallyhouse.sources import export
from tallyhouse.sources.schemas import LANDING_NUMERIC_TYPES, invoice_time


def csv_rejects(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Quarantine export lines that cannot be loaded, along with the rejection reason."""
    rejects = export.rejected_lines(Dataset(spark, data_dir).parsed_export())
    return quarantine_lines(
        rejects, create_scratch_warehouse(spark).rejected_lines, strict=strict
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's row count, date range and number of months."""
    return profiles.dataset_profile(Dataset(spark, data_dir).parsed_export())


def loaded_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and day counts per month of the landing table, including missing months."""
    return periods.loaded_months(Dataset(spark, data_dir).landed(), invoice_time())


def month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's records by month."""
    records = export.records(Dataset(spark, data_dir).parsed_export())
    return periods.count_rows_by_month(records, col("invoicedate"))


def _count_landed_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return periods.count_rows_by_month(
        Dataset(spark, data_dir).landed(), invoice_time()
    )


def pending_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export months missing from the landing table, with their row counts."""
    return periods.get_pending_months(
        month_counts(spark, data_dir), _count_landed_rows_by_month(spark, data_dir)
    )


def next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next month to load and its row count, or no rows if landing is up to date."""
    return periods.get_next_pending_month(pending_months(spark, data_dir))


def month_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill plan: each month's status (loaded, next or pending) and load order."""
    return periods.month_load_plan(
        month_counts(spark, data_dir), _count_landed_rows_by_month(spark, data_dir)
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what the next loader run will upload and how many loaded months it will skip."""
    return periods.build_load_summary(
        month_counts(spark, data_dir), _count_landed_rows_by_month(spark, data_dir)
    )


def source_landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export with landing by month to find partial, duplicate and missing loads."""
    dataset = Dataset(spark, data_dir)
    records = export.records(dataset.parsed_export())
    return reconciliation.source_landing_reconciliation(records, dataset.landed())


def safe_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric columns of an all-string batch; unparseable values become null."""
    return clean.safe_cast(Dataset(spark, data_dir).untyped(), LANDING_NUMERIC_TYPES)


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the all-string batch that fail to cast, by column and raw value."""
    return quality.cast_failures(Dataset(spark, data_dir).untyped())
