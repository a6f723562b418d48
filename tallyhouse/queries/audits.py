"""Audits of the landed records and of the initial load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audits import profiles, quality, reconciliation
from tallyhouse.plans.marts import (
    CUSTOMER_ATTRIBUTES,
    DIMENSION_BUILDERS,
    with_date_key,
)
from tallyhouse.plans.staging import LINE_KEY
from tallyhouse.queries.dataset import Dataset, create_scratch_warehouse


def quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and share of each data quality flag per month."""
    return quality.quality_by_month(Dataset(spark, data_dir).staged())


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of violated rules, including those masked by flag precedence."""
    return quality.rule_overlap(Dataset(spark, data_dir).staged())


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every staged row excluded from the processed table, with its drop reason."""
    quarantine = create_scratch_warehouse(spark).dropped_rows
    quarantine.replace(quality.dropped_rows(Dataset(spark, data_dir).staged()))
    return quarantine.read()


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate keys in staging as exact duplicates or conflicting versions."""
    return quality.duplicate_key_audit(Dataset(spark, data_dir).staged())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid prices far from their product's median, such as misplaced decimal points."""
    return quality.price_outliers(
        Dataset(spark, data_dir).processed_once(*LINE_KEY, "unit_price")
    )


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving lines, corrections and resends skipped by the incremental month filter."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.late_rows_audit(dataset.landed(), dataset.deliveries())


def star_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned fact rows and join fan-out for each dimension."""
    lines = Dataset(spark, data_dir).processed_once(
        *LINE_KEY,
        "invoice_date",
        "description",
        "category",
        "customer_id",
        "is_guest_customer",
        *CUSTOMER_ATTRIBUTES,
    )
    dimensions = {name: build(lines) for name, build in DIMENSION_BUILDERS.items()}
    return reconciliation.star_join_audit(with_date_key(lines), dimensions)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and approximate distinct counts for every landing column."""
    return profiles.column_profile(Dataset(spark, data_dir).landed())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for at least 1% of landed rows."""
    return profiles.hot_keys(Dataset(spark, data_dir).landed())
