"""Initial build of the six models and their data quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.daily import REQUIRED_COLUMNS, SALES_CHECKS
from tallyhouse.jobs.models import (
    lines_to_store,
    rebuild_dimension,
    update_fact,
    update_processed,
    update_staging,
)
from tallyhouse.operators import checks
from tallyhouse.plans.processed import drop_negative_lines
from tallyhouse.queries.dataset import FIRST_RUN, Dataset, create_scratch_warehouse
from tallyhouse.warehouse import Warehouse


def stg_sales(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_RUN
) -> DataFrame:
    """Build the staging table by casting, normalizing and quality-flagging each landing record."""
    warehouse = create_scratch_warehouse(spark)
    update_staging(warehouse, run_time, landing=Dataset(spark, data_dir).landed())
    return warehouse.stg_sales.read()


def processed_sales(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_RUN
) -> DataFrame:
    """Build staging, then the processed table with one valid line per invoice and product."""
    warehouse = create_scratch_warehouse(spark)
    update_staging(warehouse, run_time, landing=Dataset(spark, data_dir).landed())
    update_processed(warehouse, run_time)
    return warehouse.processed_sales.read()


def create_warehouse_with_processed(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse containing only the processed table from the initial build."""
    warehouse = create_scratch_warehouse(spark)
    table = warehouse.processed_sales
    lines, clustered = lines_to_store(
        table, Dataset(spark, data_dir).staged(), FIRST_RUN
    )
    table.replace(lines, clustered=clustered)
    return warehouse


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from the stored processed table."""
    warehouse = create_warehouse_with_processed(spark, data_dir)
    update_fact(warehouse)
    return warehouse.fact_sales.read()


def _build_dimension(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    warehouse = create_warehouse_with_processed(spark, data_dir)
    rebuild_dimension(warehouse, table_name)
    return warehouse.table(table_name).read()


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: purchases per customer, country, payment method and channel."""
    return _build_dimension(spark, data_dir, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: distinct stock code, description and category combinations."""
    return _build_dimension(spark, data_dir, "dim_products")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: the calendar attributes of every date with a sale."""
    return _build_dimension(spark, data_dir, "dim_date")


def drop_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed lines under the stricter rule that drops negative quantities and prices."""
    return drop_negative_lines(Dataset(spark, data_dir).processed())


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of each data quality check on the staging and processed tables."""
    dataset = Dataset(spark, data_dir)
    checked_columns = sorted({check.column for check in SALES_CHECKS})
    tables = {
        "stg_sales": dataset.staged(),
        "processed_sales": dataset.processed(*checked_columns),
    }
    return checks.run_checks(tables, SALES_CHECKS)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows with a null in a required column, so they can be fixed at the source."""
    return checks.check_not_null(Dataset(spark, data_dir).staged(), REQUIRED_COLUMNS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice numbers that fail the uniqueness check, with their row counts."""
    return checks.check_unique(
        Dataset(spark, data_dir).processed("invoice_no"), ["invoice_no"]
    )
