"""Standalone queries for the individual steps of the loader and the models.

Use these to debug a wrong value in the marts: each applies one step to the whole dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.functions import dates, money, text
from tallyhouse.operators import clean, quality, schema
from tallyhouse.operators.periods import new_periods
from tallyhouse.plans import processed
from tallyhouse.plans.staging import LABEL_COLUMNS, LAYOUT_V1, LINE_KEY, STAGED_AT
from tallyhouse.queries.dataset import FIRST_RUN, Dataset, create_scratch_warehouse
from tallyhouse.queries.loading import month_counts
from tallyhouse.sources import export, sinks
from tallyhouse.sources.schemas import (
    LANDING_SCHEMA,
    LANDING_KEY,
    invoice_time,
    with_period,
)
from tallyhouse.sources.tables import Table


def _create_landing_table(spark: SparkSession, data_dir: str) -> Table:
    table = create_scratch_warehouse(spark).raw_sales
    table.create_if_absent(LANDING_SCHEMA)
    table.append(Dataset(spark, data_dir).landed())
    return table


def _count_rows_by(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*group_cols).agg(count("*").alias("row_count"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing records with their declared schema."""
    return Dataset(spark, data_dir).landed()


def create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call `create_if_absent` on a populated landing table, which preserves its rows."""
    table = _create_landing_table(spark, data_dir)
    table.create_if_absent(LANDING_SCHEMA)
    return table.read()


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming records to the landing table without checking for duplicate keys."""
    table = _create_landing_table(spark, data_dir)
    table.append(Dataset(spark, data_dir).arrivals())
    return table.read()


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the landing table's rows and schema with a batch in the v2 layout."""
    table = _create_landing_table(spark, data_dir)
    table.replace(Dataset(spark, data_dir).second_layout())
    return table.read()


def sync_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add, drop and cast columns of the landing records to match the v2 layout."""
    dataset = Dataset(spark, data_dir)
    policy = schema.OnSchemaChange.FOLLOW_SOURCE
    return schema.sync_schema(dataset.landed(), dataset.second_layout(), policy)[0]


def incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a raw table from landing, then upsert incoming records that pass the new-period filter.

    When multiple incoming records match the same existing key, they are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    table = warehouse.raw_sales
    quarantine = warehouse.ambiguous_rows
    for batch_df in map(with_period, (dataset.landed(), dataset.arrivals())):
        sinks.build_incrementally(
            table, batch_df, LANDING_KEY, new_periods, set_aside=quarantine
        )
    return table.read()


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and reorder the landing columns for staging, casting non-numeric ones to string."""
    landing_df = Dataset(spark, data_dir).landed()
    return clean.project_columns(landing_df, LAYOUT_V1.sources, LAYOUT_V1.texts)


def audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run's audit timestamp to every landing record."""
    return clean.add_audit_timestamp(
        Dataset(spark, data_dir).landed(), STAGED_AT, FIRST_RUN
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label column's distinct raw values with their normalized form and row count."""
    columns = [LAYOUT_V1.sources[label] for label in LABEL_COLUMNS]
    unpivoted_df = (
        Dataset(spark, data_dir)
        .landed()
        .unpivot([], columns, "column_name", "spelling")
    )
    value_counts_df = _count_rows_by(unpivoted_df, "column_name", "spelling")
    return value_counts_df.withColumn("label", text.normalize_text(col("spelling")))


def try_parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing record's date string and parsed timestamp, null if parsing fails."""
    landing_df = Dataset(spark, data_dir).landed()
    return landing_df.select(
        *LANDING_KEY, "invoicedate", invoice_time().alias("invoice_date")
    )


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export's records to landing rows, formatting timestamps to second precision."""
    return export.to_landing_rows(
        export.records(Dataset(spark, data_dir).parsed_export())
    )


def period_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year and month of the load period to the landing records."""
    return with_period(Dataset(spark, data_dir).landed())


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and reporting label of each month in the export."""
    label = dates.month_label(col("yr"), col("mn"))
    return month_counts(spark, data_dir).withColumn("month_label", label)


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landing records per calendar date, including a group for null dates."""
    date_col = dates.date_key(invoice_time()).alias("date_key")
    return _count_rows_by(Dataset(spark, data_dir).landed(), date_col)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the weekday, ISO week and other calendar attributes to the daily row counts."""
    return date_key(spark, data_dir).withColumns(dates.calendar_parts(col("date_key")))


def quality_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per data quality flag."""
    return _count_rows_by(
        Dataset(spark, data_dir).staged(), quality.QUALITY_FLAG_COLUMN
    )


def keep_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that pass every quality rule, before deduplication."""
    return quality.filter_valid_rows(Dataset(spark, data_dir).staged())


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed lines with a non-null customer ID, which feed the customer dimension."""
    return clean.drop_null_keys(Dataset(spark, data_dir).processed(), ["customer_id"])


def returned_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per return status and flag the statuses that indicate a return."""
    counts_df = _count_rows_by(Dataset(spark, data_dir).staged(), "return_status")
    return counts_df.withColumn(
        "is_returned", processed.is_returned_status(col("return_status"))
    )


def guest_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per sales channel, split by guest and registered customers."""
    is_guest = processed.is_guest_customer(col("customer_id")).alias(
        "is_guest_customer"
    )
    return _count_rows_by(Dataset(spark, data_dir).staged(), "sales_channel", is_guest)


def gross_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's amount before discount, with its input columns."""
    inputs = [col("quantity"), col("unit_price")]
    amount = money.gross_amount(*inputs).alias("gross_amount")
    return Dataset(spark, data_dir).staged().select(*LINE_KEY, *inputs, amount)


def net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's amount after discount, with its input columns."""
    inputs = [col("quantity"), col("unit_price"), col("discount")]
    amount = money.net_amount(*inputs).alias("net_amount")
    return Dataset(spark, data_dir).staged().select(*LINE_KEY, *inputs, amount)


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's amount including shipping, with its input columns."""
    inputs = [col("quantity"), col("unit_price"), col("discount"), col("shipping_cost")]
    amount = money.total_amount(*inputs).alias("total_amount")
    return Dataset(spark, data_dir).staged().select(*LINE_KEY, *inputs, amount)
