"""Test helpers for building sales records and comparing query results."""

from __future__ import annotations

import csv
import inspect
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import DELIVERY_SCHEMA, LANDING_SCHEMA
from tallyhouse.sources.tables import Table

DATASET_TABLES = (
    "raw_sales",
    "raw_arrivals",
    "raw_sales_text",
    "raw_sales_v2",
    "sales_csv",
)


def get_dataset_folder(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(day_of_month: int) -> datetime:
    """Return the run timestamp for the given day of January 2023."""
    return datetime(2023, 1, day_of_month, 10, tzinfo=UTC)


def make_sale(
    invoice_no: str | None,
    stock_code: str | None,
    date: str | None = "2020-01-05",
    **overrides,
) -> dict:
    """Build a valid synthetic landing record. A date without a time defaults to 09:00:00."""
    record = {
        "invoiceno": invoice_no,
        "stockcode": stock_code,
        "description": "Mug",
        "quantity": 1,
        "invoicedate": f"{date} 09:00:00" if date and len(date) == 10 else date,
        "unitprice": 10.0,
        "customerid": 1.0,
        "country": " france ",
        "discount": 0.0,
        "paymentmethod": "Card",
        "shippingcost": 0.0,
        "category": "Home",
        "saleschannel": "Online",
        "returnstatus": "Not Returned",
        "shipmentprovider": "Carrier 0",
        "warehouselocation": "Depot 0",
        "orderpriority": "Low",
    }
    return record | overrides


def to_arrow_table(records: Iterable[dict], schema: StructType) -> pa.Table:
    """Convert records to an Arrow table using the given Spark schema."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = (dict(zip(struct_type.names, row)) for row in values)
    return spark.createDataFrame(to_arrow_table(records, struct_type), struct_type)


def landed(
    spark: SparkSession, *records: dict, schema: StructType = LANDING_SCHEMA
) -> DataFrame:
    """Create a DataFrame from records, using the landing schema by default."""
    return spark.createDataFrame(to_arrow_table(records, schema), schema)


def delivered(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a DataFrame with the delivery schema from records that include `landed_at`."""
    return landed(spark, *records, schema=DELIVERY_SCHEMA)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_nan(value):
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.6e}" if isinstance(value, float) else str(value)
            for value in row
        ]

    columns = (
        [normalize_nan(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=lambda row: (sort_key(row), repr(row)))


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted by string representation."""
    return _to_sorted_rows((result.select(*columns) if columns else result).toArrow())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASET_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result, allowing for rounding in sums of doubles."""
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-13) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def pair_queries_with_sql(query_module: ModuleType, sql_module: ModuleType) -> list:
    """Return pytest params pairing each query function with the SQL constant of the same name."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if query.__module__ == query_module.__name__
        and hasattr(sql_module, name.upper())
    ]


def to_csv_line(record: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format a landing record as a line of the CSV export, whose timestamps omit seconds."""
    date = record["invoicedate"]
    buffer = io.StringIO()
    export_record = record | {"invoicedate": date and date.removesuffix(":00")}
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
        export_record.values()
    )
    return buffer.getvalue()


def write_export(path: Path, *lines: dict | str) -> str:
    """Write records and raw lines to a CSV export file and return its path."""
    csv_lines = [line if isinstance(line, str) else to_csv_line(line) for line in lines]
    path.parent.mkdir(exist_ok=True)
    header = ",".join(LANDING_SCHEMA.names).upper()
    path.write_text(
        "".join(f"{text}\n" for text in (header, *csv_lines)), encoding="utf-8"
    )
    return str(path)


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_at_next_write(table: Table, *, published: bool = False) -> Iterator[None]:
    """Inject a crash into the table's next write and assert that the block raises it.

    The crash occurs once the data files are on disk: before the new version is published,
    or just after if `published` is true.
    """
    original_publish = table._publish

    def crash_on_publish(*args) -> None:
        if published:
            original_publish(*args)
        raise Stopped("stopped on purpose")

    with (
        patch.object(table, "_publish", crash_on_publish),
        pytest.raises((Stopped, StreamingQueryException), match="stopped on purpose"),
    ):
        yield


def get_executed_plan(result: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_writes(
    spark: SparkSession, action: Callable[[], object]
) -> list[tuple[int, int]]:
    """Run the action and return the shuffle write (records, bytes) of each of its stages."""
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = (
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    return [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes()) for stage in stages
    ]
