"""Table definitions for a sales warehouse, organized by layer under a common root path."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from functools import cached_property, partial

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.session import apply_defaults
from tallyhouse.sources.schemas import invoice_time
from tallyhouse.sources.tables import Table, TableVersion

_INVOICE_DATE = partial(col, "invoice_date")
_DATE_KEY = partial(col, "date_key")

# These values repeat across the few lines of an invoice but rarely elsewhere in a file. The codec
# compresses such repeats well, whereas dictionary encoding would store a wide index on every row.
_INVOICE_LEVEL_COLUMNS = (
    *("invoiceno", "invoicedate", "customerid"),
    *("invoice_no", "invoice_date", "customer_id"),
)


def _table(
    relative_path: str, date_expr: Callable[[], Column] | None = None
) -> cached_property[Table]:
    return cached_property(
        lambda self: Table(
            self.spark,
            f"{self.root}/{relative_path}",
            date_expr,
            plain=_INVOICE_LEVEL_COLUMNS,
        )
    )


class Warehouse:
    """Handles to the tables under a root path. All pipeline state is stored in the tables."""

    raw_sales = _table("landing/raw_sales", invoice_time)
    stg_sales = _table("staging/stg_sales", _INVOICE_DATE)
    processed_sales = _table("processed/processed_sales", _INVOICE_DATE)

    fact_sales = _table("marts/fact_sales", _DATE_KEY)
    dim_customers = _table("marts/dim_customers")
    dim_products = _table("marts/dim_products")
    dim_date = _table("marts/dim_date")

    invoice_line_history = _table("reporting/invoice_line_history", _DATE_KEY)
    sales_wide = _table("reporting/sales_wide", _DATE_KEY)
    daily_revenue = _table("reporting/daily_revenue", _DATE_KEY)
    daily_quality = _table("reporting/daily_quality")
    monthly_sketches = _table("reporting/monthly_sketches", partial(col, "month_start"))
    run_report = _table("reporting/run_report")

    rejected_lines = _table("quarantine/rejected_lines")
    rejected_stream_lines = _table("quarantine/rejected_stream_lines")
    replaced_records = _table("quarantine/replaced_records", invoice_time)
    ambiguous_rows = _table("quarantine/ambiguous_rows")
    invalid_versions = _table("quarantine/invalid_versions", _INVOICE_DATE)
    dropped_rows = _table("quarantine/dropped_rows")

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = apply_defaults(spark)
        self.root = root

    def unconvertible_records(self, schema: StructType) -> Table:
        """Return the quarantine table that stores source records of this schema unmodified."""
        schema_hash = hashlib.sha256(schema.simpleString().encode()).hexdigest()[:16]
        return Table(
            self.spark, f"{self.root}/quarantine/unconvertible_records/{schema_hash}"
        )

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of all tables defined for the warehouse."""
        members = vars(Warehouse).items()
        return [name for name, member in members if isinstance(member, cached_property)]

    def table(self, name: str) -> Table:
        """Look up a table by name."""
        if name not in self.table_names():
            raise KeyError(f"a warehouse has no table {name!r}")
        return getattr(self, name)

    def stored_tables(self, names: Iterable[str] | None = None) -> dict[str, Table]:
        """Return the tables that exist in storage, optionally restricted to `names`."""
        tables = {name: self.table(name) for name in names or self.table_names()}
        return {name: table for name, table in tables.items() if table.exists()}

    def versions(self, names: Iterable[str]) -> dict[str, TableVersion]:
        """Return the current version of each named table that exists."""
        return {
            name: table.version() for name, table in self.stored_tables(names).items()
        }

    def register_views(self) -> None:
        """Register the current snapshot of each stored table as a temp view for `spark.sql`."""
        for name, table in self.stored_tables().items():
            table.read().createOrReplaceTempView(name)
