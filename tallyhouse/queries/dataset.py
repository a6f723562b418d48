"""Readers for a snapshot of the raw sales data: a directory with one Parquet table per input."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.plans.processed import (
    build_processed_columns,
    processed_sales,
    build_processed_columns_eagerly,
)
from tallyhouse.plans.staging import stg_sales
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.session import apply_defaults
from tallyhouse.sources import schemas
from tallyhouse.sources.export import parse_lines
from tallyhouse.warehouse import Warehouse

# Timestamps for a dry run's initial and incremental loads, fixed so results are reproducible.
FIRST_RUN = datetime(2022, 4, 1, 10, tzinfo=UTC)
SECOND_RUN = datetime(2022, 7, 1, 10, tzinfo=UTC)


class Dataset:
    """Reads the snapshot tables with explicit schemas and derives layers without a warehouse."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = apply_defaults(spark)
        self._data_dir = data_dir

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            f"{self._data_dir}/{table_name}.parquet"
        )

    def landed(self) -> DataFrame:
        """Read the landing table populated by earlier loads."""
        return self._read("raw_sales", schemas.LANDING_SCHEMA)

    def deliveries(self) -> DataFrame:
        """Read the records that arrived after those loads, each with its `landed_at` timestamp."""
        return self._read("raw_arrivals", schemas.DELIVERY_SCHEMA)

    def arrivals(self) -> DataFrame:
        """Return the deliveries as landing records, without `landed_at`."""
        return self.deliveries().drop("landed_at")

    def landed_with_arrivals(self) -> DataFrame:
        """Return the union of the landing table and the later deliveries."""
        return self.landed().unionByName(self.arrivals())

    def second_layout(self) -> DataFrame:
        """Read a delivery that uses the v2 source schema."""
        return self._read("raw_sales_v2", schemas.LANDING_V2_SCHEMA)

    def untyped(self) -> DataFrame:
        """Read records from a producer that writes every column as a string."""
        return self._read("raw_sales_text", schemas.UNTYPED_SCHEMA)

    def export_lines(self) -> DataFrame:
        """Read the numbered lines of the CSV export."""
        return self._read("sales_csv", schemas.EXPORT_LINES_SCHEMA)

    def parsed_export(self) -> DataFrame:
        """Parse the export lines into typed fields and a rejection reason, if any."""
        return parse_lines(self.export_lines())

    def staged(self) -> DataFrame:
        """Return the staging rows of the initial load."""
        return stg_sales(self.landed(), FIRST_RUN)

    def processed(self, *columns: str) -> DataFrame:
        """Return the processed lines of the initial load. Pass `columns` to prune unneeded work."""
        if columns:
            return build_processed_columns(self.staged(), FIRST_RUN, columns)
        return processed_sales(self.staged(), FIRST_RUN)

    def processed_once(self, *columns: str) -> DataFrame:
        """Materialize the given processed columns (default: all) for reports that reuse them."""
        columns = columns or self.processed().columns
        return materialize(
            build_processed_columns_eagerly(self.staged(), FIRST_RUN, columns)
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that lasts until the Spark application ends."""
    return Warehouse(spark, new_scratch_path(spark))
