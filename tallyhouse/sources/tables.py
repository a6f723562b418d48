"""Versioned Parquet tables with atomic writes.

Spark's overwrite deletes the old files before the new ones are complete, and an incremental load
would mistake a partially written month for a loaded one. Data files are therefore immutable. Each
write goes to a new folder and is committed by a small manifest listing the table's folders:

    data/write=<id>/invoice_year=2022/invoice_month=3/*.parquet
    versions/0000000007.json

If a write replaces only some files in a folder, the manifest lists the remaining files instead.
Files orphaned by an interrupted write appear in no manifest and are never read. Each table
supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from pathlib import PurePosixPath
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, spark_partition_id, zeroifnull
from pyspark.sql.types import StructType

from tallyhouse.files import Folder
from tallyhouse.functions.dates import PERIOD_COLUMNS, period_columns
from tallyhouse.functions.names import quoted
from tallyhouse.operators.periods import Month
from tallyhouse.operators.schema import SchemaChange, conform_to_schema

# Sentinel month for rows without a date.
UNDATED = None

# Optional column holding the path of the data file that contains each row.
FILE_COLUMN = "_file"

# Skip the shuffle before a write only if the output files would average at least this many rows.
MIN_ROWS_PER_FILE = 10_000

# A merge rewrites whole files, so this bounds the cost of updating one row regardless of partition
# size. The session's `spark.sql.files.maxRecordsPerFile` takes precedence if set.
MAX_ROWS_PER_FILE = 250_000

# Compression codec for stored tables and for the intermediate copies made by large writes.
COMPRESSION = "zstd"

# Parquet falls back to plain encoding once a column's dictionary exceeds this size. The 1 MB
# default holds only about 30,000 product names.
DICTIONARY_BYTES = 8 << 20

_MONTH_PARTITION_PATTERN = re.compile(
    rf"/{PERIOD_COLUMNS[0]}=(\d+)/{PERIOD_COLUMNS[1]}=(\d+)"
)

# Numeric types, from narrowest to widest.
_TYPE_WIDENING_ORDER = ("int", "bigint", "double")


class SchemaMismatchError(ValueError):
    """Raised when the columns or types of incoming rows do not match the target table."""


def _parse_partition_month(part: str) -> Month | None:
    match = _MONTH_PARTITION_PATTERN.search(part)
    return Month(int(match[1]), int(match[2])) if match else UNDATED


def _get_part_folder(part: str) -> str:
    return part.rpartition("/")[0] if part.endswith(".parquet") else part


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty without running a job."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table after one commit. Its `parts` are immutable folders or files."""

    spark: SparkSession
    path: str
    number: int
    schema: StructType
    parts: tuple[str, ...]
    notes: Mapping[str, Any]

    @property
    def months(self) -> set[Month]:
        """The non-empty months, determined from partition paths without reading any data."""
        return {_parse_partition_month(part) for part in self.parts} - {UNDATED}

    def changed_since(self, previous: TableVersion) -> set[Month | None]:
        """Return the months whose rows may have changed since a previous version."""
        return {
            _parse_partition_month(part)
            for part in set(self.parts) ^ set(previous.parts)
        }

    def parts_of(self, months: Collection[Month | None] | None) -> list[str]:
        """Return the parts for the given months, or all parts if `months` is None."""
        return [
            part
            for part in self.parts
            if months is None or _parse_partition_month(part) in months
        ]

    def read(
        self, months: Collection[Month | None] | None = None, *, with_file: bool = False
    ) -> DataFrame:
        """Read all rows, or only the given months. `with_file` adds `FILE_COLUMN`."""
        return self.read_parts(self.parts_of(months), with_file=with_file)

    def read_parts(
        self, parts: Collection[str], *, with_file: bool = False
    ) -> DataFrame:
        """Read the given folders and files of the table."""
        if parts:
            reader = self.spark.read.schema(self.schema).option(
                "basePath", f"{self.path}/data"
            )
            rows = reader.parquet(*(f"{self.path}/{part}" for part in parts))
            file_expr = (
                "concat('data/', substring_index(_metadata.file_path, '/data/', -1))"
            )
        else:
            rows = create_empty_df(self.spark, self.schema)
            file_expr = "string(NULL)"
        extra_columns = [f"{file_expr} AS {FILE_COLUMN}"] if with_file else []
        return rows.selectExpr(*map(quoted, self.schema.names), *extra_columns)


class Table:
    """A versioned table, partitioned by month if `dated_by` supplies a date expression.

    Columns listed in `plain`, if present, are written without dictionary encoding.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dated_by: Callable[[], Column] | None = None,
        *,
        plain: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.dated_by = dated_by
        self._plain = plain
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._last_seen = 0

    def _current_number(self) -> int:
        """Return the latest version number, or 0. Manifests are listed only until one is found."""
        number = self._last_seen
        if not number and (
            latest_manifest := self._folder.last_matching("versions/*.json")
        ):
            number = int(PurePosixPath(latest_manifest).stem)
        while self._folder.has(_get_version_file_path(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current_number() > 0

    def version(self, number: int | None = None) -> TableVersion:
        """Load the given version, or the current one by default."""
        number = number or self._current_number()
        if not number:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        manifest = json.loads(self._folder.read_text(_get_version_file_path(number)))
        schema = StructType.fromJson(manifest["schema"])
        parts = tuple(manifest["folders"])
        return TableVersion(
            self.spark, self.path, number, schema, parts, manifest["notes"]
        )

    def read(self, months: Collection[Month | None] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given months."""
        return self.version().read(months)

    def months(self) -> set[Month]:
        """Return the non-empty months, or an empty set if the table does not exist."""
        return self.version().months if self.exists() else set()

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value that was committed together with the data."""
        return self.version().notes.get(key, default) if self.exists() else default

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by month for writing, coalescing small months and splitting large ones."""
        return (
            self._with_period(rows).hint("rebalance", *PERIOD_COLUMNS)
            if self.dated_by
            else rows
        )

    def lie_together(self, rows: DataFrame) -> bool:
        """Return whether the rows are clustered well enough to write without a shuffle by month.

        Scans the dates once and averages the row count per Spark partition and month.
        """
        if self.dated_by is None:
            return False
        row_counts = (
            self._with_period(rows)
            .groupBy(spark_partition_id(), *PERIOD_COLUMNS)
            .count()
        )
        return row_counts.agg(zeroifnull(avg("count"))).head()[0] >= MIN_ROWS_PER_FILE

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(1, schema, [], {})

    def replace(
        self,
        rows: DataFrame,
        *,
        notes: Mapping[str, Any] | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the table's data, schema and `notes` metadata.

        Set `clustered` to skip the shuffle when the rows are already clustered by month.
        """
        number = self._current_number() + 1
        output_df = self._with_period(rows) if clustered else self.cluster(rows)
        self._publish(
            number, rows.schema, self._write_files(output_df, number), notes or {}
        )

    def append(
        self,
        rows: DataFrame,
        *,
        widen: bool = False,
        instead_of: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
        clustered: bool = False,
    ) -> None:
        """Append rows without checking keys, dropping any parts listed in `instead_of`.

        New columns are added to the schema and missing ones are filled with null. A type mismatch
        raises an error, unless both types are numeric and `widen` allows using the wider one.
        """
        if not self.exists():
            self.replace(rows, notes=notes, clustered=clustered)
            return
        empty_df = self.read(months=())
        incoming_types = dict(rows.dtypes)
        for name, dtype in empty_df.dtypes:
            dtypes = {dtype, incoming_types.get(name, dtype)}
            if len(dtypes) > 1 and not (
                widen and dtypes.issubset(_TYPE_WIDENING_ORDER)
            ):
                raise SchemaMismatchError(
                    f"{self.path} stores {name} as {dtype}, not {incoming_types[name]}"
                )
        aligned_df = empty_df.unionByName(rows, allowMissingColumns=True)
        self.replace_parts(aligned_df, instead_of, notes=notes, clustered=clustered)

    def replace_months(
        self,
        rows: DataFrame,
        months: Collection[Month | None],
        *,
        base: TableVersion | None = None,
        notes: Mapping[str, Any] | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the given month partitions using `replace_parts`."""
        base = base or self.version()
        self.replace_parts(
            rows, base.parts_of(months), base=base, notes=notes, clustered=clustered
        )

    def replace_parts(
        self,
        rows: DataFrame,
        dropped_parts: Collection[str],
        *,
        carried: DataFrame | None = None,
        base: TableVersion | None = None,
        notes: Mapping[str, Any] | None = None,
        clustered: bool = False,
    ) -> None:
        """Atomically drop the given folders and files and add rows, which may be from any month.

        The `carried` rows are also added. They must already be clustered by month and are written
        without a shuffle, as are all rows if `clustered` is set. Pass the version the change was
        computed from as `base`, so that the write fails if another one has been committed since.

        The table adopts the schema of `rows`. All other files are retained, unless a column is
        dropped or changes type, in which case they are rewritten in the same commit.
        """
        base = base or self.version()
        retained_parts = self.parts_without(base.parts, dropped_parts)
        copied_dfs = [] if carried is None else [carried]
        if SchemaChange.between(base.schema, rows.schema).needs_rewrite:
            copied_dfs.append(
                conform_to_schema(base.read_parts(retained_parts), rows.schema)
            )
            retained_parts = []
        new_df = self._with_period(rows) if clustered else self.cluster(rows)
        output_df = reduce(
            DataFrame.unionByName, map(self._with_period, copied_dfs), new_df
        )
        number = base.number + 1
        parts = retained_parts + self._write_files(output_df, number)
        self._publish(number, rows.schema, parts, {**base.notes, **(notes or {})})

    def parts_without(
        self, parts: Collection[str], excluded_parts: Collection[str]
    ) -> list[str]:
        """Return `parts` minus `excluded_parts`, expanding partly excluded folders into files."""
        excluded = set(excluded_parts)
        affected_folders = set(map(_get_part_folder, excluded))
        return [
            path
            for part in parts
            if _get_part_folder(part) not in excluded
            for path in (
                self._folder.matching(f"{part}/part-*")
                if part in affected_folders
                else [part]
            )
            if path not in excluded
        ]

    def compact(self, max_writes: int = 8) -> set[Month | None]:
        """Compact each month that is spread over more than `max_writes` writes.

        Returns the compacted months. Streams append small files with every micro-batch, so their
        tables need periodic compaction.
        """
        current = self.version()
        write_counts = Counter(
            map(_parse_partition_month, set(map(_get_part_folder, current.parts)))
        )
        fragmented_months = {
            month for month, count in write_counts.items() if count > max_writes
        }
        if fragmented_months:
            self.replace_months(
                current.read(fragmented_months), fragmented_months, base=current
            )
        return fragmented_months

    def adopt_schema(self, schema: StructType) -> None:
        """Migrate the table to `schema`, adding, dropping and casting columns as needed."""
        if self.version().schema.simpleString() != schema.simpleString():
            self.replace_months(create_empty_df(self.spark, schema), ())

    def unused_parts(self) -> list[str]:
        """List folders and files the current version does not reference, for retention cleanup.

        Excludes the output of any write that may still be in progress.
        """
        current = self.version()
        next_write = _get_write_folder_path(current.number + 1, "")
        finished = [
            folder
            for folder in self._data_folders("data/write=*")
            if folder < next_write
        ]
        return [
            f"{self.path}/{part}"
            for part in self.parts_without(finished, current.parts)
        ]

    def _data_folders(self, write_glob: str) -> list[str]:
        return self._folder.matching(
            f"{write_glob}/*=*/*=*" if self.dated_by else write_glob
        )

    def _with_period(self, rows: DataFrame) -> DataFrame:
        if self.dated_by is None or set(PERIOD_COLUMNS) <= set(rows.columns):
            return rows
        return rows.withColumns(period_columns(self.dated_by()))

    def _write_files(self, rows: DataFrame, version_number: int) -> list[str]:
        write_dir = _get_write_folder_path(version_number, uuid4().hex)
        partition_cols = PERIOD_COLUMNS if self.dated_by else None
        writer = rows.write.option("parquet.dictionary.page.size", DICTIONARY_BYTES)
        for name in self._plain:
            writer = writer.option(f"parquet.enable.dictionary#{name}", False)
        if not int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile")):
            writer = writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        writer.parquet(
            f"{self.path}/{write_dir}",
            partitionBy=partition_cols,
            compression=COMPRESSION,
        )
        return self._data_folders(write_dir)

    def _publish(
        self,
        version_number: int,
        schema: StructType,
        parts: list[str],
        notes: Mapping[str, Any],
    ) -> None:
        manifest = {"schema": schema.jsonValue(), "folders": parts, "notes": notes}
        self._folder.publish_text(
            _get_version_file_path(version_number), json.dumps(manifest, indent=1)
        )


def _get_version_file_path(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"


def _get_write_folder_path(version_number: int, attempt_id: str) -> str:
    return f"data/write=v{version_number:010d}-{attempt_id}"
