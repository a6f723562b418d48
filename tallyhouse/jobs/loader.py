"""Load the CSV export into the landing table, one calendar month per run.

A month counts as loaded once the landing table has any row for it, so late-arriving rows for that
month are never loaded. `audits.reconciliation` reports the resulting gaps.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.audits.reconciliation import load_run_report
from tallyhouse.functions.dates import PERIOD_COLUMNS, period_columns
from tallyhouse.operators.clean import is_lossless_conversion, normalize_headers
from tallyhouse.operators.periods import Month, is_in_months
from tallyhouse.operators.schema import conform_to_schema
from tallyhouse.plans.staging import LAYOUT_V1, SourceLayout
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources import export
from tallyhouse.sources.schemas import LANDING_SCHEMA
from tallyhouse.sources.sinks import quarantine_rows_once
from tallyhouse.sources.tables import UNDATED, SchemaMismatchError, Table
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

# Landing table metadata key: the version number in which a loader last appended a month.
LAST_LOAD = "last_load"


@dataclass(frozen=True)
class LoadSummary:
    """Result of one loader run: the month loaded, if any, and row and skipped-month counts."""

    month: Month | None
    uploaded_rows: int
    skipped_months: int

    @property
    def uploaded_months(self) -> int:
        """The number of months loaded: 1, or 0 if the landing table was up to date."""
        return int(self.month is not None)


def _valid_invoice_time() -> Column:
    return when(isnull("reason"), col("invoicedate"))


class Loader:
    """Reads an export once, then loads its missing months one at a time.

    A single pass over the CSV writes the records to a scratch table partitioned by month, without
    a shuffle, so each run reads only the month it loads. Each already loaded month is stored there
    as a single placeholder row. Lines that cannot be loaded are quarantined.
    """

    def __init__(
        self, export_path: str, warehouse: Warehouse, *, strict: bool = False
    ) -> None:
        self._landing = warehouse.raw_sales
        self._loaded_before = self._landing.months()

        lines = export.read_export(warehouse.spark, export_path)
        is_rejected = isnotnull("reason")
        classified = lines.withColumns(period_columns(_valid_invoice_time())).select(
            *PERIOD_COLUMNS,
            struct(*LANDING_SCHEMA.names).alias("record"),
            when(is_rejected, struct("source_file", "csv_text", "reason")).alias(
                "reject"
            ),
        )
        observation = Observation()
        observed = classified.observe(
            observation, collect_set(array(*PERIOD_COLUMNS)).alias("months")
        )
        self._export = Table(
            warehouse.spark, new_scratch_path(warehouse.spark), _valid_invoice_time
        )
        self._export.replace(
            observed.where(~is_in_months(self._loaded_before)), clustered=True
        )
        if loaded_months := self._loaded_before & {
            Month.of(*period) for period in observation.get["months"]
        }:
            periods = array(*(struct(*map(lit, month)) for month in loaded_months))
            self._export.append(
                warehouse.spark.range(1).select(inline(periods)).toDF(*PERIOD_COLUMNS)
            )

        rejects = self._export.read([UNDATED]).select("reject.*")
        quarantine_lines(rejects, warehouse.rejected_lines, strict=strict)
        self._landing.create_if_absent(LANDING_SCHEMA)

    def exported_months(self) -> set[Month]:
        """Return the months that have at least one record in the export."""
        return self._export.months()

    def missing_months(self) -> list[Month]:
        """Return the exported months not yet in the landing table, earliest first."""
        return sorted(
            self.exported_months() - self._loaded_before - self._landing.months()
        )

    def load_next_month(self) -> LoadSummary:
        """Append all records of the earliest missing month; do nothing if no month is missing."""
        exported_months = self.exported_months()
        month = min(self.missing_months(), default=None)
        if month is None:
            log.info(
                "landing already holds all %d months of the export",
                len(exported_months),
            )
            return LoadSummary(None, 0, len(exported_months))
        records = self._export.read([month]).select("record.*")
        landing_version = self._landing.version()
        rows = conform_to_schema(
            export.to_landing_rows(records), landing_version.schema
        )
        clustered = self._landing.lie_together(rows)
        self._landing.append(
            rows, notes={LAST_LOAD: landing_version.number + 1}, clustered=clustered
        )
        skipped_count = sum(
            exported_month < month for exported_month in exported_months
        )
        summary = LoadSummary(month, records.count(), skipped_count)
        log.info(
            "landed %d rows of %s, skipped %d months",
            summary.uploaded_rows,
            month,
            skipped_count,
        )
        return summary

    def runs(self) -> Iterator[LoadSummary]:
        """Load one month per iteration and yield its summary, until no month is missing."""
        while self.missing_months():
            yield self.load_next_month()


def quarantine_lines(
    rejects: DataFrame, quarantine: Table, *, strict: bool = False
) -> DataFrame:
    """Overwrite the quarantine table with an export's rejected lines and return them.

    If `strict`, raise after the write when any line is malformed. Lines that only lack a date do
    not raise.
    """
    quarantine.replace(rejects)
    quarantined = quarantine.read()
    if strict and (malformed_count := quarantined.where(export.is_malformed()).count()):
        raise export.MalformedExportError(
            f"{malformed_count} malformed lines, kept in {quarantine.path}"
        )
    return quarantined


def load_next_month(
    export_path: str, warehouse: Warehouse, *, strict: bool = False
) -> LoadSummary:
    """Load only the earliest exported month that is missing from the landing table."""
    return Loader(export_path, warehouse, strict=strict).load_next_month()


def load_and_report(
    export_path: str, warehouse: Warehouse, *, strict: bool = False
) -> DataFrame:
    """Load the next month, then re-read the export and reconcile it with the landing table."""
    loader = Loader(export_path, warehouse, strict=strict)
    summary = loader.load_next_month()
    records = export.read_export_records(warehouse.spark, export_path)
    landed = warehouse.raw_sales.read(loader.exported_months())
    return load_run_report(records, landed, summary.month, summary.uploaded_rows)


def load_all_months(
    export_path: str, warehouse: Warehouse, *, strict: bool = False
) -> list[LoadSummary]:
    """Backfill the whole export one month at a time. If interrupted, call again to resume."""
    return list(Loader(export_path, warehouse, strict=strict).runs())


def land_records(
    records: DataFrame,
    warehouse: Warehouse,
    layout: SourceLayout = LAYOUT_V1,
    *,
    strict: bool = False,
) -> int:
    """Append a delivery, even for already loaded months, and return the quarantined record count.

    Its columns must match the layout's, in any order and case, and are cast to the layout's types.
    A record that cannot be cast losslessly is quarantined unchanged; if `strict`, it fails the
    delivery before anything is written. The producer's types therefore never affect what is
    stored. The schema evolves only when `layout` has a wider numeric type or a new column.
    """
    landing = warehouse.raw_sales
    normalized = normalize_headers(records)
    if mismatched_columns := set(normalized.drop("landed_at").columns) ^ set(
        layout.landed.names
    ):
        raise SchemaMismatchError(
            f"the delivery and the layout differ in {sorted(mismatched_columns)}"
        )
    source_types = dict(normalized.dtypes)
    target_types = dict(conform_to_schema(normalized, layout.landed).dtypes)
    cast_columns = [
        name for name in target_types if source_types[name] != target_types[name]
    ]
    cast_checks = (
        is_lossless_conversion(col(name), source_types[name], target_types[name])
        for name in cast_columns
    )
    is_convertible = reduce(operator.and_, cast_checks, lit(True))

    rejects = normalized.where(~is_convertible).toDF(*records.columns)
    rejected_count = rejects.count() if cast_columns else 0
    if rejected_count and strict:
        raise SchemaMismatchError(
            f"{rejected_count} delivered records do not convert to landing's types"
        )
    landing.create_if_absent(layout.landed)
    if rejected_count:
        quarantine = warehouse.unconvertible_records(records.schema)
        quarantine_rows_once(quarantine, rejects, landing.version())
        log.warning(
            "%d records do not convert and are kept in %s",
            rejected_count,
            quarantine.path,
        )
    rows = conform_to_schema(normalized.where(is_convertible), layout.landed)
    landing.append(rows, widen=True, clustered=landing.lie_together(rows))
    return rejected_count


def land_delivery(
    path: str,
    warehouse: Warehouse,
    layout: SourceLayout = LAYOUT_V1,
    *,
    strict: bool = False,
) -> int:
    """Read a Parquet file or directory and load it with `land_records`."""
    return land_records(
        warehouse.spark.read.parquet(path), warehouse, layout, strict=strict
    )
