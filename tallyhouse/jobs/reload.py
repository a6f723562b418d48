"""Repair incomplete or duplicated loads by reloading whole months from the export in every layer.

The landing table commits the list of reloaded months as metadata along with the rows. Staging and
the processed table copy that list once they have applied the reloads, so an interrupted repair is
completed by the next one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.audits.reconciliation import source_landing_reconciliation
from tallyhouse.functions.dates import period_columns
from tallyhouse.jobs.models import lines_to_store, has_stale_models
from tallyhouse.jobs.progress import RunProgress
from tallyhouse.jobs.restatement import restate_marts
from tallyhouse.operators.joins import lookup_join, possible_matches, split_by_keys
from tallyhouse.operators.periods import Month, is_in_months, collect_months
from tallyhouse.operators.schema import conform_to_schema
from tallyhouse.plans.staging import LAYOUT_V1, LINE_KEY, SourceLayout, stg_sales
from tallyhouse.scratch import Workspace, materialized
from tallyhouse.sources import export
from tallyhouse.sources.schemas import LANDING_KEY
from tallyhouse.sources.sinks import replace_rows_by_key, quarantine_rows_once
from tallyhouse.sources.tables import Table
from tallyhouse.warehouse import Warehouse

# Metadata key for the reload history, an ordered list of (year, month) pairs.
_RELOADS_KEY = "reloads"


def reload_months(
    export_path: str,
    warehouse: Warehouse,
    run_time: datetime,
    layout: SourceLayout = LAYOUT_V1,
) -> list[Month]:
    """Overwrite every loaded month whose keys differ from the export's, and return those months.

    Overwritten landing rows are archived in `replaced_records`. Other months, undated rows and
    months present on only one side are unchanged. Every key in a reloaded month, before or after
    the reload, is then deduplicated again across all of staging, and the marts are updated. The
    repair is idempotent.
    """
    reloaded_months = _reload_landing(
        export.read_export_records(warehouse.spark, export_path), warehouse
    )
    landing = warehouse.raw_sales
    staging = warehouse.stg_sales
    processed = warehouse.processed_sales
    notes = {_RELOADS_KEY: landing.note(_RELOADS_KEY, [])}
    if months := _get_pending_reloads(staging, landing):
        rows = conform_to_schema(
            stg_sales(landing.read(months), run_time, layout), staging.version().schema
        )
        staging.replace_months(
            rows, months, notes=notes, clustered=staging.lie_together(rows)
        )
    if months := _get_pending_reloads(processed, staging):
        _reprocess_months(warehouse, months, run_time, notes)
    if notes[_RELOADS_KEY] and processed.exists() and has_stale_models(warehouse):
        restate_marts(warehouse)
    return reloaded_months


def _reload_landing(records: DataFrame, warehouse: Warehouse) -> list[Month]:
    landing = warehouse.raw_sales
    snapshot = landing.version()
    with_periods = records.withColumns(period_columns(col("invoicedate")))
    with materialized(with_periods.where(is_in_months(snapshot.months))) as exported:
        reconciliation = source_landing_reconciliation(
            exported, snapshot.read(collect_months(exported))
        )
        mismatches = reconciliation.where("status = 'DIFFERS'").collect()
        months = sorted(Month(row.yr, row.mn) for row in mismatches)
        if months:
            quarantine_rows_once(
                warehouse.replaced_records, snapshot.read(months), snapshot
            )
            rows = conform_to_schema(
                export.to_landing_rows(exported.where(is_in_months(months))),
                snapshot.schema,
            )
            notes = {_RELOADS_KEY: [*snapshot.notes.get(_RELOADS_KEY, []), *months]}
            clustered = landing.lie_together(rows)
            landing.replace_months(
                rows, months, base=snapshot, notes=notes, clustered=clustered
            )
    return months


def _get_pending_reloads(table: Table, source: Table) -> set[Month]:
    """Return the months reloaded in `source` but not yet in `table`, if `table` exists."""
    pending_reloads = source.note(_RELOADS_KEY, [])[len(table.note(_RELOADS_KEY, [])) :]
    return {Month(*month) for month in pending_reloads} if table.exists() else set()


def _reprocess_months(
    warehouse: Warehouse, months: set[Month], run_time: datetime, notes: dict
) -> None:
    staging = warehouse.stg_sales.version()
    processed = warehouse.processed_sales.version()
    progress = RunProgress.of(processed)
    affected_keys = (
        staging.read(months)
        .select(*LINE_KEY)
        .union(processed.read(months).select(*LINE_KEY))
        .union(warehouse.replaced_records.read(months).select(*LANDING_KEY))
    )
    with Workspace() as workspace:
        keys = workspace.keep(affected_keys.distinct())
        # Every row in a reloaded month is affected, so only the other months need a key lookup.
        prefiltered = possible_matches(
            staging.read().where(~is_in_months(months)), keys, LINE_KEY
        )
        candidates, _ = split_by_keys(prefiltered, keys, LINE_KEY)
        other_month_rows = workspace.keep(
            lookup_join(candidates, keys, LINE_KEY, "left_semi", nulls_match=True)
        )
        table = warehouse.processed_sales
        versions = staging.read(months).unionByName(other_month_rows)
        lines, clustered = lines_to_store(
            table, versions, run_time, progress.drop_negative
        )
        notes = notes | progress.after_restating(processed.number, run_time)
        replace_rows_by_key(table, keys, lines, notes, clustered=clustered)
