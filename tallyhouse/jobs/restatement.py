"""Apply late-arriving lines and corrections, including to months that are already loaded.

The incremental load processes each month only once. A restatement has no such limit: for every
key in a delivery, the highest-precedence version ever seen determines whether and how the line is
stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count_if, isnull, lit

from tallyhouse.jobs.models import rebuild_dimension, update_fact
from tallyhouse.jobs.progress import RunProgress
from tallyhouse.operators.dedupe import dedupe_latest, split_duplicate_candidates
from tallyhouse.operators.joins import lookup_join, possible_matches, split_by_keys
from tallyhouse.operators.schema import conform_to_schema
from tallyhouse.plans.marts import DIMENSION_BUILDERS
from tallyhouse.plans.processed import (
    PROCESSED_AT,
    to_staged_versions,
    enrich_lines,
    is_processable,
    build_version_precedence,
)
from tallyhouse.plans.staging import LAYOUT_V1, LINE_KEY, SourceLayout, stage_deliveries
from tallyhouse.scratch import Workspace
from tallyhouse.sources.sinks import DeletePlan
from tallyhouse.sources.tables import COMPRESSION, FILE_COLUMN, Table, TableVersion
from tallyhouse.warehouse import Warehouse


def restate(
    warehouse: Warehouse,
    deliveries: DataFrame,
    run_time: datetime,
    layout: SourceLayout = LAYOUT_V1,
) -> None:
    """Apply the deliveries to the processed table as inserts, updates and deletes.

    Each delivered version is ranked against the stored line and all recorded invalid versions, so
    an old version cannot restore a line that an invalid correction deleted. Restatement is
    therefore idempotent and independent of delivery order. If the table was built with
    `drop_negative`, negative versions count as invalid.

    Unchanged lines keep their `processed_at`. Only files containing a superseded line are
    rewritten, and nothing is written if no delivered version takes precedence.
    """
    table = warehouse.processed_sales
    staged = stage_deliveries(deliveries, layout)
    if not table.exists():
        table.create_if_absent(enrich_lines(staged, run_time).schema)
    snapshot = table.version()
    progress = RunProgress.of(snapshot)
    is_valid = is_processable(progress.drop_negative)
    is_delivered = isnull(FILE_COLUMN)

    def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
        return lookup_join(df, keys, LINE_KEY, "left_semi", nulls_match=True)

    clustered = table.lie_together(staged)
    with Workspace(COMPRESSION) as workspace:
        candidates = possible_matches(
            _get_known_versions(warehouse, snapshot, is_valid), staged, LINE_KEY
        )
        candidates, _ = split_by_keys(candidates, staged, LINE_KEY)
        existing_versions = workspace.keep(
            filter_by_keys(candidates, staged.select(*LINE_KEY).distinct())
        )
        # The file column is the final tie-breaker, so a stored version outranks a redelivered copy.
        versions = staged.unionByName(existing_versions, allowMissingColumns=True)
        latest_versions = workspace.keep(
            _get_latest_versions(table, versions, clustered)
        )
        key_files = existing_versions.where(is_valid).select(*LINE_KEY, FILE_COLUMN)
        retained_lines = latest_versions.where(is_valid & ~is_delivered)
        superseded_keys = key_files.select(*LINE_KEY).exceptAll(
            retained_lines.select(*LINE_KEY)
        )
        delete_plan = DeletePlan.of(
            workspace.keep(superseded_keys.distinct()), key_files
        )

        changes = latest_versions.where(is_delivered)
        valid_count, invalid_count = changes.agg(
            count_if(is_valid), count_if(~is_valid)
        ).head()
        # Write invalid versions first, so they outrank the stored line if the second write fails.
        if invalid_count:
            invalid_rows = changes.where(~is_valid).select(*staged.columns)
            warehouse.invalid_versions.append(invalid_rows, widen=True)
        if valid_count or delete_plan.files:
            upserts = (
                changes.where(is_valid)
                .union(filter_by_keys(retained_lines, delete_plan.keys))
                .drop(FILE_COLUMN)
            )
            lines = enrich_lines(upserts, coalesce(PROCESSED_AT, lit(run_time)))
            notes = progress.after_restating(snapshot.number, run_time)
            delete_plan.write(table, snapshot, lines, notes=notes, clustered=clustered)


def _get_latest_versions(
    table: Table, versions: DataFrame, clustered: bool
) -> DataFrame:
    """Return the latest version per key. If `clustered`, only potential duplicates are shuffled."""
    precedence = build_version_precedence(versions)
    if not clustered:
        return dedupe_latest(versions, LINE_KEY, precedence)
    duplicate_candidates, unique_rows = split_duplicate_candidates(versions, LINE_KEY)
    return unique_rows.union(
        table.cluster(dedupe_latest(duplicate_candidates, LINE_KEY, precedence))
    )


def _get_known_versions(
    warehouse: Warehouse, processed: TableVersion, is_valid: Column
) -> DataFrame:
    """Return the stored lines and all recorded invalid versions, each with its data file."""
    versions = to_staged_versions(processed.read(with_file=True))
    for table in (warehouse.stg_sales, warehouse.invalid_versions):
        if table.exists():
            invalid_rows = table.version().read(with_file=True).where(~is_valid)
            versions = versions.unionByName(
                conform_to_schema(invalid_rows, versions.schema)
            )
    return versions


def restate_marts(warehouse: Warehouse) -> None:
    """Propagate restated lines to the fact and dimensions without waiting for the next run."""
    update_fact(warehouse)
    for name in DIMENSION_BUILDERS:
        rebuild_dimension(warehouse, name)
