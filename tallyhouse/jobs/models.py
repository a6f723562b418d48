"""Incrementally update staging, the processed layer and the marts from the landing table.

Each model determines its pending work from its own stored table, and every write is atomic. A run
that is interrupted at any point is therefore completed by the next one.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, unix_micros

from tallyhouse.jobs.progress import EPOCH, RunProgress
from tallyhouse.operators.dedupe import split_duplicate_candidates
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.periods import (
    Month,
    filter_above_high_watermark,
    is_in_months,
    collect_months,
)
from tallyhouse.operators.quality import filter_valid_rows
from tallyhouse.operators.schema import OnSchemaChange, conform_to_schema
from tallyhouse.plans.marts import DIMENSION_BUILDERS, fact_sales
from tallyhouse.plans.processed import (
    PROCESSED_AT,
    enrich_lines,
    processed_sales,
    select_valid_latest_versions,
    drop_negative_lines,
)
from tallyhouse.plans.staging import (
    LAYOUT_V1,
    LINE_KEY,
    STAGED_AT,
    SourceLayout,
    stg_sales,
)
from tallyhouse.scratch import materialized
from tallyhouse.sources.sinks import SOURCE_VERSION, MergeResult, merge_into
from tallyhouse.sources.tables import COMPRESSION, UNDATED, Table, TableVersion
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

MODELS = ("stg_sales", "processed_sales", "fact_sales", *DIMENSION_BUILDERS)


class StaleRunTimeError(ValueError):
    """Raised when new lines would be timestamped at or below the fact table's high watermark."""


@dataclass(frozen=True)
class RunOptions:
    """Options for a model run.

    `full_refresh` ignores existing model data and rebuilds from the entire landing table.
    `strict` fails on malformed lines and ambiguous merges instead of quarantining them.
    `drop_negative` excludes negative quantities and prices from the processed layer.
    """

    layout: SourceLayout = LAYOUT_V1
    full_refresh: bool = False
    strict: bool = False
    drop_negative: bool = False


DEFAULT_OPTIONS = RunOptions()


@dataclass(frozen=True)
class ModelRun:
    """A model's table versions before and after a run; `merge` is `None` if it was overwritten."""

    model: str
    before: TableVersion | None
    after: TableVersion
    merge: MergeResult | None

    @property
    def changed_months(self) -> set[Month | None] | None:
        """The months whose files the run replaced, or `None` (all) if it created the table."""
        return self.after.changed_since(self.before) if self.before else None


def update_staging(
    warehouse: Warehouse,
    run_time: datetime,
    options: RunOptions = DEFAULT_OPTIONS,
    *,
    landing: DataFrame | None = None,
) -> MergeResult | None:
    """Stage the landed months missing from staging and upsert them by invoice and product.

    Late-arriving rows for a staged month are ignored. Undated rows belong to no month, so each run
    restages and overwrites them. Pass `landing` for records stored outside the warehouse.
    """
    table = warehouse.stg_sales
    landing_table = warehouse.raw_sales
    stage = partial(stg_sales, run_time=run_time, layout=options.layout)
    if options.full_refresh or not table.exists():
        if landing is not None and not landing_table.lie_together(landing):
            landing = landing_table.cluster(landing)
        table.replace(
            stage(landing_table.read() if landing is None else landing), clustered=True
        )
        return None

    staged_months = table.months()
    merge = partial(
        merge_into,
        table,
        keys=LINE_KEY,
        set_aside=warehouse.ambiguous_rows,
        strict=options.strict,
    )
    if landing is None:
        missing_months = landing_table.months() - staged_months
        undated = stage(landing_table.read([UNDATED]))
        if missing_months:
            return merge(stage(landing_table.read(missing_months)), undated=undated)
        table.replace_months(undated, [UNDATED])
        return MergeResult()
    # External records cannot be partition-pruned by month, so materialize the new rows once.
    with materialized(
        stage(landing).where(~is_in_months(staged_months)), compression=COMPRESSION
    ) as new_rows:
        is_dated = isnotnull("invoice_date")
        return merge(new_rows.where(is_dated), undated=new_rows.where(~is_dated))


def update_processed(
    warehouse: Warehouse, run_time: datetime, options: RunOptions = DEFAULT_OPTIONS
) -> MergeResult | None:
    """Process the staged months missing from the processed table and upsert them.

    A month that contains only restated lines still counts as missing.
    """
    table = warehouse.processed_sales
    staging = warehouse.stg_sales.version()
    process = partial(
        lines_to_store, table, run_time=run_time, drop_negative=options.drop_negative
    )

    if options.full_refresh or not table.exists():
        rebuilt_progress = RunProgress(
            run_time, frozenset(staging.months), options.drop_negative
        )
        notes = rebuilt_progress.after_restating(
            table.version().number if table.exists() else 0, run_time
        )
        lines, clustered = process(staging.read())
        table.replace(lines, notes=notes, clustered=clustered)
        return None

    progress = RunProgress.of(table.version())
    pending_months = staging.months - (table.months() & progress.months)
    candidates = _get_candidate_versions(staging, pending_months, progress.last_run)
    if candidates is None:
        table.adopt_schema(processed_sales(staging.read(months=()), run_time).schema)
        return MergeResult()

    lines, _ = process(candidates)
    with materialized(
        lines.where(is_in_months(pending_months)), compression=COMPRESSION
    ) as batch:
        if run_time <= progress.last_run and not batch.isEmpty():
            raise StaleRunTimeError(
                f"the run time must be after the last one, {progress.last_run}"
            )
        notes = progress.after_run(run_time, pending_months, options.drop_negative)
        return merge_into(table, batch, LINE_KEY, notes=notes)


def lines_to_store(
    table: Table, staged: DataFrame, run_time: datetime, drop_negative: bool = False
) -> tuple[DataFrame, bool]:
    """Return the processed lines for the staged rows and whether they are clustered for the table.

    Rows with a unique key need no deduplication. If the input is already clustered by month, they
    stay in their partitions, and only potential duplicates are shuffled and sorted.
    """
    if clustered := table.lie_together(staged):
        duplicate_candidates, unique_rows = split_duplicate_candidates(staged, LINE_KEY)
        deduplicated = table.cluster(select_valid_latest_versions(duplicate_candidates))
        lines = enrich_lines(
            deduplicated.union(filter_valid_rows(unique_rows)), run_time
        )
    else:
        lines = processed_sales(staged, run_time)
    return (drop_negative_lines(lines) if drop_negative else lines), clustered


def _get_candidate_versions(
    staging: TableVersion, pending_months: set[Month], last_run: datetime
) -> DataFrame | None:
    """Return the staged rows needed to deduplicate the pending months.

    Returns `None` if those months have no valid rows. Deduplication spans all months, but a line
    can only be superseded by a version staged at the same time or later. Parquet statistics on the
    staging timestamp let the scan skip all older files.
    """
    if not pending_months:
        return None
    min_staged_micros = (
        filter_valid_rows(staging.read(pending_months))
        .agg(unix_micros(F.min(STAGED_AT)))
        .head()[0]
    )
    if min_staged_micros is None:
        return None
    min_staged_at = EPOCH + timedelta(microseconds=min_staged_micros)
    is_recent = col(STAGED_AT) >= lit(min_staged_at)
    if min_staged_at > last_run:
        return staging.read().where(is_recent)
    # A month whose lines were all superseded stays pending, and its old timestamp prunes few files.
    keys = staging.read(pending_months).select(*LINE_KEY).distinct()
    matching_rows = lookup_join(
        staging.read().where(is_recent), keys, LINE_KEY, "left_semi", nulls_match=True
    )
    return staging.read(collect_months(matching_rows)).where(is_recent)


def update_fact(
    warehouse: Warehouse, options: RunOptions = DEFAULT_OPTIONS
) -> MergeResult | None:
    """Upsert lines processed after the fact table's high watermark, keeping its original schema.

    Only the months written since the last update are scanned. A merge cannot delete lines, so
    after a restatement those months are overwritten instead.
    """
    table = warehouse.fact_sales
    source = warehouse.processed_sales
    processed = source.version()
    notes = {SOURCE_VERSION: processed.number}
    if options.full_refresh or not table.exists():
        table.replace(fact_sales(processed.read()), notes=notes, clustered=True)
        return None

    synced_version = table.note(SOURCE_VERSION, 0)
    if synced_version == processed.number:
        return MergeResult()
    months = processed.months | table.months()
    if synced_version:
        months = processed.changed_since(source.version(synced_version))
    facts = fact_sales(processed.read(months))
    if RunProgress.of(processed).restated >= max(synced_version, 1):
        restated = conform_to_schema(facts, table.version().schema)
        table.replace_months(
            restated, months, notes=notes, clustered=table.lie_together(restated)
        )
        return MergeResult()
    new_facts = filter_above_high_watermark(facts, table.read(), col(PROCESSED_AT))
    schema_policy = OnSchemaChange.KEEP_TARGET
    return merge_into(
        table, new_facts, LINE_KEY, on_schema_change=schema_policy, notes=notes
    )


def rebuild_dimension(warehouse: Warehouse, name: str) -> None:
    """Rebuild one dimension table from the stored processed table."""
    processed = warehouse.processed_sales.version()
    notes = {SOURCE_VERSION: processed.number}
    warehouse.table(name).replace(
        DIMENSION_BUILDERS[name](processed.read()), notes=notes
    )


def has_stale_models(warehouse: Warehouse) -> bool:
    """Return whether any model is missing a month or a change from its upstream layer."""
    versions = warehouse.versions(MODELS)
    if len(versions) < len(MODELS):
        return bool(warehouse.raw_sales.months())
    staging, processed, *marts = versions.values()
    return not warehouse.raw_sales.months() <= staging.months <= RunProgress.of(
        processed
    ).months or any(
        mart.notes.get(SOURCE_VERSION) != processed.number for mart in marts
    )


def run_models(
    warehouse: Warehouse,
    run_time: datetime,
    options: RunOptions = DEFAULT_OPTIONS,
    *,
    select: Collection[str] = MODELS,
    landing: DataFrame | None = None,
) -> list[ModelRun]:
    """Run the selected models: staging, then processed, then the marts concurrently.

    If a model fails, its downstream models do not run. Pass `landing` for records stored outside
    the warehouse.
    """
    if unknown_models := set(select) - set(MODELS):
        raise ValueError(f"there is no model {', '.join(sorted(unknown_models))}")
    layers = (
        {
            "stg_sales": partial(
                update_staging, warehouse, run_time, options, landing=landing
            )
        },
        {"processed_sales": partial(update_processed, warehouse, run_time, options)},
        {
            "fact_sales": partial(update_fact, warehouse, options),
            **{
                name: partial(rebuild_dimension, warehouse, name)
                for name in DIMENSION_BUILDERS
            },
        },
    )
    versions_before = warehouse.versions(select)
    merge_results = {}
    for layer in layers:
        steps = {name: step for name, step in layer.items() if name in select}
        merge_results |= _run_concurrently(warehouse.spark, steps)
    log.info("%s are up to date as of %s", ", ".join(merge_results), run_time)
    return [
        ModelRun(
            name,
            versions_before.get(name),
            warehouse.table(name).version(),
            merge_result,
        )
        for name, merge_result in merge_results.items()
    ]


def _run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], MergeResult | None]]
) -> dict[str, MergeResult | None]:
    """Submit the steps' Spark jobs concurrently so that small stages overlap with large ones."""
    with ThreadPoolExecutor(len(MODELS)) as pool:
        # Each thread needs its own copy of the caller's job properties.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
