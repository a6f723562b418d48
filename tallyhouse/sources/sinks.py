"""Incremental writes to stored tables. Each write is atomic."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    posexplode,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import lookup_join, possible_matches, split_by_keys
from tallyhouse.operators.merge import ACTION_COLUMN, Upsert
from tallyhouse.operators.schema import OnSchemaChange, conform_to_schema
from tallyhouse.sources.tables import FILE_COLUMN, UNDATED, Table, TableVersion

# Metadata key under which a derived table records the source version it was built from.
SOURCE_VERSION = "source_version"

# Delete keys are broadcast only if their estimated size is within this threshold.
MAX_BROADCAST_BYTES = 64 << 20


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match one target key and cannot be quarantined."""


@dataclass(frozen=True)
class MergeResult:
    """Counts of the target rows updated and source rows quarantined by a merge."""

    rows_updated: int = 0
    rows_set_aside: int = 0


@dataclass(frozen=True)
class DeletePlan:
    """The distinct `keys` to delete, their estimated size, and the files that contain them."""

    keys: DataFrame
    key_bytes: int
    files: Collection[str]

    @classmethod
    def of(cls, keys: DataFrame, target_df: DataFrame) -> DeletePlan:
        """Build a plan by null-safe key lookup in `target_df`, which must have `FILE_COLUMN`."""
        matched_df = lookup_join(
            target_df, keys, keys.columns, "left_semi", nulls_match=True
        )
        files = [
            file for (file,) in matched_df.select(FILE_COLUMN).distinct().collect()
        ]
        return cls(
            keys,
            keys.agg(zeroifnull(F.sum(_estimate_key_bytes(keys.columns)))).head()[0],
            files,
        )

    def write(
        self,
        table: Table,
        base_version: TableVersion,
        rows: DataFrame,
        *,
        also_dropped: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        clustered: bool = False,
    ) -> None:
        """Delete the keys and insert the rows, rewriting only the files that contain a key.

        If the keys can be broadcast, the remaining rows in those files are copied without a
        shuffle. Otherwise a Bloom filter lets most of them bypass the shuffle. The join partitions
        the rest by key, so they are reclustered by month, along with the new rows unless those are
        already `clustered`.
        """
        existing = conform_to_schema(base_version.read_parts(self.files), rows.schema)
        key_cols = self.keys.columns
        copied = None
        if self.key_bytes > max_broadcast_bytes:
            if table.lie_together(existing):
                existing, copied = split_by_keys(existing, self.keys, key_cols)
            retained = lookup_join(
                existing, self.keys, key_cols, "left_anti", nulls_match=True
            )
            if clustered:
                retained = conform_to_schema(table.cluster(retained), rows.schema)
            rows = rows.unionByName(retained)
        elif self.files:
            copied = lookup_join(
                existing, broadcast(self.keys), key_cols, "left_anti", nulls_match=True
            )
        dropped_parts = [*self.files, *also_dropped]
        table.replace_parts(
            rows,
            dropped_parts,
            carried=copied,
            base=base_version,
            notes=notes,
            clustered=clustered,
        )


def _estimate_key_bytes(keys: Sequence[str]) -> Column:
    """Estimate the size in bytes of one key in a broadcast table."""
    return octet_length(concat_ws("", *keys)).cast("long") * 2 + 32 * (len(keys) + 1)


def replace_rows_by_key(
    table: Table,
    keys: DataFrame,
    rows: DataFrame,
    notes: Mapping[str, Any] | None = None,
    *,
    clustered: bool = False,
) -> None:
    """Delete all rows matching the distinct `keys` (null-safe) and insert `rows`."""
    current = table.version()
    candidates = possible_matches(current.read(with_file=True), keys, keys.columns)
    DeletePlan.of(keys, candidates).write(
        table, current, rows, notes=notes, clustered=clustered
    )


def quarantine_rows_once(
    quarantine: Table, rows: DataFrame, target: TableVersion
) -> None:
    """Idempotently quarantine the rows rejected by a pending write to the target version.

    If that write is interrupted, the target's version does not change. The retry then replaces the
    rows from the previous attempt, so nothing is quarantined twice.
    """
    last_target_number, last_write = quarantine.note(target.path, (None, None))
    stale_parts: set[str] = set()
    if last_target_number == target.number:
        previous_parts = (
            quarantine.version(last_write - 1).parts if last_write > 1 else ()
        )
        stale_parts = set(quarantine.version(last_write).parts).difference(
            previous_parts
        )
    next_number = quarantine.version().number + 1 if quarantine.exists() else 1
    notes = {target.path: (target.number, next_number)}
    clustered = quarantine.lie_together(rows)
    quarantine.append(
        rows, widen=True, instead_of=stale_parts, notes=notes, clustered=clustered
    )


def merge_into(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    *,
    on_schema_change: OnSchemaChange = OnSchemaChange.FOLLOW_SOURCE,
    set_aside: Table | None = None,
    strict: bool = False,
    undated: DataFrame | None = None,
    notes: Mapping[str, Any] | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> MergeResult:
    """Upsert the source into a stored table.

    Matching scans only the table's key columns, and only files with an updated row are rewritten,
    so a key that moves to another month leaves no stale copy. The source is read several times;
    `materialize` it first if it is expensive to compute.

    Ambiguous source rows are quarantined in the `set_aside` table. Without one, or if `strict` is
    set, they fail the merge before anything is written. Rows passed as `undated` bypass the merge
    and replace the table's undated rows. A `merge_action` column, if present, records how each row
    was last written.
    """
    current = table.version()
    if on_schema_change is OnSchemaChange.KEEP_TARGET:
        source = conform_to_schema(source, current.schema)
    target_df = current.read(
        None if undated is None else current.months, with_file=True
    )
    upsert = Upsert.against(
        target_df, source, keys, collect_set(FILE_COLUMN).alias("files")
    )

    result, keys_updated, delete_plan = _summarize_upsert(upsert)
    if result.rows_set_aside and (strict or set_aside is None):
        raise AmbiguousMergeError(
            f"{result.rows_set_aside} source rows compete for stored keys of {table.path}"
        )

    # If every match is one-to-one and there is no action column to set, write the source as is.
    rows = source
    clustered = table.lie_together(source)
    if (
        result.rows_set_aside
        or result.rows_updated > keys_updated
        or ACTION_COLUMN in source.columns
    ):
        if clustered:
            upsert, unmatched_df = upsert.split()
            merged_df = table.cluster(upsert.written()).select(*source.columns)
            rows = unmatched_df.select(*source.columns).union(merged_df)
        else:
            rows = upsert.written().select(*source.columns)
    if result.rows_set_aside:
        quarantine_rows_once(set_aside, upsert.ambiguous(), current)
    if undated is not None:
        rows = rows.unionByName(conform_to_schema(undated, source.schema))
    delete_plan.write(
        table,
        current,
        rows,
        also_dropped=() if undated is None else current.parts_of([UNDATED]),
        notes=notes,
        max_broadcast_bytes=max_broadcast_bytes,
        clustered=clustered,
    )
    return result


def _summarize_upsert(upsert: Upsert) -> tuple[MergeResult, int, DeletePlan]:
    """Return the merge counts, the number of updated keys, and a plan to delete their old rows."""
    is_unique = col("source_rows") == 1

    def sum_once_per_key(value: Column, condition: Column) -> Column:
        return zeroifnull(F.sum(when((col("position") == 0) & condition, value)))

    file_stats = (
        upsert.matches.select("*", posexplode("files").alias("position", "file"))
        .groupBy("file")
        .agg(
            bool_or(is_unique).alias("overwritten"),
            sum_once_per_key(lit(1), is_unique).alias("keys"),
            sum_once_per_key(_estimate_key_bytes(upsert.keys), is_unique).alias(
                "key_bytes"
            ),
            sum_once_per_key(col("target_rows"), is_unique).alias("updated"),
            sum_once_per_key(col("source_rows"), ~is_unique).alias("set_aside"),
        )
        .collect()
    )
    keys_updated, key_bytes, rows_updated, rows_quarantined = (
        sum(row[name] for row in file_stats)
        for name in ("keys", "key_bytes", "updated", "set_aside")
    )
    files = [row.file for row in file_stats if row.overwritten]
    delete_plan = DeletePlan(
        upsert.matches.where(is_unique).select(*upsert.keys), key_bytes, files
    )
    return MergeResult(rows_updated, rows_quarantined), keys_updated, delete_plan


def build_incrementally(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    incremental_filter: Callable[[DataFrame, DataFrame], DataFrame],
    **merge_options: Any,
) -> MergeResult | None:
    """Maintain a custom incremental model: a full load at first, then a merge of new rows only.

    `incremental_filter`, such as `new_periods`, takes the incoming and existing rows and returns
    the rows to merge.
    """
    if not table.exists():
        table.replace(rows)
        return None
    return merge_into(
        table, incremental_filter(rows, table.read()), keys, **merge_options
    )


def refresh_changed_months(
    source: Table, target: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Incrementally refresh a table whose months are each derived from the same source month.

    Only the months that changed since the last refresh are read and recomputed. The source version
    is committed with the derived rows, so an interrupted refresh is safe to retry.
    """
    current = source.version()
    last_synced = target.note(SOURCE_VERSION)
    notes = {SOURCE_VERSION: current.number}
    if last_synced is None:
        target.replace(transform(current.read()), notes=notes)
    elif last_synced != current.number:
        changed_months = current.changed_since(source.version(last_synced))
        target.replace_months(
            transform(current.read(changed_months)), changed_months, notes=notes
        )


def refresh_changed_dates(
    source: Table, target: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Like `refresh_changed_months`, but recompute only the dates in added or removed files."""
    current = source.version()
    last_synced = target.note(SOURCE_VERSION)
    if last_synced in (None, current.number):
        refresh_changed_months(source, target, transform)
        return
    previous = source.version(last_synced)
    added_df = current.read_parts(source.parts_without(current.parts, previous.parts))
    removed_df = previous.read_parts(
        source.parts_without(previous.parts, current.parts)
    )
    source_day, target_day = (
        unix_date(t.dated_by().cast("date")) for t in (source, target)
    )
    days_df = (
        added_df.select(source_day)
        .union(removed_df.select(source_day))
        .dropna()
        .distinct()
    )
    changed_days = [day for (day,) in days_df.collect()]

    months = current.changed_since(previous)
    recomputed_df = transform(
        current.read(months).where(source_day.isin(changed_days) | source_day.isNull())
    )
    unchanged_df = target.read(months).where(
        target_day.isNotNull() & ~target_day.isin(changed_days)
    )
    notes = {SOURCE_VERSION: current.number}
    target.replace_months(recomputed_df.unionByName(unchanged_df), months, notes=notes)
