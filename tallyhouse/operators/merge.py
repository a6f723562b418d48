"""Upserts by business key, implemented with joins.

A key that contains a null never matches. Every target row whose key has exactly one source row
is updated from that row, so duplicates in the target are preserved. All unmatched source rows are
inserted. Multiple source rows for one target key are ambiguous: they are rejected and the target
rows are left unchanged. Rows are never deleted.

Every operation starts from `match_keys`, which reads only the key columns. Matches are usually
few, so once their size is known the full rows can be classified without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from tallyhouse.operators.clean import drop_null_keys
from tallyhouse.operators.compare import compare_aggregates
from tallyhouse.operators.joins import (
    MAX_BROADCAST_KEYS,
    lookup_join,
    possible_matches,
    split_by_keys,
)
from tallyhouse.operators.repeat import repeat_rows
from tallyhouse.scratch import materialize, materialized

ACTION_COLUMN = "merge_action"
KEPT = "KEPT"
UPDATED = "UPDATED"
INSERTED = "INSERTED"

# Up to this many source keys, shuffling them all is cheaper than another scan of the target.
MAX_UNFILTERED_KEYS = 100_000


def match_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str], *target_aggs: Column
) -> DataFrame:
    """Return the keys present on both sides, with their `target_rows` and `source_rows` counts.

    `target_aggs` adds aggregates over the other columns of each key's target rows. The sides are
    unioned and aggregated rather than joined, so hot keys are counted map-side.
    """
    source_keys = source.select(*keys, lit(True).alias("_offered"))
    union_df = target.unionByName(source_keys, allowMissingColumns=True)
    target_count = count_if(isnull("_offered"))
    source_count = count("_offered")
    return (
        drop_null_keys(union_df, keys)
        .groupBy(*keys)
        .agg(
            target_count.alias("target_rows"),
            source_count.alias("source_rows"),
            *target_aggs,
        )
        .where("target_rows > 0 AND source_rows > 0")
    )


@dataclass(frozen=True)
class Upsert:
    """A source DataFrame whose keys have been matched against a target by `match_keys`."""

    source: DataFrame
    keys: Sequence[str]
    matches: DataFrame

    @classmethod
    def against(
        cls,
        target: DataFrame,
        source: DataFrame,
        keys: Sequence[str],
        *target_aggs: Column,
    ) -> Upsert:
        """Match the keys eagerly, filtering out rows that cannot match before the shuffle."""

        def build_upsert(target_df: DataFrame, source_df: DataFrame) -> Upsert:
            return cls(
                source,
                keys,
                materialize(match_keys(target_df, source_df, keys, *target_aggs)),
            )

        source_count = source.count()
        target_candidates = possible_matches(target, source, keys, MAX_BROADCAST_KEYS)
        # Above the broadcast limit the prefilter uses only key ranges, which also match the
        # neighbours of every old key. Narrow the candidates with a Bloom filter.
        if source_count > MAX_BROADCAST_KEYS:
            target_candidates, _ = split_by_keys(target_candidates, source, keys)
        if source_count <= MAX_UNFILTERED_KEYS:
            return build_upsert(target_candidates, source)
        with materialized(target_candidates.select(*keys)) as target_keys:
            source_candidates, _ = split_by_keys(source, target_keys, keys)
            return build_upsert(target_candidates, source_candidates)

    def split(self) -> tuple[Upsert, DataFrame]:
        """Split into an upsert of the source rows that may match and the rest, tagged as inserts.

        Those inserts need no join against the matches, however many there are.
        """
        candidates, new_rows = split_by_keys(self.source, self.matches, self.keys)
        return Upsert(candidates, self.keys, self.matches), new_rows.withColumn(
            ACTION_COLUMN, lit(INSERTED)
        )

    def _by_keys(self, df: DataFrame, condition: str, how: str) -> DataFrame:
        return lookup_join(
            df, self.matches.where(condition).select(*self.keys), self.keys, how
        )

    def inserts(self) -> DataFrame:
        """Return the source rows that match no target row."""
        return self._by_keys(self.source, "source_rows > 0", "left_anti")

    def updates(self) -> DataFrame:
        """Return the source rows that update target rows, one per key."""
        return self._by_keys(self.source, "source_rows = 1", "left_semi")

    def ambiguous(self) -> DataFrame:
        """Return the source rows that share a matched key with another source row."""
        return self._by_keys(self.source, "source_rows > 1", "left_semi")

    def written(self) -> DataFrame:
        """Return the inserted rows and the new values of all updated rows, with `merge_action`."""
        update_keys = self.matches.where("source_rows = 1").select(
            *self.keys, "target_rows"
        )
        source_updates = lookup_join(self.source, update_keys, self.keys, "inner")
        updated = repeat_rows(source_updates, self.keys, col("target_rows"), "_copy")
        inserted = self.inserts().withColumn(ACTION_COLUMN, lit(INSERTED))
        return inserted.union(
            updated.withColumn(ACTION_COLUMN, lit(UPDATED)).select(*inserted.columns)
        )


def count_merge_actions(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a single row counting the inserted, updated, changed, kept and rejected rows."""
    upsert = Upsert.against(target, source, keys)
    row_struct = struct(*target.columns)
    updates_df = upsert.updates().select(*keys, row_struct.alias("_incoming"))
    joined_df = lookup_join(
        possible_matches(target, upsert.matches, keys), updates_df, keys, "inner"
    )
    row_count = count("*")
    source_count = col("source_rows")
    return compare_aggregates(
        (),
        (target, {"stored": row_count}),
        (source, {"offered": row_count}),
        (
            joined_df,
            {"updated": row_count, "changed": count_if(row_struct != col("_incoming"))},
        ),
        (
            upsert.matches,
            {
                "matched": F.sum(source_count),
                "tied": F.sum(when(source_count > 1, source_count)),
            },
        ),
    ).selectExpr(
        "offered - matched AS rows_inserted",
        "updated AS rows_updated",
        "changed AS rows_changed",
        "stored - updated AS rows_kept",
        "tied AS rows_set_aside",
        "stored + offered - matched AS rows_after",
    )


def find_merge_conflicts(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ambiguous keys with row counts per side and their distinct `source_versions`.

    A single version means the source rows are exact duplicates. An empty result means a strict
    merge would succeed.
    """
    upsert = Upsert.against(target, source, keys)
    distinct_counts = upsert.ambiguous().distinct().groupBy(*keys).count()
    version_counts = distinct_counts.withColumnRenamed("count", "source_versions")
    return upsert.matches.join(version_counts, list(keys))
