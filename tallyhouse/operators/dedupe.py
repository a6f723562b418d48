"""Deduplicate rows by key. Null keys compare equal throughout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    broadcast,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import possible_matches, split_by_hash
from tallyhouse.scratch import materialize

# Approximate number of key hashes per bucket when searching for duplicates.
HASHES_PER_BUCKET = 20_000


@dataclass(frozen=True)
class DedupeOrder:
    """Deduplication order: `latest` timestamp descending, then the `ties` tiebreakers ascending.

    Nulls always sort last. If `ties` covers all remaining columns, the result is deterministic
    regardless of input order and partitioning.
    """

    latest: str
    ties: Sequence[Column | str] = ()

    def sort_order(self) -> list[Column]:
        """Return the sort expressions that rank the row to keep first."""
        return [desc_nulls_last(self.latest), *map(asc_nulls_last, self.ties)]

    def sort_key(self) -> Column:
        """Return a struct that is smallest for the row to keep."""
        sort_cols = [-unix_micros(self.latest), *self.ties]
        return struct(*(field for col in sort_cols for field in (isnull(col), col)))


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: DedupeOrder) -> DataFrame:
    """Return the latest row for each key, according to `order`.

    Spark also applies the rank limit before the shuffle, so each input partition emits only
    one row per key, however skewed the key is.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order.sort_order()))
    return df.withColumn("_place", row_num).where(F.col("_place") == 1).drop("_place")


def dedupe_and_count(
    df: DataFrame, keys: Sequence[str], order: DedupeOrder
) -> DataFrame:
    """Deduplicate like `dedupe_latest` and add each key's row count as `version_count`."""
    latest_row = min_by(struct(*df.columns), order.sort_key())
    return (
        df.groupBy(*keys)
        .agg(latest_row.alias("winner"), count("*").alias("version_count"))
        .select("winner.*", "version_count")
    )


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, possibly with false positives.

    Duplicates are usually rare. Finding them shuffles only the key columns and lets most rows
    skip downstream processing.
    """
    duplicate_keys = materialize(
        df.groupBy(*keys).count().where("count > 1").drop("count")
    )
    return possible_matches(df, duplicate_keys, keys)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows whose key is definitely unique.

    Each key is hashed to a bucket and a 4-byte fingerprint. Only fingerprints are shuffled, never
    the rows themselves. The bucket count scales with the row count, which keeps collisions rare.
    """
    key_hash = xxhash64(*keys)
    bucket = pmod(key_hash, lit(df.count() // HASHES_PER_BUCKET + 1))
    fingerprint = shiftright(key_hash, 32).cast("int")
    duplicates = _find_duplicate_fingerprints(
        df.select(bucket.alias("bucket"), fingerprint.alias("mark"))
    )
    hashes = materialize(duplicates.select(xxhash64("bucket", "mark").alias("hash")))
    return split_by_hash(df, xxhash64(bucket, fingerprint), hashes)


def _find_duplicate_fingerprints(df: DataFrame) -> DataFrame:
    """Return the pairs of `bucket` and fingerprint (`mark`) that occur more than once.

    Each partition shuffles a bucket's fingerprints as one array. A hot key would make that array
    grow without bound, so skewed buckets are counted with map-side aggregation instead.
    """
    bucket_sizes = df.groupBy("bucket").count()
    skewed_buckets = broadcast(
        bucket_sizes.where(F.col("count") > 2 * HASHES_PER_BUCKET).drop("count")
    )
    skewed_counts = (
        df.join(skewed_buckets, "bucket", "left_semi").groupBy("bucket", "mark").count()
    )
    duplicates = F.filter("marks", lambda x, i: x == get("marks", i - 1))
    return (
        df.join(skewed_buckets, "bucket", "left_anti")
        .groupBy("bucket")
        .agg(sort_array(collect_list("mark")).alias("marks"))
        .select("bucket", explode(array_distinct(duplicates)).alias("mark"))
        .union(skewed_counts.where("count > 1").drop("count"))
    )


def find_superseded_rows(
    df: DataFrame, keys: Sequence[str], order: DedupeOrder
) -> DataFrame:
    """Return the rows that `dedupe_latest` drops, including exact duplicates of a kept row.

    Rows are ranked within their input partition first, and only each partition's top row per key
    is ranked globally, so the superseded rows of a hot key stay spread over many tasks.
    """
    sort_cols = order.sort_order()
    row_num = row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*sort_cols))
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(row_num > 1, F.col("_heat")))
        .withColumn("_lost", isnotnull("_heat") | (row_num > 1))
        .where("_lost")
        .drop("_heat", "_lost")
    )
