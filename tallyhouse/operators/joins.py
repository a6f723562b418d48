"""Joins and join prefilters that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    last,
    left,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    to_date,
    xxhash64,
)

from tallyhouse.functions.names import quoted
from tallyhouse.operators.clean import drop_null_keys
from tallyhouse.scratch import materialize

# Maximum number of keys to broadcast, as 64-bit hashes.
MAX_BROADCAST_KEYS = 4_000_000

# Maximum size of a broadcast Bloom filter in 64-bit words, regardless of the number of keys.
MAX_FILTER_WORDS = 2_000_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Many-to-one join to a lookup table that has at most one row per join key.

    No broadcast is forced: Spark broadcasts the lookup table if it is under the size threshold,
    and otherwise splits skewed partitions over many tasks. Skew join optimization applies only
    when both sides read directly from a shuffle, which is not true of a plain join to a freshly
    aggregated table. The null-safe comparison forces that shuffle on the lookup side.
    """
    if not nulls_match:
        lookup_df = drop_null_keys(lookup_df, keys)
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(key_aliases[key])}" for key in keys
    )
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*key_aliases.values())
    )


def possible_matches(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return all rows whose key is in `wanted`, possibly with false positives, without a shuffle.

    Use this to prefilter a large table before an exact step. The min/max range of the first key
    column is pushed down to the scan, which skips most of a history with sequential keys. Rows are
    then semi-joined on the key hashes. If there are too many to broadcast, the longest prefixes of
    the first column that fit the limit are used instead, so an old outlier key matches only nearby
    keys. Null keys compare equal.
    """
    dtypes = dict(rows.dtypes)
    # Equal values hash equally only if they have the same data type.
    wanted = wanted.select(*(col(key).try_cast(dtypes[key]) for key in keys))
    first_key = col(keys[0])
    key_type = dtypes[keys[0]]
    # Collect the bounds as bytes, because decoding would corrupt strings that are not valid UTF-8.
    bound_exprs = (
        agg_fn(first_key).cast("string").cast("binary") for agg_fn in (F.min, F.max)
    )
    key_count, *bounds = wanted.agg(count("*"), *bound_exprs).head()
    supports_range = key_type in ("string", "int", "bigint")
    if supports_range:
        in_range = first_key.between(
            *(lit(bound).cast("string").cast(key_type) for bound in bounds)
        )
        rows = rows.where(in_range | first_key.isNull())

    def filter_by_hash(hashes: DataFrame, row_hash: Column) -> DataFrame:
        return rows.join(
            broadcast(hashes.toDF("_wanted")), row_hash == col("_wanted"), "left_semi"
        )

    if key_count <= max_broadcast:
        return filter_by_hash(wanted.select(xxhash64(*keys)), xxhash64(*keys))
    for suffix_length in (2, 4, 8) if supports_range else ():
        key_str = first_key.cast("string")
        prefix_hash = xxhash64(left(key_str, length(key_str) - suffix_length))
        prefixes = materialize(wanted.select(prefix_hash.alias("range")).distinct())
        if prefixes.count() <= max_broadcast:
            return filter_by_hash(prefixes, prefix_hash)
    return rows


def split_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in `wanted` and the rest. Null keys compare equal."""
    # Equal values hash equally only if they have the same data type.
    if rows.select(*keys).dtypes != wanted.select(*keys).dtypes:
        return rows, rows.limit(0)
    return split_by_hash(rows, xxhash64(*keys), wanted.select(xxhash64(*keys)))


def split_by_hash(
    rows: DataFrame,
    row_hash: Column,
    hashes: DataFrame,
    max_words: int = MAX_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose 64-bit `row_hash` may be in `hashes` and definite non-matches.

    Each row lands in exactly one output, and none is shuffled. The hashes are broadcast as a
    size-capped Bloom filter; the fuller it gets, the more false positives the first output has.
    """
    num_words = min(hashes.count() + 1024, max_words)

    def word_index(value: Column) -> Column:
        return pmod(shiftright(value, 24), lit(num_words))

    def bitmask(value: Column) -> Column:
        positions = (
            shiftright(value, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12, 18)
        )
        a, b, c, d = (
            call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
        )
        return a.bitwiseOR(b).bitwiseOR(c).bitwiseOR(d)

    hash_col = col("hash")
    by_word = hashes.toDF("hash").groupBy(word_index(hash_col).alias("_word"))
    bloom_filter = broadcast(by_word.agg(bit_or(bitmask(hash_col)).alias("_bits")))
    may_match = (word_index(row_hash) == col("_word")) & (
        col("_bits").bitwiseAND(bitmask(row_hash)) == bitmask(row_hash)
    )
    return rows.join(bloom_filter, may_match, "left_semi"), rows.join(
        bloom_filter, may_match, "left_anti"
    )


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """As-of join each probe row to the latest event with the same key at or before its timestamp.

    The event is added as the struct `output_col`: its timestamp followed by its other columns,
    which also break ties in descending order. It is null if no event matches or a key is null.

    To limit skew, no task processes all events of a key. Events are reduced to one per timestamp,
    each day is scanned independently, and only one event per day is forward-filled across days.
    """
    payload_cols = [
        column for column in events.columns if column not in (*keys, time_col)
    ]
    event_rows = events.select(
        *keys, time_col, struct(time_col, *payload_cols).alias("_event")
    )
    probe_rows = probes.select(*keys, time_col, lit(True).alias("_asked"))
    timeline = materialize(
        drop_null_keys(
            event_rows.unionByName(probe_rows, allowMissingColumns=True),
            [*keys, time_col],
        )
        .groupBy(*keys, time_col)
        .agg(F.max("_event").alias("_event"), bool_or("_asked").alias("_asked"))
        .withColumn("_day", to_date(time_col))
    )

    same_day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    same_day_df = (
        timeline.withColumn(
            "_today", last("_event", ignorenulls=True).over(same_day_window)
        )
        .where("_asked")
        .select(*keys, time_col, "_day", "_today")
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_days_df = (
        timeline.groupBy(*keys, "_day")
        .agg(F.max("_event").alias("_event"), bool_or("_asked").alias("_asked"))
        .withColumn(
            "_earlier", last("_event", ignorenulls=True).over(prior_days_window)
        )
        .where("_asked")
        .select(*keys, "_day", "_earlier")
    )
    matches_df = same_day_df.join(prior_days_df, [*keys, "_day"]).select(
        *keys, time_col, coalesce("_today", "_earlier").alias(output_col)
    )
    return lookup_join(probes, matches_df, [*keys, time_col])
