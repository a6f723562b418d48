"""Compare tables by aggregates and checksums, without joining them to each other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.names import quoted
from tallyhouse.operators.joins import split_by_hash
from tallyhouse.scratch import materialize

# Number of hash buckets used to compare tables that have no key.
NUM_HASH_BUCKETS = 1024


def compare_aggregates(
    group_cols: Sequence[str], *inputs: tuple[DataFrame, Mapping[str, Column]]
) -> DataFrame:
    """Return one row per group with each input's named aggregates, 0 if the input lacks the group.

    Null keys are grouped together. Without grouping columns the result is always exactly one row.
    """
    agg_dfs = (
        df.groupBy(*group_cols).agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        for df, metrics in inputs
    )
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), agg_dfs)
    metric_cols = union_df.columns[len(group_cols) :]
    return union_df.groupBy(*group_cols).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
    )


def count_by_side(group_cols: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Count the rows per group in each named DataFrame, using a single shuffle."""
    tagged_dfs = (
        df.select(*group_cols, lit(i).alias("_side"))
        for i, df in enumerate(sides.values())
    )
    counts = (count_if(col("_side") == i).alias(name) for i, name in enumerate(sides))
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*group_cols).agg(*counts)


def prune_matching_groups(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Drop most groups that are identical in two same-schema tables, leaving other groups intact.

    Only a checksum per group is shuffled: its row count and the sum of its 64-bit row hashes.
    The probability that a checksum collision hides a differing group is about 1 in 2 ** 64.
    """
    columns = [col(quoted(name)) for name in left.columns]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    terms = (
        lit(1),
        shiftright(row_hash, 32),
        row_hash.bitwiseAND(0xFFFFFFFF) - (1 << 31),
    )
    group_hash = xxhash64(*group_cols)
    term_names = ("rows", "high", "low")
    signed_df = left.select(group_hash, *terms).union(
        right.select(group_hash, *(-term for term in terms))
    )
    differs = reduce(lambda a, b: a | b, (F.sum(name) != 0 for name in term_names))
    diff_df = (
        signed_df.toDF("hash", *term_names)
        .groupBy("hash")
        .agg(differs.alias("differs"))
    )
    mismatches = materialize(diff_df.where("differs").select("hash"))
    return (
        split_by_hash(left, group_hash, mismatches)[0],
        split_by_hash(right, group_hash, mismatches)[0],
    )


def find_unmatched_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Compute `exceptAll`, optimized for same-schema tables that are mostly identical.

    Equal rows hash to the same bucket, and only buckets whose checksums differ are shuffled.
    """
    bucket = pmod(xxhash64(*map(quoted, df.columns)), lit(NUM_HASH_BUCKETS))
    bucketed_dfs = (side.withColumn("_slice", bucket) for side in (df, other_df))
    left, right = prune_matching_groups(*bucketed_dfs, ["_slice"])
    return left.drop("_slice").exceptAll(right.drop("_slice"))
