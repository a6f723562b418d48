"""Replicate rows in parallel, so that large repeat counts do not skew a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from tallyhouse.session import get_shuffle_partitions


def repeat_rows(
    df: DataFrame,
    keys: Sequence[str],
    num_copies: Column,
    index_col: str,
    run_length: int = 10_000,
) -> DataFrame:
    """Repeat each row `num_copies` times, at least once, numbering copies from 1 in `index_col`.

    A key's copies are split into chunks of `run_length`, which are repartitioned before exploding.
    """
    chunk_size = lit(run_length)
    chunks_df = df.withColumn(
        "_first", explode(sequence(lit(1), num_copies, chunk_size))
    )
    # An explicit partition count stops AQE from coalescing partitions that have yet to be exploded.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    copy_indexes = sequence("_first", least(num_copies, col("_first") + chunk_size - 1))
    repartitioned_df = chunks_df.repartition(num_partitions, *keys, "_first")
    return repartitioned_df.withColumn(index_col, explode(copy_indexes)).drop("_first")
