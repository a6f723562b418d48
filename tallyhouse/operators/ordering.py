"""Running totals, ranks and exact percentiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id, when, zeroifnull

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Add each weight's inclusive cumulative sum `running_<name>` and group sum `total_<name>`.

    `order_by` must be unique within a group; a weight of 1 then gives the rank. Rows are
    range-partitioned evenly, regardless of group size. Each partition is summed independently and
    offset by the preceding partitions' totals, which needs one row per partition and group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    prior_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(weight).alias(f"_{name}") for name, weight in weights.items()))
        .select(
            *range_keys,
            *(
                zeroifnull(F.sum(f"_{name}").over(prior_window)).alias(f"_{name}")
                for name in weights
            ),
            *(
                F.sum(f"_{name}").over(full_window).alias(f"total_{name}")
                for name in weights
            ),
        )
    )

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"_{name}") + F.sum(weight).over(running_window)
        for name, weight in weights.items()
    }
    joined_df = lookup_join(
        partitioned_df, offsets_df, range_keys, "inner", nulls_match=True
    )
    return joined_df.withColumns(running_totals).drop(*(f"_{name}" for name in weights))


def compute_exact_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's `value_count` n and its nearest-rank percentiles.

    Percentile p is the value at rank ceil(p * n / 100). The histogram must have one row per
    group and non-null value, with its `count`.
    """
    cumulative_df = add_running_totals(
        histogram, group_cols, [value_col], {"count": col("count")}
    )
    return cumulative_df.groupBy(*group_cols).agg(
        F.max("total_count").alias("value_count"),
        *(
            F.min(
                when(
                    100 * col("running_count") >= percentile * col("total_count"),
                    col(value_col),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies a small limit before the shuffle, so large groups are pruned map-side.
    """
    row_num = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_num).where(col(rank_col) <= limit)
