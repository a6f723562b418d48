"""Lightweight data profiling for exports and tables, for use before and after a load."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    spark_partition_id,
    struct,
    trim,
    trunc,
    when,
)

from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.sources.export import NO_DATE, is_malformed

_SKETCHES_PER_PARTITION = 512


def dataset_profile(parsed_df: DataFrame) -> DataFrame:
    """Summarize an export in one row: record and malformed counts, date range and month count."""
    valid_timestamp = when(isnull("reason"), col("invoicedate"))
    return parsed_df.agg(
        count_if(~is_malformed()).alias("row_count"),
        count_if(col("reason") == NO_DATE).alias("undated_rows"),
        count_if(is_malformed()).alias("malformed_lines"),
        F.min(valid_timestamp).alias("first_invoice_date"),
        F.max(valid_timestamp).alias("last_invoice_date"),
        count_distinct(trunc(valid_timestamp, "month")).alias("month_count"),
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute exact null and blank counts and approximate distinct counts per column in one scan.

    Per-partition sketches are merged in two stages so that no single task receives them all.
    """
    blank_conditions = {
        name: trim(name) == "" for name, dtype in rows.dtypes if dtype == "string"
    }
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(blank_conditions.get(name, lit(False))).alias("blank_count"),
            distinct_sketch(name).alias("sketch"),
        )
        for name in rows.columns
    )
    profile_agg = array(*profiles).alias("profiles")
    bucketed_df = rows.withColumn(
        "_group", floor(spark_partition_id() / _SKETCHES_PER_PARTITION)
    )
    # Union with a zero-row aggregate so that an empty table still reports zero counts.
    partial_df = (
        bucketed_df.groupBy("_group")
        .agg(profile_agg)
        .drop("_group")
        .union(rows.limit(0).agg(profile_agg))
    )
    return (
        partial_df.select(inline("profiles"))
        .groupBy("column_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "null_count", "blank_count")
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def hot_keys(
    rows: DataFrame,
    columns: Sequence[str] = ("customerid", "stockcode"),
    one_in: int = 100,
) -> DataFrame:
    """Return the column values that occur in at least 1/`one_in` of the rows, with their counts.

    A fixed-size Misra-Gries summary finds candidates with no false negatives. A second scan
    counts only those candidates, so shuffle size does not grow with column cardinality.
    """
    frequent_items = rows.freqItems(list(columns), 0.5 / one_in).head()
    # freqItems treats every NaN as a distinct value, so add NaN as a candidate explicitly.
    nan_candidates = {
        name: [math.nan] if dtype == "double" else [] for name, dtype in rows.dtypes
    }
    candidates = (
        when(
            col(name).isin(
                [value for value in values if value is not None] + nan_candidates[name]
            ),
            struct(
                lit(name).alias("key_column"),
                *(
                    when(lit(other == name), col(other)).alias(other)
                    for other in columns
                ),
            ),
        )
        for name, values in zip(columns, frequent_items)
    )
    return (
        rows.select(inline(array_compact(array(*candidates))))
        .groupBy("key_column", *columns)
        .agg(count("*").alias("row_estimate"))
        .withColumn("table_rows", rows.agg(count("*")).scalar())
        .where(col("row_estimate") * one_in >= col("table_rows"))
    )
