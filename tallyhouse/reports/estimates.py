"""Approximate metrics from small, mergeable sketches that avoid sorting or rescanning the lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    trunc,
)

from tallyhouse.functions.dates import PERIOD_COLUMNS, period_columns
from tallyhouse.functions.money import money_sum
from tallyhouse.functions.sketches import distinct_sketch

# Date format of the period label for each grain.
_PERIOD_LABEL_FORMATS = {
    "MONTH": "yyyy-MM",
    "QUARTER": "yyyy-'Q'Q",
    "YEAR": "yyyy",
    "ALL": "'ALL'",
}

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def monthly_sketches(processed: DataFrame) -> DataFrame:
    """Return each month's line count and HLL sketches of its customers and orders."""
    return processed.groupBy(trunc("invoice_date", "month").alias("month_start")).agg(
        count("*").alias("line_count"),
        distinct_sketch("customer_id").alias("customers"),
        distinct_sketch("invoice_no").alias("orders"),
    )


def estimate_distinct_by_period(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers and orders by month, quarter, year and overall."""
    periods = (
        struct(
            lit(grain).alias("grain"),
            date_format("month_start", pattern).alias("period_label"),
        )
        for grain, pattern in _PERIOD_LABEL_FORMATS.items()
    )
    return (
        sketches_df.select("*", inline(array(*periods)))
        .groupBy("grain", "period_label")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
        )
    )


def order_value_percentiles(
    processed: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of invoice totals per month, without interpolation."""
    estimates = percentile_approx(
        "value", [p / 100 for p in percents], _PERCENTILE_ACCURACY
    )
    return (
        processed.groupBy("invoice_no")
        .agg(
            F.min("invoice_date").alias("ordered_at"),
            money_sum("total_amount").alias("value"),
        )
        .withColumns(period_columns(col("ordered_at")))
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count("*").alias("order_count"),
            map_from_arrays(lit(list(percents)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percentile", "amount_estimate"))
        .select(*PERIOD_COLUMNS, "percentile", "order_count", "amount_estimate")
    )
