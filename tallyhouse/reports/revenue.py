"""Revenue by invoice, day and month. Every report includes returned and negative lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    first,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.dates import PERIOD_COLUMNS, month_index
from tallyhouse.functions.money import exact_sum, money_sum
from tallyhouse.plans.marts import with_date_key

_AMOUNT_COLUMNS = ("gross_amount", "net_amount", "total_amount")

# The columns of the processed lines that `invoice_totals` reads.
INVOICE_INPUT_COLUMNS = (
    "invoice_no",
    "invoice_date",
    "customer_id",
    "is_returned",
    "quantity",
    *_AMOUNT_COLUMNS,
)


def invoice_totals(processed: DataFrame) -> DataFrame:
    """Aggregate lines by invoice. `unpriced_lines` counts the null amounts omitted from the total."""
    return processed.groupBy("invoice_no").agg(
        F.min("invoice_date").alias("invoice_date"),
        F.min("customer_id").alias("customer_id"),
        count("*").alias("line_count"),
        count_if("is_returned").alias("returned_lines"),
        count_if(isnull("total_amount")).alias("unpriced_lines"),
        F.sum("quantity").alias("units"),
        *(money_sum(name, owner="invoice_no").alias(name) for name in _AMOUNT_COLUMNS),
    )


def daily_revenue(processed: DataFrame) -> DataFrame:
    """Compute line count, revenue and returned revenue for each date and channel with sales."""
    return (
        with_date_key(processed)
        .groupBy("date_key", "sales_channel")
        .agg(
            count("*").alias("line_count"),
            money_sum("net_amount").alias("revenue"),
            money_sum("net_amount", only=col("is_returned")).alias("returned_revenue"),
        )
    )


def daily_revenue_rolling(processed: DataFrame) -> DataFrame:
    """Compute daily revenue per channel with rolling 7-day and 28-day totals.

    Missing dates between a channel's first and last sale are zero-filled. The windows run over
    daily totals, so each partition holds one row per date regardless of the channel's volume.
    """
    daily_df = (
        with_date_key(processed)
        .groupBy("sales_channel", col("date_key").alias("traded_on"))
        .agg(count("*").alias("line_count"), exact_sum("net_amount").alias("revenue"))
    )
    channel_window = Window.partitionBy("sales_channel")
    day_before_next_sale = date_sub(
        lead("traded_on").over(channel_window.orderBy("traded_on")), 1
    )
    date_spine_df = daily_df.withColumn(
        "until", coalesce(day_before_next_sale, "traded_on")
    ).withColumn("date_key", explode(sequence("traded_on", "until")))

    def zero_fill(col_name: str) -> Column:
        return when(col("date_key") == col("traded_on"), col(col_name)).otherwise(0)

    def rolling_revenue(days: int) -> Column:
        frame = channel_window.orderBy("date_key").rowsBetween(1 - days, 0)
        return (
            F.sum(zero_fill("revenue"))
            .over(frame)
            .cast("double")
            .alias(f"revenue_{days}d")
        )

    return date_spine_df.select(
        "sales_channel",
        "date_key",
        zero_fill("line_count").alias("line_count"),
        zero_fill("revenue").cast("double").alias("revenue"),
        rolling_revenue(7),
        rolling_revenue(28),
    )


def monthly_revenue_growth(processed: DataFrame) -> DataFrame:
    """Compute monthly orders, customers and revenue, with year-to-date revenue and growth rates.

    Growth is measured against exactly one month and one year earlier, and is null where that
    month is missing or had no revenue.
    """
    # Explode each month's metrics by lags of 0, 1 and 12 months so the comparison periods can be
    # grouped together. This scans the lines once, whereas self-joins would scan them three times.
    monthly_df = (
        processed.groupBy(*PERIOD_COLUMNS)
        .agg(
            count_distinct("invoice_no").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            exact_sum("net_amount").alias("revenue"),
            money_sum("net_amount", only=col("is_guest_customer")).alias(
                "guest_revenue"
            ),
        )
        .select(struct("*").alias("figures"), explode(lit([0, 1, 12])).alias("lag"))
    )
    target_month = month_index(
        *(col(f"figures.{name}") for name in PERIOD_COLUMNS)
    ) + col("lag")

    def metrics_at_lag(lag: int) -> Column:
        return first(when(col("lag") == lag, col("figures")), ignorenulls=True)

    def growth_rate(prior_period: str) -> Column:
        prior_revenue = col(f"{prior_period}.revenue")
        return try_divide(
            (col("revenue") - prior_revenue).cast("double"),
            prior_revenue.cast("double"),
        )

    ytd_window = Window.partitionBy("invoice_year").orderBy("invoice_month")
    return (
        monthly_df.groupBy(target_month)
        .agg(
            metrics_at_lag(0).alias("own"),
            metrics_at_lag(1).alias("last_month"),
            metrics_at_lag(12).alias("last_year"),
        )
        .where(isnotnull("own"))
        .select("own.*", "last_month", "last_year")
        .select(
            *PERIOD_COLUMNS,
            "order_count",
            "customer_count",
            col("revenue").cast("double"),
            "guest_revenue",
            F.sum("revenue").over(ytd_window).cast("double").alias("ytd_revenue"),
            growth_rate("last_month").alias("month_growth"),
            growth_rate("last_year").alias("year_growth"),
        )
    )
