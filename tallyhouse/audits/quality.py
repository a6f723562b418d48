"""Audits of how data quality rules, lenient casts and deduplication affect the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import PERIOD_COLUMNS, month_index, utc_date
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.clean import try_convert, drop_null_keys
from tallyhouse.operators.dedupe import find_duplicate_candidates, find_superseded_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import compute_exact_percentiles
from tallyhouse.operators.quality import (
    QUALITY_FLAG_COLUMN,
    VALID,
    broken_rules,
    is_valid,
)
from tallyhouse.plans.processed import build_version_precedence
from tallyhouse.plans.staging import LINE_KEY, SALES_QUALITY_RULES, STAGED_AT
from tallyhouse.sources.schemas import LANDING_NUMERIC_TYPES, invoice_time


def quality_by_month(staged: DataFrame) -> DataFrame:
    """Return each quality flag's row count and share per month; undated rows form one group."""
    counts_df = staged.groupBy(*PERIOD_COLUMNS, QUALITY_FLAG_COLUMN).agg(
        count("*").alias("row_count")
    )
    month_total = F.sum("row_count").over(Window.partitionBy(*PERIOD_COLUMNS))
    return counts_df.withColumn("share", col("row_count") / month_total)


def daily_quality(staged: DataFrame, alert_threshold: float = 0.1) -> DataFrame:
    """Return the invalid row share, most frequent flag and alert status per UTC arrival date.

    Uses a single aggregation, so it also works on streaming DataFrames.
    """
    flag_counts = (
        count_if(col(QUALITY_FLAG_COLUMN) == flag).alias(flag)
        for flag in SALES_QUALITY_RULES
    )
    daily_df = staged.groupBy(utc_date(col(STAGED_AT)).alias("landed_date")).agg(
        count("*").alias("row_count"),
        count_if(~is_valid()).alias("invalid_rows"),
        *flag_counts,
    )
    most_frequent = least(
        *(
            struct((-col(flag)).alias("rank"), lit(flag).alias("flag"))
            for flag in SALES_QUALITY_RULES
        )
    )
    invalid_share = col("invalid_rows") / col("row_count")
    return daily_df.select(
        "landed_date",
        "row_count",
        "invalid_rows",
        invalid_share.alias("invalid_share"),
        when(col("invalid_rows") > 0, most_frequent["flag"]).alias("top_flag"),
        (invalid_share > alert_threshold).alias("alert"),
    )


def rule_overlap(staged: DataFrame) -> DataFrame:
    """Count rows per combination of failed rules, exposing failures that a single flag hides."""
    combinations_df = staged.groupBy(
        broken_rules(SALES_QUALITY_RULES).alias("labels"), QUALITY_FLAG_COLUMN
    ).count()
    return combinations_df.select(
        when(is_valid(), VALID)
        .otherwise(array_join("labels", "+"))
        .alias("broken_rules"),
        array_size("labels").alias("rule_count"),
        QUALITY_FLAG_COLUMN,
        col("count").alias("row_count"),
    )


def cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count rows per column and raw string value that casting would silently turn into null."""
    casts = {
        name: try_convert(col(name), "string", dtype)
        for name, dtype in LANDING_NUMERIC_TYPES.items()
    }
    casts["invoicedate"] = invoice_time()
    failures = (
        when(value.isNull(), col(name)).alias(name) for name, value in casts.items()
    )
    return (
        raw_df.select(*failures)
        .unpivot([], None, "column_name", "raw_value")
        .where(isnotnull("raw_value"))
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )


def dropped_rows(staged: DataFrame) -> DataFrame:
    """Return staged rows dropped in processing, with their flag or `DUPLICATE` as the reason."""
    candidates_df = find_duplicate_candidates(staged, LINE_KEY)
    duplicates_df = find_superseded_rows(
        candidates_df, LINE_KEY, build_version_precedence(staged)
    ).where(is_valid())
    reason = when(is_valid(), "DUPLICATE").otherwise(col(QUALITY_FLAG_COLUMN))
    return (
        staged.where(~is_valid())
        .unionByName(duplicates_df)
        .withColumn("drop_reason", reason)
    )


def duplicate_key_audit(staged: DataFrame) -> DataFrame:
    """Classify each duplicate key as exact copies, conflicting versions or cross-month versions."""
    versions_df = (
        find_duplicate_candidates(staged, LINE_KEY).groupBy(*staged.columns).count()
    )
    key_stats_df = versions_df.groupBy(*LINE_KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        F.sum(when(is_valid(), col("count")).otherwise(0)).alias("valid_rows"),
        count_distinct(month_index(*map(col, PERIOD_COLUMNS))).alias("month_count"),
    )
    duplicate_type = (
        when(col("month_count") > 1, "ACROSS_MONTHS")
        .when(col("version_count") > 1, "CONFLICT")
        .otherwise("COPY")
    )
    return key_stats_df.where("row_count > 1").withColumn("kind", duplicate_type)


def price_outliers(
    processed: DataFrame, factor: float = 5.0, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than `factor` times above or below their product's exact median."""
    price = col("unit_price")
    median = col("median_price")
    priced_df = drop_null_keys(processed, ["stock_code"]).where(
        is_finite(price) & (price > 0)
    )
    histogram_df = priced_df.groupBy("stock_code", "unit_price").count()
    medians_df = compute_exact_percentiles(
        histogram_df, ["stock_code"], "unit_price", {"median_price": 50}
    )
    direction = when(price > factor * median, "HIGH").when(
        price * factor < median, "LOW"
    )
    return (
        lookup_join(
            priced_df,
            medians_df.where(col("value_count") >= min_lines),
            ["stock_code"],
            "inner",
        )
        .where(direction.isNotNull())
        .select(
            *LINE_KEY,
            "unit_price",
            "median_price",
            col("value_count").alias("priced_lines"),
            direction.alias("direction"),
        )
    )
