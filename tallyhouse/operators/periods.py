"""Monthly load planning and incremental filters that select only new rows.

Years have four digits, so there are at most 120,000 distinct months. That bound makes any set
of months safe to broadcast or collect.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    trunc,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from tallyhouse.functions.dates import (
    PERIOD_COLUMNS,
    date_key,
    month_label,
    period_columns,
)

YEAR_MONTH_COLUMNS = ("yr", "mn")


class Month(NamedTuple):
    """A calendar month. Instances sort chronologically."""

    year: int
    month: int

    @classmethod
    def of(cls, year: int | None, month: int | None) -> Month | None:
        """Build a month from a row's period columns, or return `None` if either is null."""
        return None if year is None or month is None else cls(year, month)

    @classmethod
    def from_index(cls, index: int) -> Month:
        """Build a month from its `month_index`."""
        year, month_offset = divmod(index, 12)
        return cls(year, month_offset + 1)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def is_in_months(months: Iterable[Month]) -> Column:
    """Return whether a row's period is one of `months`; false for a null period."""
    period_expr = f"zeroifnull({PERIOD_COLUMNS[0]} * 100 + {PERIOD_COLUMNS[1]})"
    in_list = ", ".join(str(year * 100 + month) for year, month in sorted(months))
    return expr(f"{period_expr} IN ({in_list})" if in_list else "false")


def collect_months(df: DataFrame) -> set[Month | None]:
    """Collect the distinct months in the period columns; `None` represents a null period."""
    return {
        Month.of(*period) for period in df.select(*PERIOD_COLUMNS).distinct().collect()
    }


def new_periods(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the source rows for the months missing from the target.

    Source rows with a null period are always kept, and null periods in the target exclude nothing.
    """
    target_periods = broadcast(target.select(*PERIOD_COLUMNS).distinct())
    return source.join(target_periods, list(PERIOD_COLUMNS), "left_anti").select(
        *source.columns
    )


def build_not_in_period_filter(target_months: Collection[Month | None]) -> Column:
    """Build a new-month filter with SQL `NOT IN` semantics from `collect_months` of the target.

    A null period in the target excludes every row, and source rows with a null period are kept
    only if the target is empty.
    """
    if not target_months or None in target_months:
        return lit(not target_months)
    return isnotnull(PERIOD_COLUMNS[0]) & ~is_in_months(target_months)


def filter_above_high_watermark(
    source: DataFrame, target: DataFrame, watermark_col: Column
) -> DataFrame:
    """Return the source rows whose `watermark_col` is strictly greater than the target's maximum.

    If the target has no non-null value, all rows are kept. The watermark is computed once and
    pushed down to the source scan as a literal, so that older files can be skipped.
    """
    watermark_df = target.agg(F.max(watermark_col).alias("mark"))
    dtype = watermark_df.schema["mark"].dataType
    # Collecting a timestamp as a Python datetime would use the local time zone and could shift it.
    if dtype == TimestampType():
        watermark = watermark_df.select(unix_micros("mark")).head()[0]
        watermark_lit = timestamp_micros(lit(watermark))
    else:
        watermark = watermark_df.select(col("mark").cast("string")).head()[0]
        watermark_lit = lit(watermark).cast(dtype)
    return source if watermark is None else source.where(watermark_col > watermark_lit)


def count_rows_by_month(df: DataFrame, time_col: Column) -> DataFrame:
    """Return the `row_count` of each non-empty month (`yr`, `mn`), ignoring null timestamps."""
    by_month = df.withColumns(period_columns(time_col, YEAR_MONTH_COLUMNS)).groupBy(
        *YEAR_MONTH_COLUMNS
    )
    return by_month.agg(count("yr").alias("row_count")).where("row_count > 0")


def loaded_months(df: DataFrame, time_col: Column) -> DataFrame:
    """Count rows and distinct dates for every month from the first to the last, including gaps."""
    daily_df = df.groupBy(date_key(time_col).alias("day")).count()
    monthly_df = daily_df.groupBy(trunc("day", "month").alias("start")).agg(
        struct(F.sum("count").alias("rows"), count("day").alias("days")).alias("size")
    )
    map_entry = when(isnotnull("start"), struct("start", "size"))
    calendar_df = monthly_df.agg(
        sequence(F.min("start"), F.max("start"), expr("INTERVAL 1 MONTH")).alias(
            "starts"
        ),
        map_from_entries(collect_list(map_entry)).alias("sizes"),
    )
    month_stats = try_element_at("sizes", col("start"))
    return calendar_df.select(explode("starts").alias("start"), "sizes").select(
        F.year("start").alias("yr"),
        F.month("start").alias("mn"),
        zeroifnull(month_stats["rows"]).alias("row_count"),
        zeroifnull(month_stats["days"]).alias("day_count"),
        month_stats.isNotNull().alias("is_loaded"),
    )


def get_pending_months(source_months: DataFrame, target_months: DataFrame) -> DataFrame:
    """Return the source's `count_rows_by_month` rows for the months missing from the target."""
    return source_months.join(
        broadcast(target_months), list(YEAR_MONTH_COLUMNS), "left_anti"
    )


def get_next_pending_month(pending_months: DataFrame) -> DataFrame:
    """Return the earliest pending month, if any, so that gaps are backfilled first."""
    return pending_months.orderBy(*YEAR_MONTH_COLUMNS).limit(1)


def _build_load_queue(source_months: DataFrame, target_months: DataFrame) -> DataFrame:
    """Return one row with chronological arrays of the source's `loaded` and `waiting` months."""
    loaded_df = broadcast(
        target_months.select(*YEAR_MONTH_COLUMNS, lit(True).alias("held"))
    )
    month = struct(*YEAR_MONTH_COLUMNS, "row_count")
    return source_months.join(loaded_df, list(YEAR_MONTH_COLUMNS), "left").agg(
        sort_array(collect_list(when(col("held"), month))).alias("loaded"),
        sort_array(collect_list(when(isnull("held"), month))).alias("waiting"),
    )


def month_load_plan(source_months: DataFrame, target_months: DataFrame) -> DataFrame:
    """Return each source month with its row count, status and, if not yet loaded, load order."""
    loaded_count = array_size("loaded")
    queue_df = _build_load_queue(source_months, target_months).select(
        loaded_count.alias("loaded"),
        posexplode(concat("loaded", "waiting")).alias("place", "month"),
    )
    load_order = col("place") - col("loaded") + 1
    return queue_df.select(
        "month.yr",
        "month.mn",
        month_label(col("month.yr"), col("month.mn")).alias("month_label"),
        col("month.row_count").alias("source_rows"),
        when(load_order < 1, "LOADED")
        .when(load_order == 1, "NEXT")
        .otherwise("PENDING")
        .alias("status"),
        when(load_order >= 1, load_order).alias("load_order"),
    )


def build_load_summary(source_months: DataFrame, target_months: DataFrame) -> DataFrame:
    """Summarize the next loader run: the month to upload and the loaded months skipped first."""
    next_month = get("waiting", 0)
    skipped_months = F.filter(
        "loaded", lambda month: next_month.isNull() | (month < next_month)
    )
    return _build_load_queue(source_months, target_months).select(
        next_month.isNotNull().cast("int").alias("uploaded_months"),
        month_label(next_month["yr"], next_month["mn"]).alias("uploaded_label"),
        zeroifnull(next_month["row_count"]).alias("uploaded_rows"),
        array_size(skipped_months).alias("skipped_months"),
        next_month.isNull().alias("up_to_date"),
    )
