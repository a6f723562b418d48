"""Date and time expressions. Invoice times are local wall-clock times, never time zone adjusted."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    dayname,
    dayofmonth,
    floor,
    lit,
    make_date,
    quarter,
    raise_error,
    substring_index,
    timestamp_add,
    unix_seconds,
    weekofyear,
    when,
)

# Invoice timestamp formats used by the landing table and the CSV export.
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"

PERIOD_COLUMNS = ("invoice_year", "invoice_month")

_SECONDS_PER_DAY = 86_400


def try_parse_timestamp(text: Column, layout: str = SECOND_FORMAT) -> Column:
    """Parse a string as `timestamp_ntz`; return null unless it is valid and matches `layout` exactly.

    Uses a cast because Spark's lenient pattern parser applies the session time zone and would
    shift timestamps that fall in a daylight saving gap.
    """
    if layout not in (SECOND_FORMAT, MINUTE_FORMAT):
        raise ValueError(f"unsupported time layout: {layout}")
    pattern = re.sub("[yMdHms]", "[0-9]", layout)
    return when(text.rlike(rf"\A(?!0000){pattern}\z"), text.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column, layout: str = SECOND_FORMAT) -> Column:
    """Parse like `try_parse_timestamp`, but fail the job on invalid input. Nulls pass through."""
    parse_error = raise_error(concat(lit(f"not a time written {layout}: "), text))
    return coalesce(
        try_parse_timestamp(text, layout), when(text.isNotNull(), parse_error)
    )


def format_timestamp(time: Column) -> Column:
    """Format a `timestamp_ntz` as a string, truncated to seconds."""
    return substring_index(time.cast("string"), ".", 1)


def date_key(time: Column) -> Column:
    """Return the calendar date of a `timestamp_ntz`."""
    return time.cast("date")


def to_utc_datetime(instant: Column) -> Column:
    """Convert an instant to a whole-second UTC `timestamp_ntz`, ignoring the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(instant), epoch)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of an instant, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def period_columns(
    time: Column, column_names: tuple[str, str] = PERIOD_COLUMNS
) -> dict[str, Column]:
    """Return a timestamp's calendar year and month as a mapping for `withColumns`."""
    return dict(zip(column_names, (F.year(time), F.month(time))))


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Return a date's calendar attributes, using the ISO week number but the calendar year."""
    return {
        **period_columns(date_col, ("year", "month")),
        "day": dayofmonth(date_col),
        "day_name": dayname(date_col),
        "week_number": weekofyear(date_col),
        "quarter": quarter(date_col),
    }


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year * 12 + month - 1


def month_label(year: Column, month: Column) -> Column:
    """An English label such as `2021-07 (July 2021)`."""
    return date_format(make_date(year, month, lit(15)), "yyyy-MM (MMMM yyyy)")
