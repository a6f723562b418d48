"""Row-level cleaning: column names, casts, filters and audit timestamps. Nothing here shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from tallyhouse.functions.dates import format_timestamp, to_utc_datetime
from tallyhouse.functions.names import quoted
from tallyhouse.functions.numbers import (
    nearest_integer,
    number_text,
    try_double,
    try_integer,
)

_CONVERSIONS = {
    ("string", "bigint"): try_integer,
    ("string", "double"): try_double,
    ("double", "bigint"): nearest_integer,
    ("double", "string"): number_text,
    ("float", "string"): number_text,
    ("timestamp_ntz", "string"): format_timestamp,
    ("timestamp", "string"): lambda ts: format_timestamp(to_utc_datetime(ts)),
    ("date", "string"): lambda date: format_timestamp(date.cast("timestamp_ntz")),
}


def header_key(name: str) -> str:
    """Return the normalized column name used for matching and storage."""
    return name.strip().lower()


def normalize_headers(
    df: DataFrame, normalizer: Callable[[str], str] = header_key
) -> DataFrame:
    """Normalize column names to their stored form, or with a custom function such as `str.upper`.

    Helper columns, which start with `_`, keep their names.
    """
    return df.toDF(
        *(name if name.startswith("_") else normalizer(name) for name in df.columns)
    )


def project_columns(
    df: DataFrame, column_map: Mapping[str, str], string_cols: Iterable[str] = ()
) -> DataFrame:
    """Select columns in `column_map` order (new name to old) and cast `string_cols` to string."""
    renamed_df = df.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for new, old in column_map.items())
    )
    return safe_cast(renamed_df, dict.fromkeys(string_cols, "string"))


def try_convert(value: Column, source_type: str, target_type: str) -> Column:
    """Convert the value to `target_type`, returning null if it cannot be converted."""
    if source_type == target_type:
        return value
    converter = _CONVERSIONS.get((source_type, target_type))
    return converter(value) if converter else value.try_cast(target_type)


def is_lossless_conversion(value: Column, source_type: str, target_type: str) -> Column:
    """Return whether `try_convert` neither nulls the value nor loses its fractional part."""
    converted = try_convert(value, source_type, target_type)
    is_narrowing = target_type == "bigint" and source_type.startswith(
        ("double", "float", "decimal")
    )
    return (
        converted.eqNullSafe(value)
        if is_narrowing
        else value.isNull() | converted.isNotNull()
    )


def safe_cast(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their target types. Invalid values become null instead of raising."""
    source_types = dict(df.dtypes)
    casts = {
        name: dtype
        for name, dtype in target_types.items()
        if source_types[name] != dtype
    }
    return df.withColumns(
        {
            name: try_convert(col(name), source_types[name], dtype)
            for name, dtype in casts.items()
        }
    )


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any key column. Unlike `dropna`, this keeps NaN values."""
    return df.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def drop_negative(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a negative value in any of the columns. Zeros and nulls are kept."""
    for name in columns:
        df = df.where(isnull(name) | (col(name) >= 0))
    return df


def add_audit_timestamp(
    df: DataFrame, name: str, timestamp: datetime | Column
) -> DataFrame:
    """Add a processing timestamp from a timezone-aware datetime or a per-row column."""
    if isinstance(timestamp, datetime) and timestamp.tzinfo is None:
        raise ValueError(f"{name} needs a time with a zone, got {timestamp}")
    return df.withColumn(name, lit(timestamp))
