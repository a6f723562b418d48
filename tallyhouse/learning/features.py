"""Shared helpers for the line-level models: a time-based split and categorical features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, lit, log2, rint

from tallyhouse.functions.dates import PERIOD_COLUMNS, month_index


def split_latest_month(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those before the latest month and those in it."""
    month = month_index(*map(col, PERIOD_COLUMNS))
    latest_month = df.agg(F.max(month)).head()[0]
    return df.where(month < latest_month), df.where(month == latest_month)


def clean_label(col_name: str) -> Column:
    """Trim a label, including the tabs and no-break spaces that staging leaves at either end."""
    return btrim(col_name, lit(" \t\N{NO-BREAK SPACE}"))


def log_bucket(col_name: str, steps_per_doubling: int) -> Column:
    """Bucket a number's magnitude on a coarse log scale so that outliers cannot dominate a fit."""
    return rint(log2(F.abs(col(col_name).cast("double")) + 1) * steps_per_doubling)
