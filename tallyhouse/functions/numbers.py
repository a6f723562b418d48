"""Strict numeric conversions that return null instead of raising errors.

Spark's built-in casts also accept `12.5f`, `NaN`, hexadecimal and control characters. None of
these is valid in a sales record, so each string cast is guarded by a regex.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(number: Column) -> Column:
    """Check whether a number is finite: false for NaN and infinity, null for null input."""
    return F.abs(number) < math.inf


def try_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer, ignoring surrounding spaces; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def try_double(text: Column) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent; null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def nearest_integer(number: Column) -> Column:
    """Round to the nearest bigint, with ties away from zero; null if non-finite or out of range."""
    return when(number < 2.0**63, F.round(number).try_cast("bigint"))


def number_text(number: Column) -> Column:
    """Cast a number to string, formatting whole numbers as integers so they work as identifiers."""
    rounded = nearest_integer(number)
    return when(rounded == number, rounded.cast("string")).otherwise(
        number.cast("string")
    )
