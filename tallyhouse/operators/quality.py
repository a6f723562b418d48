"""Data quality rules that flag rows instead of dropping them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, expr, lit, when

QUALITY_FLAG_COLUMN = "data_quality_flag"
VALID = "VALID"

# Maps each label, in priority order, to the SQL condition under which a row violates the rule.
# A condition that evaluates to null is not a violation.
QualityRules = Mapping[str, str]


def _build_violation_labels(rules: QualityRules) -> list[Column]:
    return [when(expr(condition), label) for label, condition in rules.items()]


def add_quality_flag(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Flag each row with the first rule it violates, or `VALID` if there is none."""
    return df.withColumn(
        QUALITY_FLAG_COLUMN, coalesce(*_build_violation_labels(rules), lit(VALID))
    )


def broken_rules(rules: QualityRules) -> Column:
    """Return the labels of all the rules a row violates, in priority order."""
    return array_compact(array(*_build_violation_labels(rules)))


def is_valid() -> Column:
    """Return whether a row's quality flag is `VALID`."""
    return col(QUALITY_FLAG_COLUMN) == VALID


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows flagged as `VALID`."""
    return df.where(is_valid())
