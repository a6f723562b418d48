"""Declarative data quality checks: find the failing rows and count failures per check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    isnull,
    when,
    zeroifnull,
)

from tallyhouse.functions.names import quoted
from tallyhouse.operators.clean import drop_null_keys

NOT_NULL = "not_null"
UNIQUE = "unique"


@dataclass(frozen=True)
class Check:
    """A not-null or uniqueness check on a single column or a composite key.

    A failed check fails the run only if it is blocking.
    """

    table: str
    column: str | tuple[str, ...]
    test: str
    blocking: bool = True

    def __post_init__(self) -> None:
        if self.test not in (NOT_NULL, UNIQUE):
            raise ValueError(
                f"unknown test {self.test!r}; choose {NOT_NULL} or {UNIQUE}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        """The checked columns, as a tuple."""
        return (self.column,) if isinstance(self.column, str) else self.column

    @property
    def name(self) -> str:
        """The name that identifies the check in reports."""
        return f"{self.table}.{'+'.join(self.columns)}.{self.test}"


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each failing row once per null checked column, named in `failed_column`."""
    null_cols = array_compact(array(*(when(isnull(name), name) for name in columns)))
    failed_df = rows.where(_any_null(columns))
    return failed_df.select(explode(null_cols).alias("failed_column"), "*")


def check_unique(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicated non-null values, each with its `row_count`."""
    counts = (
        drop_null_keys(rows, columns)
        .groupBy(*columns)
        .agg(count("*").alias("row_count"))
    )
    return counts.where(col("row_count") > 1)


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run the checks and return one row for each, with `check_name`, `failures` and `passed`.

    A table is scanned once per uniqueness check, and its not-null checks are evaluated in the
    first of those scans.
    """
    results = []
    for table in dict.fromkeys(check.table for check in checks):
        null_checks = [
            check for check in checks if (check.table, check.test) == (table, NOT_NULL)
        ]
        unique_checks = [
            check for check in checks if (check.table, check.test) == (table, UNIQUE)
        ]
        first, *rest = unique_checks or [None]
        results.append(_count_failures(tables[table], null_checks, first))
        results.extend(
            _count_failures(tables[table], [], unique_check) for unique_check in rest
        )
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("failures") == 0
    )


def _count_failures(
    rows: DataFrame, null_checks: Sequence[Check], unique_check: Check | None
) -> DataFrame:
    counts = [
        count_if(_any_null(check.columns)).alias(check.name) for check in null_checks
    ]
    if unique_check:
        rows = rows.groupBy(*unique_check.columns).agg(
            count("*").alias("_rows"), *counts
        )
        is_duplicate = ~_any_null(unique_check.columns) & (col("_rows") > 1)
        counts = [
            zeroifnull(F.sum(quoted(check.name))).alias(check.name)
            for check in null_checks
        ]
        counts.append(count_if(is_duplicate).alias(unique_check.name))
    return rows.agg(*counts).unpivot([], None, "check_name", "failures")


def get_blocking_failures(report: DataFrame, checks: Sequence[Check]) -> list[str]:
    """Return the names of the blocking checks that failed in a `run_checks` report."""
    failed_names = {row.check_name for row in report.where(~col("passed")).collect()}
    return [
        check.name for check in checks if check.blocking and check.name in failed_names
    ]
