"""Row-count metrics for model runs, computed from the table versions before and after each run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.jobs.models import ModelRun
from tallyhouse.operators.compare import find_unmatched_rows
from tallyhouse.operators.schema import conform_to_schema
from tallyhouse.plans.processed import PROCESSED_AT
from tallyhouse.plans.staging import STAGED_AT

_AUDIT_COLUMNS = (STAGED_AT, PROCESSED_AT)


def _count_per_model(
    runs: Sequence[ModelRun], **figures: Callable[[ModelRun], DataFrame]
) -> DataFrame:
    """Return one row per model, with a column counting the rows from each function in `figures`."""
    model_column = explode(lit([run.model for run in runs])).alias("model")
    placeholder_rows = (
        runs[0]
        .after.spark.range(0, 1, 1, 1)
        .select(model_column, lit("").alias("figure"))
    )
    tagged_dfs = (
        get_rows(run).select(lit(run.model), lit(name))
        for run in runs
        for name, get_rows in figures.items()
    )
    counts = (count_if(col("figure") == name).alias(name) for name in figures)
    return (
        reduce(DataFrame.union, tagged_dfs, placeholder_rows)
        .groupBy("model")
        .agg(*counts)
    )


def _read_unchanged_parts(run: ModelRun) -> DataFrame:
    shared_parts = set(run.before.parts if run.before else ()).intersection(
        run.after.parts
    )
    return run.after.read_parts(shared_parts)


def _read_removed_parts(run: ModelRun) -> DataFrame:
    before = run.before or run.after
    return before.read_parts(set(before.parts).difference(run.after.parts))


def _read_added_parts(run: ModelRun) -> DataFrame:
    previous_parts = run.before.parts if run.before else ()
    return run.after.read_parts(set(run.after.parts).difference(previous_parts))


def count_table_rows(
    runs: Sequence[ModelRun], **extra_metrics: Callable[[ModelRun], DataFrame]
) -> DataFrame:
    """Return each model's `rows_before`, `rows_after` and any extra counts.

    Files shared by both versions are counted only once.
    """
    return _count_per_model(
        runs,
        unchanged=_read_unchanged_parts,
        gone=_read_removed_parts,
        new=_read_added_parts,
        **extra_metrics,
    ).selectExpr(
        "model",
        "unchanged + gone AS rows_before",
        "unchanged + new AS rows_after",
        *extra_metrics,
    )


def build_write_report(runs: Sequence[ModelRun]) -> DataFrame:
    """Report each model's write mode and its inserted and updated row counts."""
    rows_updated = coalesce(
        *(
            when(col("model") == run.model, run.merge.rows_updated)
            for run in runs
            if run.merge
        ),
        lit(None).cast("bigint"),
    )
    is_merge = rows_updated.isNotNull()
    rows_retained = when(is_merge, col("rows_before")).otherwise(0)
    return count_table_rows(runs).select(
        "model",
        when(is_merge, "merge").otherwise("replace").alias("write_mode"),
        "rows_before",
        (col("rows_after") - rows_retained).alias("rows_inserted"),
        zeroifnull(rows_updated).alias("rows_updated"),
        "rows_after",
    )


def build_change_report(runs: Sequence[ModelRun], run_time: datetime) -> DataFrame:
    """Count each model's rows with new business values and rows timestamped with `run_time`.

    Data files are immutable, so only the months whose files the run replaced are compared.
    """

    def read_rewritten_rows(run: ModelRun) -> DataFrame:
        return run.after.read(run.changed_months)

    def find_changed_rows(run: ModelRun) -> DataFrame:
        if not run.changed_months:
            return read_rewritten_rows(run)
        new_values = read_rewritten_rows(run).drop(*_AUDIT_COLUMNS)
        return find_unmatched_rows(
            new_values,
            conform_to_schema(run.before.read(run.changed_months), new_values.schema),
        )

    def find_restamped_rows(run: ModelRun) -> DataFrame:
        audit_columns = [
            col(name) for name in _AUDIT_COLUMNS if name in run.after.schema.names
        ]
        return read_rewritten_rows(run).where(
            lit(run_time).isin(*audit_columns) if audit_columns else lit(False)
        )

    return count_table_rows(
        runs, rows_changed=find_changed_rows, rows_restamped=find_restamped_rows
    )
