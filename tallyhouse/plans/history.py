"""Invoice line history (SCD Type 2) for reproducing past figures with point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tallyhouse.operators.dedupe import dedupe_latest
from tallyhouse.operators.quality import is_valid
from tallyhouse.plans.marts import FACT_COLUMNS, FACT_INPUT_COLUMNS, with_date_key
from tallyhouse.plans.processed import (
    PROCESSED_AT,
    enrich_lines,
    build_version_precedence,
)
from tallyhouse.plans.staging import LINE_KEY, STAGED_AT

_VALUE_COLUMNS = tuple(
    name for name in FACT_COLUMNS if name not in (*LINE_KEY, PROCESSED_AT)
)


def invoice_line_history(staged: DataFrame) -> DataFrame:
    """Return one row per key and contiguous period in which its fact values were unchanged.

    A period runs from `valid_from` to `valid_to` (exclusive), which is null for the current version.
    It ends as CORRECTED if new values directly replace it, or as WITHDRAWN if an invalid version
    supersedes it. A resend does not create a version, but reverting to earlier values does.

    Rows are first deduplicated per key and delivery, so a heavily repeated key does not skew the
    window.
    """
    deduped = dedupe_latest(
        staged,
        [*LINE_KEY, STAGED_AT],
        build_version_precedence(staged, FACT_INPUT_COLUMNS),
    )
    lines = with_date_key(
        enrich_lines(deduped.withColumn("counts", is_valid()), col(STAGED_AT))
    )
    states = lines.select(
        *LINE_KEY,
        col(STAGED_AT).alias("valid_from"),
        when(col("counts"), struct(*_VALUE_COLUMNS)).alias("state"),
    )
    key_window = Window.partitionBy(*LINE_KEY).orderBy("valid_from")
    is_change = ~col("state").eqNullSafe(lag("state").over(key_window))
    valid_to, next_state = (
        lead(name).over(key_window) for name in ("valid_from", "state")
    )
    end_reason = when(next_state.isNotNull(), "CORRECTED").when(
        valid_to.isNotNull(), "WITHDRAWN"
    )
    scd_columns = {
        "version_no": count("state").over(key_window).cast("int"),
        "valid_from": col("valid_from"),
        "valid_to": valid_to,
        "end_reason": end_reason,
    }
    changes = (
        states.withColumn("is_change", is_change)
        .where("is_change")
        .withColumns(scd_columns)
    )
    return changes.where(isnotnull("state")).select(*LINE_KEY, "state.*", *scd_columns)


def get_lines_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the facts as they were known at `as_of`, using only the history table."""
    is_expired = coalesce(col("valid_to") <= lit(as_of), lit(False))
    active_versions = history.where((col("valid_from") <= lit(as_of)) & ~is_expired)
    return active_versions.select(*LINE_KEY, *_VALUE_COLUMNS)
