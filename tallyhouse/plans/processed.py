"""The processed layer: one valid line per invoice and product, with derived amounts and flags."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit

from tallyhouse.functions.dates import PERIOD_COLUMNS
from tallyhouse.functions.money import gross_amount, net_amount, total_amount
from tallyhouse.operators.clean import add_audit_timestamp, drop_negative
from tallyhouse.operators.dedupe import (
    DedupeOrder,
    dedupe_latest,
    split_duplicate_candidates,
)
from tallyhouse.operators.quality import (
    QUALITY_FLAG_COLUMN,
    VALID,
    is_valid,
    filter_valid_rows,
)
from tallyhouse.plans.staging import LINE_KEY, STAGED_AT
from tallyhouse.scratch import materialize

PROCESSED_AT = "processed_at"

# Maps each derived column to the staged columns it is computed from.
_DERIVED_COLUMN_INPUTS = {
    "gross_amount": ("quantity", "unit_price"),
    "net_amount": ("quantity", "unit_price", "discount"),
    "total_amount": ("quantity", "unit_price", "discount", "shipping_cost"),
    "is_returned": ("return_status",),
    "is_guest_customer": ("customer_id",),
}

# The columns that must be non-negative in the strict processed layer.
_SIGNED_COLUMNS = ("quantity", "unit_price")


def build_version_precedence(
    staged: DataFrame, output_columns: Sequence[str] | None = None
) -> DedupeOrder:
    """Build the deduplication order: latest staged first, then valid, then lowest column values.

    If `output_columns` is given, trailing tie-breakers that do not affect those processed columns
    are pruned. Versions that differ only in the pruned columns produce the same output.
    """
    tie_breakers = [
        name
        for name in staged.columns
        if name not in (*LINE_KEY, STAGED_AT, *PERIOD_COLUMNS, QUALITY_FLAG_COLUMN)
    ]
    if output_columns is not None:
        lineage = {
            **_DERIVED_COLUMN_INPUTS,
            **dict.fromkeys(PERIOD_COLUMNS, ("invoice_date",)),
        }
        required_inputs = {
            source for name in output_columns for source in lineage.get(name, (name,))
        }
        while tie_breakers and tie_breakers[-1] not in required_inputs:
            tie_breakers.pop()
    return DedupeOrder(STAGED_AT, [~is_valid(), *tie_breakers])


def select_valid_latest_versions(
    staged: DataFrame, output_columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate lines using `build_version_precedence`, then keep the valid ones.

    The validity filter runs last, so an invalid correction withdraws its line instead of restoring
    an outdated version.
    """
    return filter_valid_rows(
        dedupe_latest(
            staged, LINE_KEY, build_version_precedence(staged, output_columns)
        )
    )


def is_processable(reject_negatives: bool) -> Column:
    """Return whether a staged version qualifies as a processed line if deduplication keeps it."""
    return (
        is_valid() & (least(*_SIGNED_COLUMNS) >= 0) if reject_negatives else is_valid()
    )


def is_returned_status(status: Column) -> Column:
    """Return whether a normalized status indicates a completed return. Null yields false."""
    return status.eqNullSafe("RETURNED")


def is_guest_customer(customer_id: Column) -> Column:
    """Return whether a line was purchased without a customer account."""
    return customer_id.isNull()


def enrich_lines(lines: DataFrame, processed_at: datetime | Column) -> DataFrame:
    """Add derived amounts, flags and `processed_at` to valid staged lines of any source layout."""
    quantity = col("quantity")
    price = col("unit_price")
    discount = col("discount")
    derived_columns = {
        "gross_amount": gross_amount(quantity, price),
        "net_amount": net_amount(quantity, price, discount),
        "total_amount": total_amount(quantity, price, discount, col("shipping_cost")),
        "is_returned": is_returned_status(col("return_status")),
        "is_guest_customer": is_guest_customer(col("customer_id")),
    }
    column_replacements = {
        "invoice_date": ["invoice_date", *PERIOD_COLUMNS],
        STAGED_AT: [*derived_columns, STAGED_AT, PROCESSED_AT],
        **{name: [] for name in (*PERIOD_COLUMNS, QUALITY_FLAG_COLUMN, PROCESSED_AT)},
    }
    column_order = [
        name
        for column in lines.columns
        for name in column_replacements.get(column, [column])
    ]
    return add_audit_timestamp(
        lines.withColumns(derived_columns), PROCESSED_AT, processed_at
    ).select(*column_order)


def to_staged_versions(processed: DataFrame) -> DataFrame:
    """Convert processed lines back to staged rows, for deduplication against new versions."""
    return processed.drop(*_DERIVED_COLUMN_INPUTS).withColumn(
        QUALITY_FLAG_COLUMN, lit(VALID)
    )


def processed_sales(staged: DataFrame, run_time: datetime) -> DataFrame:
    """Build processed lines by deduplicating, filtering and enriching staged rows."""
    return enrich_lines(select_valid_latest_versions(staged), run_time)


def build_processed_columns(
    staged: DataFrame, run_time: datetime, columns: Sequence[str]
) -> DataFrame:
    """Build selected `processed_sales` columns without reading or shuffling unused tie-breakers."""
    return enrich_lines(select_valid_latest_versions(staged, columns), run_time).select(
        *columns
    )


def build_processed_columns_eagerly(
    staged: DataFrame, run_time: datetime, columns: Sequence[str]
) -> DataFrame:
    """Like `build_processed_columns`, but deduplicate eagerly. Other rows skip the shuffle and sort."""
    duplicate_candidates, unique_rows = split_duplicate_candidates(staged, LINE_KEY)
    deduped = materialize(
        build_processed_columns(duplicate_candidates, run_time, columns)
    )
    return (
        enrich_lines(filter_valid_rows(unique_rows), run_time)
        .select(*columns)
        .union(deduped)
    )


def drop_negative_lines(processed: DataFrame) -> DataFrame:
    """Drop lines with a negative quantity or price to produce the strict processed layer."""
    return drop_negative(processed, _SIGNED_COLUMNS)
