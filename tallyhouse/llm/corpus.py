"""Shared helpers for document DataFrames: text access, deduplication and row filtering."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.names import quoted
from tallyhouse.scratch import materialize

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the full text for character-level processing, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty())


def digest(text: Column) -> Column:
    """Return the text's 32-byte SHA-256 digest, used as a join key in place of the text."""
    return unhex(sha2(text, 256))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct text as binary, with its `digest`, `n_bytes`, `first_id` and `serial`.

    Duplicates are combined map-side, before the shuffle. The `serial` ids are stable only after
    the result is materialized.
    """
    deduplicated = docs.groupBy(text_or_empty().alias("text")).agg(
        F.min("doc_id").alias("first_id")
    )
    return deduplicated.select(
        monotonically_increasing_id().alias("serial"),
        col("first_id").cast("long"),
        digest(col("text")).alias("digest"),
        octet_length("text").alias("n_bytes"),
        col("text").cast("binary"),
    )


def nest_row(rows: DataFrame, /, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `extra_cols`."""
    columns = (column.alias(name) for name, column in extra_cols.items())
    return rows.select(struct("*").alias("row"), *columns)


def unnest_row(rows: DataFrame, output_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and append `output_cols`, which replace fields of the same name."""
    passthrough_cols = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in output_cols
    )
    return rows.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *(column.alias(name) for name, column in output_cols.items()),
    )


def row_fingerprint() -> Column:
    """Return a compact, non-null key that identifies rows with the same id and text."""
    fingerprint = xxhash64(isnull("doc_id"), text_or_empty())
    return struct(
        zeroifnull("doc_id").cast("long").alias("id"), fingerprint.alias("text")
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents using `decisions`, which holds each row's `identity` and `kept` flag.

    Rows with the same id and text are deduplicated: if any is marked as kept, the one that sorts
    first by the remaining columns is retained.

    Only keys with rows to drop are materialized and joined back. The texts are therefore shuffled
    at most once, and not at all if Spark can broadcast those keys and no kept row is duplicated.
    """
    # The join and the window share a shuffle only if their keys are plain columns, not a struct.
    keys = ["id", "text"]
    decisions_by_key = (
        decisions.select("identity.*", "kept")
        .groupBy(keys)
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    )
    affected_keys = materialize(
        decisions_by_key.where("NOT kept OR rows > 1").drop("rows")
    )

    tiebreaker = struct(
        *(quoted(name) for name in docs.columns if name != "text")
    ).cast("string")
    rows = nest_row(
        docs, others=tiebreaker, **{key: row_fingerprint()[key] for key in keys}
    )
    rows = rows.join(affected_keys.where("NOT kept"), keys, "left_anti")
    if not affected_keys.where("kept").isEmpty():
        row_number = F.row_number().over(Window.partitionBy(keys).orderBy("others"))
        rows = rows.withColumn("place", row_number).where("place = 1")
    return unnest_row(rows, {})
