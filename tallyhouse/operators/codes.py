"""Dictionary encoding of frequent values to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat_ws,
    desc,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialize

# An encoded row holds its dictionary code, or its raw values if they are not in the dictionary.
CODE, SPELLED = "_code", "_spelled"

# The dictionary is broadcast, so cap both the number and the size of its entries.
MAX_CODES = 10_000
MAX_ENTRY_BYTES = 256


@dataclass(frozen=True)
class DictionaryEncoder:
    """Maps the most frequent value combinations of `columns` to integers. Nulls compare equal.

    Two encoded rows match on `CODE` and `SPELLED` if and only if they matched on those columns.
    """

    columns: Sequence[str]
    entries: DataFrame

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> DictionaryEncoder:
        """Eagerly build a dictionary of the most frequent value combinations in `df`."""
        counts_df = df.groupBy(*columns).count()
        top_df = counts_df.orderBy(desc("count")).limit(MAX_CODES)
        entries_df = top_df.where(
            octet_length(concat_ws("", *columns)) <= MAX_ENTRY_BYTES
        )
        code = monotonically_increasing_id().alias(CODE)
        return cls(columns, materialize(entries_df.select(*columns, code)))

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the columns with `CODE` and `SPELLED`, without a shuffle."""
        encoded_df = lookup_join(
            df, broadcast(self.entries), self.columns, nulls_match=True
        )
        raw_values = when(isnull(CODE), struct(*self.columns))
        return encoded_df.withColumn(SPELLED, raw_values).drop(*self.columns)

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original columns of encoded rows, without a shuffle."""
        entries_df = self.entries.select(CODE, struct(*self.columns).alias("_entry"))
        decoded_values = coalesce("_entry", SPELLED)
        return (
            df.join(broadcast(entries_df), CODE, "left")
            .withColumns({name: decoded_values[name] for name in self.columns})
            .drop(CODE, SPELLED, "_entry")
        )
