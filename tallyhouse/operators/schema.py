"""Schema evolution: align target and source DataFrames when the source schema changes."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.operators.clean import safe_cast


class OnSchemaChange(Enum):
    """Policy for which schema to use when the target and source schemas differ."""

    FOLLOW_SOURCE = "follow_source"
    KEEP_TARGET = "keep_target"


@dataclass(frozen=True)
class SchemaChange:
    """Names of the columns added, removed or retyped between two schemas."""

    added: tuple[str, ...]
    removed: tuple[str, ...]
    retyped: tuple[str, ...]

    @classmethod
    def between(cls, old: StructType, new: StructType) -> SchemaChange:
        """Compare two schemas, ignoring column order and nullability."""
        old_types = _get_column_types(old)
        new_types = _get_column_types(new)
        return cls(
            added=tuple(name for name in new_types if name not in old_types),
            removed=tuple(name for name in old_types if name not in new_types),
            retyped=tuple(
                name
                for name in new_types
                if old_types.get(name, new_types[name]) != new_types[name]
            ),
        )

    @property
    def needs_rewrite(self) -> bool:
        """Whether existing files must be rewritten. Added columns read as null without a rewrite."""
        return bool(self.removed or self.retyped)


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, casting types and filling missing columns with null."""
    target_types = _get_column_types(schema)
    if df.dtypes == list(target_types.items()):
        return df
    missing_columns = SchemaChange.between(df.schema, schema).added
    filled_df = df.withColumns(
        {name: lit(None).cast(target_types[name]) for name in missing_columns}
    )
    return safe_cast(filled_df, target_types).select(*target_types)


def sync_schema(
    target: DataFrame, source: DataFrame, policy: OnSchemaChange
) -> tuple[DataFrame, DataFrame]:
    """Return the target and source, both conformed to the schema selected by the policy."""
    schema = source.schema if policy is OnSchemaChange.FOLLOW_SOURCE else target.schema
    return conform_to_schema(target, schema), conform_to_schema(source, schema)
