"""The staging layer: cast, normalize and quality-flag landed records without dropping any."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import (
    PERIOD_COLUMNS,
    period_columns,
    try_parse_timestamp,
)
from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.clean import add_audit_timestamp, project_columns, safe_cast
from tallyhouse.operators.quality import (
    QUALITY_FLAG_COLUMN,
    QualityRules,
    add_quality_flag,
)
from tallyhouse.sources.schemas import LANDING_SCHEMA, LANDING_V2_SCHEMA

LINE_KEY = ("invoice_no", "stock_code")
STAGED_AT = "stg_loaded_at"

# Data quality flags for sales lines and the conditions that trigger them, in order of precedence.
SALES_QUALITY_RULES: QualityRules = {
    "INVALID_DATE": "invoice_date IS NULL",
    "INVALID_QUANTITY": "quantity IS NULL",
    "INVALID_PRICE": "unit_price IS NULL",
    "NEGATIVE_SHIPPING": "shipping_cost < 0",
    "INVALID_DISCOUNT": "discount NOT BETWEEN 0 AND 1",
    "NULL_INVOICE": "invoice_no IS NULL",
}

# Categorical columns, which need normalizing because their source spelling is inconsistent.
LABEL_COLUMNS = (
    "country",
    "payment_method",
    "category",
    "sales_channel",
    "return_status",
    "shipment_provider",
    "warehouse_location",
    "order_priority",
)

_DOUBLE_COLUMNS = ("unit_price", "discount", "shipping_cost", "customer_id")


@dataclass(frozen=True)
class SourceLayout:
    """Staging configuration for one version of the source schema.

    Each staged column maps to the `landed` column of the same name without underscores. `labels`
    are normalized; `extras` are passed through unchanged and placed after all other columns.
    """

    landed: StructType
    labels: tuple[str, ...] = LABEL_COLUMNS
    extras: tuple[str, ...] = ()

    @property
    def numbers(self) -> dict[str, str]:
        """The numeric columns and their types."""
        quantity_type = self.landed["quantity"].dataType.simpleString()
        return {"quantity": quantity_type, **dict.fromkeys(_DOUBLE_COLUMNS, "double")}

    @property
    def fields(self) -> list[str]:
        """The staged columns read from the source record, excluding extras."""
        return [*LINE_KEY, "description", *self.numbers, "invoice_date", *self.labels]

    @property
    def texts(self) -> list[str]:
        """The fields and extras that are cast to string, regardless of their source type."""
        return [
            name for name in (*self.fields, *self.extras) if name not in self.numbers
        ]

    @property
    def sources(self) -> dict[str, str]:
        """The mapping from each field and extra to its landing column name."""
        return {name: name.replace("_", "") for name in (*self.fields, *self.extras)}


LAYOUT_V1 = SourceLayout(LANDING_SCHEMA)
LAYOUT_V2 = SourceLayout(
    LANDING_V2_SCHEMA,
    labels=tuple(label for label in LABEL_COLUMNS if label != "order_priority"),
    extras=("coupon_code",),
)


def stg_sales(
    landed: DataFrame, run_time: datetime, layout: SourceLayout = LAYOUT_V1
) -> DataFrame:
    """Stage landed records in a batch run, using `run_time` as the load timestamp for all rows."""
    return stage_deliveries(add_audit_timestamp(landed, "landed_at", run_time), layout)


def stage_deliveries(
    deliveries: DataFrame, layout: SourceLayout = LAYOUT_V1
) -> DataFrame:
    """Stage batch or streaming records that each have their own `landed_at` timestamp."""
    projected = project_columns(
        deliveries, {**layout.sources, STAGED_AT: "landed_at"}, layout.texts
    )
    cleaned = safe_cast(projected, layout.numbers).withColumns(
        {
            "invoice_date": try_parse_timestamp(col("invoice_date")),
            **{label: normalize_text(col(label)) for label in layout.labels},
        }
    )
    flagged = add_quality_flag(
        cleaned.withColumns(period_columns(col("invoice_date"))), SALES_QUALITY_RULES
    )
    return flagged.select(
        *layout.fields, STAGED_AT, *PERIOD_COLUMNS, QUALITY_FLAG_COLUMN, *layout.extras
    )
