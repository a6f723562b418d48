"""Schemas of the records ingested into the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.dates import period_columns, try_parse_timestamp

# Column types of a sales record in the landing table, in export order.
_LANDING_TYPES = {
    "invoiceno": StringType(),
    "stockcode": StringType(),
    "description": StringType(),
    "quantity": LongType(),
    "invoicedate": StringType(),
    "unitprice": DoubleType(),
    "customerid": DoubleType(),
    "country": StringType(),
    "discount": DoubleType(),
    "paymentmethod": StringType(),
    "shippingcost": DoubleType(),
    "category": StringType(),
    "saleschannel": StringType(),
    "returnstatus": StringType(),
    "shipmentprovider": StringType(),
    "warehouselocation": StringType(),
    "orderpriority": StringType(),
}


def _build_schema(types: dict[str, DataType], without: str | None = None) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in types.items() if name != without]
    )


LANDING_SCHEMA = _build_schema(_LANDING_TYPES)
LANDING_KEY = ("invoiceno", "stockcode")
LANDING_NUMERIC_TYPES = {
    name: dtype.simpleString()
    for name, dtype in _LANDING_TYPES.items()
    if dtype != StringType()
}

# Landing columns plus the delivery's ingestion timestamp.
DELIVERY_SCHEMA = _build_schema({**_LANDING_TYPES, "landed_at": TimestampType()})

# Landing columns from a producer that writes every value as a string.
UNTYPED_SCHEMA = _build_schema(dict.fromkeys(_LANDING_TYPES, StringType()))

# Source schema v2: fractional quantities for goods sold by weight, coupons, no order priority.
LANDING_V2_SCHEMA = _build_schema(
    {**_LANDING_TYPES, "quantity": DoubleType(), "couponcode": StringType()},
    without="orderpriority",
)

# Raw export lines stored in a table, excluding the header.
EXPORT_LINES_SCHEMA = _build_schema({"line_no": LongType(), "csv_text": StringType()})


def invoice_time() -> Column:
    """Parse a landing record's `invoicedate` as a timestamp, returning null if it is invalid."""
    return try_parse_timestamp(col("invoicedate"))


def with_period(landed: DataFrame) -> DataFrame:
    """Add invoice year and month columns to landing records; both are null for undated records."""
    return landed.withColumns(period_columns(invoice_time()))
