"""The star schema: the sales fact table and its three dimensions, built from processed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct

from tallyhouse.functions.dates import calendar_parts, date_key
from tallyhouse.operators.clean import drop_null_keys
from tallyhouse.operators.codes import CODE, SPELLED, DictionaryEncoder

# The columns of the fact table.
FACT_COLUMNS = (
    "invoice_no",
    "stock_code",
    "customer_id",
    "date_key",
    "quantity",
    "unit_price",
    "discount",
    "shipping_cost",
    "gross_amount",
    "net_amount",
    "total_amount",
    "is_returned",
    "processed_at",
)

# The processed columns required to build the fact table.
FACT_INPUT_COLUMNS = tuple(
    "invoice_date" if name == "date_key" else name for name in FACT_COLUMNS
)

CUSTOMER_ATTRIBUTES = ("country", "payment_method", "sales_channel")

# Skew threshold: the maximum number of one customer's lines to shuffle to a single task.
MAX_LINES_TOGETHER = 100_000


def with_date_key(processed: DataFrame) -> DataFrame:
    """Add `date_key`, the calendar date on which each line was invoiced."""
    return processed.withColumn("date_key", date_key(col("invoice_date")))


def fact_sales(processed: DataFrame) -> DataFrame:
    """Return one fact row per processed line, preserving its `processed_at` timestamp."""
    return with_date_key(processed).select(*FACT_COLUMNS)


def dim_customers(processed: DataFrame) -> DataFrame:
    """Aggregate purchase dates and order counts by customer, country, payment method and channel.

    A customer can have several rows, so joining to the fact table on the ID alone fans out sales.
    Most lines are shuffled once, by customer. Skewed customers (resellers) are pre-aggregated per
    invoice, which costs a second shuffle but spreads the load. Common attribute combinations are
    dictionary-encoded as a single code to reduce shuffle size.
    """
    lines = drop_null_keys(processed, ["customer_id"])
    line_counts = lines.groupBy("customer_id").count()
    skewed_keys = broadcast(
        line_counts.where(col("count") > MAX_LINES_TOGETHER).drop("count")
    )
    encoder = DictionaryEncoder.of(lines, (*CUSTOMER_ATTRIBUTES, "is_guest_customer"))
    regular_lines = encoder.encode(lines.join(skewed_keys, "customer_id", "left_anti"))
    skewed_lines = encoder.encode(lines.join(skewed_keys, "customer_id", "left_semi"))
    purchases = _aggregate_purchases(regular_lines.repartition("customer_id")).union(
        _aggregate_purchases(skewed_lines)
    )
    metric_columns = purchases.drop("customer_id", CODE, SPELLED).columns
    return encoder.decode(purchases).select(
        "customer_id", *encoder.columns, *metric_columns
    )


def _aggregate_purchases(encoded_lines: DataFrame) -> DataFrame:
    return encoded_lines.groupBy("customer_id", CODE, SPELLED).agg(
        F.min("invoice_date").alias("first_purchase_date"),
        F.max("invoice_date").alias("last_purchase_date"),
        count_distinct("invoice_no").alias("total_orders"),
    )


def dim_products(processed: DataFrame) -> DataFrame:
    """Return each distinct stock code, description and category sold. Codes are not unique."""
    return processed.select("stock_code", "description", "category").distinct()


def dim_date(processed: DataFrame) -> DataFrame:
    """Return the calendar attributes of every date that has a sale."""
    dates = with_date_key(processed).select("date_key").distinct()
    return dates.withColumns(calendar_parts(col("date_key")))


DIMENSION_BUILDERS = {
    "dim_customers": dim_customers,
    "dim_products": dim_products,
    "dim_date": dim_date,
}
