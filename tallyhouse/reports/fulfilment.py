"""Reports on returns, credit notes and shipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    when,
    zeroifnull,
)

from tallyhouse.functions.money import money_sum
from tallyhouse.functions.numbers import is_finite
from tallyhouse.operators.joins import asof_join, lookup_join, possible_matches
from tallyhouse.operators.ordering import compute_exact_percentiles
from tallyhouse.plans.staging import LINE_KEY
from tallyhouse.scratch import materialize

ROUTE_COLUMNS = ("shipment_provider", "warehouse_location", "order_priority")
_CUSTOMER_PRODUCT_KEY = ("customer_id", "stock_code")


def return_rates(processed: DataFrame, low_discount_up_to: float = 0.2) -> DataFrame:
    """Compute the line return rate and returned revenue by category, channel and discount band."""
    discount = col("discount")
    discount_band = (
        when(discount.isNull(), "UNKNOWN")
        .when(discount == 0, "NONE")
        .when(discount <= low_discount_up_to, "LOW")
        .otherwise("HIGH")
    )
    line_count = count("*")
    returned_count = count_if("is_returned")
    return (
        processed.where("quantity > 0")
        .groupBy("category", "sales_channel", discount_band.alias("discount_band"))
        .agg(
            line_count.alias("line_count"),
            returned_count.alias("returned_lines"),
            (returned_count / line_count).alias("return_rate"),
            money_sum("net_amount").alias("revenue"),
            money_sum("net_amount", only=col("is_returned")).alias("returned_revenue"),
        )
    )


def shipping_costs(processed: DataFrame) -> DataFrame:
    """Compute total, mean and exact percentile shipping costs by provider, warehouse and priority.

    Null and non-finite costs are excluded from the cost statistics.
    """
    cost = when(is_finite(col("shipping_cost")), col("shipping_cost"))
    histogram_df = materialize(
        processed.groupBy(*ROUTE_COLUMNS, cost.alias("cost")).count()
    )
    totals_df = histogram_df.groupBy(*ROUTE_COLUMNS).agg(
        F.sum("count").alias("line_count"),
        F.sum(col("cost") * col("count")).alias("total_cost"),
    )
    percentiles_df = compute_exact_percentiles(
        histogram_df.where(isnotnull("cost")),
        ROUTE_COLUMNS,
        "cost",
        {"median_cost": 50, "p95_cost": 95},
    )
    return lookup_join(
        totals_df, percentiles_df, ROUTE_COLUMNS, nulls_match=True
    ).select(
        *ROUTE_COLUMNS,
        "line_count",
        zeroifnull("value_count").alias("costed_lines"),
        "total_cost",
        (col("total_cost") / col("value_count")).alias("mean_cost"),
        "median_cost",
        "p95_cost",
    )


def credit_matching(processed: DataFrame) -> DataFrame:
    """Match each credit line to the purchase it most likely reverses, if there is one.

    An as-of join finds the customer's latest purchase of the product at or before the credit.
    """
    lines_df = processed.select(*LINE_KEY, "customer_id", "invoice_date", "quantity")
    credits_df = lines_df.where("quantity < 0")
    purchases_df = possible_matches(
        lines_df.where("quantity > 0"), credits_df, _CUSTOMER_PRODUCT_KEY
    )
    matched_df = asof_join(
        credits_df, purchases_df, _CUSTOMER_PRODUCT_KEY, "invoice_date", "purchase"
    )
    return matched_df.select(
        *lines_df.columns,
        col("purchase.invoice_no").alias("purchase_invoice_no"),
        col("purchase.invoice_date").alias("purchase_date"),
        col("purchase.quantity").alias("purchase_quantity"),
        datediff("invoice_date", "purchase.invoice_date").alias("days_since_purchase"),
    )
