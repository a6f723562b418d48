"""The sales fact denormalized with its dimensions, for tools that need a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.dates import calendar_parts
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.marts import with_date_key
from tallyhouse.plans.staging import LINE_KEY
from tallyhouse.reports.customers import dim_customers_current
from tallyhouse.reports.products import build_daily_product_versions

MEASURES = ("quantity", "net_amount", "total_amount", "is_returned")


def sales_wide(processed: DataFrame) -> DataFrame:
    """Enrich each sales line with calendar, current customer and point-in-time product attributes.

    The product version comes from an equi-join on stock code and date. A range join on validity
    dates would compare every sale of a product with each of its versions.
    """
    calendar_cols = calendar_parts(col("date_key"))
    sales_df = with_date_key(processed).select(
        *LINE_KEY,
        "customer_id",
        "date_key",
        *MEASURES,
        *(
            calendar_cols[name].alias(name)
            for name in ("day_name", "week_number", "quarter")
        ),
    )
    customers_df = dim_customers_current(processed).select(
        "customer_id",
        col("country").alias("customer_country"),
        col("total_orders").alias("customer_orders"),
    )
    products_df = build_daily_product_versions(processed).select(
        "stock_code",
        "date_key",
        col("version_no").alias("product_version"),
        col("description").alias("product_description"),
        col("category").alias("product_category"),
    )
    return lookup_join(
        lookup_join(sales_df, customers_df, ["customer_id"]),
        products_df,
        ["stock_code", "date_key"],
    )
