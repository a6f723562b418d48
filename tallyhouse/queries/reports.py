"""Sales reports on the processed lines from the initial build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import PERIOD_COLUMNS
from tallyhouse.plans.marts import CUSTOMER_ATTRIBUTES
from tallyhouse.plans.staging import LINE_KEY
from tallyhouse.queries.dataset import Dataset, create_scratch_warehouse
from tallyhouse.reports import (
    cube,
    customers,
    estimates,
    fulfilment,
    products,
    revenue,
    wide,
)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an order-level fact table with one row per invoice number."""
    lines = Dataset(spark, data_dir).processed(*revenue.INVOICE_INPUT_COLUMNS)
    return revenue.invoice_totals(lines)


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with YTD revenue and month-over-month and year-over-year growth."""
    lines = Dataset(spark, data_dir).processed(
        *PERIOD_COLUMNS, "invoice_no", "customer_id", "is_guest_customer", "net_amount"
    )
    return revenue.monthly_revenue_growth(lines)


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per channel, with rolling totals."""
    lines = Dataset(spark, data_dir).processed(
        "sales_channel", "invoice_date", "net_amount"
    )
    return revenue.daily_revenue_rolling(lines)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and orders by year, country, category and channel, with all subtotals."""
    return cube.revenue_cube(
        Dataset(spark, data_dir).processed(*cube.CUBE_INPUT_COLUMNS)
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates and returned revenue by category, channel and discount band."""
    lines = Dataset(spark, data_dir).processed(
        "category", "sales_channel", "quantity", "discount", "net_amount", "is_returned"
    )
    return fulfilment.return_rates(lines)


def shipping_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping costs by shipment provider, warehouse location and order priority."""
    lines = Dataset(spark, data_dir).processed(
        *fulfilment.ROUTE_COLUMNS, "shipping_cost"
    )
    return fulfilment.shipping_costs(lines)


def credit_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit line to the purchase it most likely reverses."""
    columns = (*LINE_KEY, "customer_id", "invoice_date", "quantity")
    return fulfilment.credit_matching(Dataset(spark, data_dir).processed_once(*columns))


def dim_customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer dimension with one row per customer, so joins do not fan out."""
    lines = Dataset(spark, data_dir).processed(
        *LINE_KEY, "customer_id", *CUSTOMER_ATTRIBUTES, "invoice_date", "net_amount"
    )
    return customers.dim_customers_current(lines)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each registered customer."""
    lines = Dataset(spark, data_dir).processed(*customers.RFM_INPUT_COLUMNS)
    return customers.customer_rfm(lines)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts grouped by first purchase month."""
    lines = Dataset(spark, data_dir).processed(
        "customer_id", "invoice_date", "quantity", "net_amount"
    )
    return customers.cohort_retention(lines)


def dim_products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each stock code's description and category."""
    lines = Dataset(spark, data_dir).processed(
        *LINE_KEY, "invoice_date", "description", "category"
    )
    return products.dim_products_history(lines)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and month."""
    lines = Dataset(spark, data_dir).processed(
        *PERIOD_COLUMNS, "category", "stock_code", "quantity", "net_amount"
    )
    return products.top_products(lines)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign each an ABC class."""
    lines = Dataset(spark, data_dir).processed("stock_code", "net_amount")
    return products.product_abc(lines)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought together, with co-occurrence counts and lift."""
    return products.product_pairs(
        Dataset(spark, data_dir).processed_once(*LINE_KEY, "quantity")
    )


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve recoded and renamed products to a canonical product key."""
    lines = Dataset(spark, data_dir).processed("stock_code", "description")
    return products.product_alias_groups(lines)


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized reporting table of sales with date, customer and product attributes."""
    lines = Dataset(spark, data_dir).processed_once(
        *LINE_KEY,
        "invoice_date",
        "description",
        "category",
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        *wide.MEASURES,
    )
    table = create_scratch_warehouse(spark).sales_wide
    table.replace(wide.sales_wide(lines))
    return table.read()


def approx_distinct_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct customers and orders per period."""
    lines = Dataset(spark, data_dir).processed(
        "invoice_no", "customer_id", "invoice_date"
    )
    sketch_table = create_scratch_warehouse(spark).monthly_sketches
    sketch_table.replace(estimates.monthly_sketches(lines))
    return estimates.estimate_distinct_by_period(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each month."""
    lines = Dataset(spark, data_dir).processed(
        "invoice_no", "invoice_date", "total_amount"
    )
    return estimates.order_value_percentiles(lines)
