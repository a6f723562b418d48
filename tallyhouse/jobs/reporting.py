"""Registry of the audits, reports and estimates computed from a warehouse's stored tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.audits import profiles, quality, reconciliation
from tallyhouse.jobs.daily import REQUIRED_COLUMNS
from tallyhouse.learning import demand, recommendations, returns, segments, shipping
from tallyhouse.operators.checks import check_not_null, check_unique
from tallyhouse.operators.periods import (
    loaded_months,
    count_rows_by_month,
    month_load_plan,
)
from tallyhouse.plans.history import invoice_line_history
from tallyhouse.plans.marts import DIMENSION_BUILDERS
from tallyhouse.reports import (
    cube,
    customers,
    estimates,
    fulfilment,
    products,
    revenue,
    wide,
)
from tallyhouse.sources import export
from tallyhouse.sources.schemas import LANDING_SCHEMA, invoice_time
from tallyhouse.sources.sinks import refresh_changed_months
from tallyhouse.sources.tables import create_empty_df
from tallyhouse.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]


def _make_table_report(report: Callable[..., DataFrame], *table_names: str) -> Report:
    return lambda warehouse: report(
        *(warehouse.table(name).read() for name in table_names)
    )


def _make_sales_report(report: Callable[[DataFrame], DataFrame]) -> Report:
    return _make_table_report(report, "processed_sales")


def _make_persisted_report(table_name: str, report: Report) -> Report:
    def write_report(warehouse: Warehouse) -> DataFrame:
        warehouse.table(table_name).replace(report(warehouse))
        return warehouse.table(table_name).read()

    return write_report


def _star_join_audit(warehouse: Warehouse) -> DataFrame:
    dimensions = {name: warehouse.table(name).read() for name in DIMENSION_BUILDERS}
    return reconciliation.star_join_audit(warehouse.fact_sales.read(), dimensions)


def _distinct_by_period(warehouse: Warehouse) -> DataFrame:
    sketches = warehouse.monthly_sketches
    refresh_changed_months(
        warehouse.processed_sales, sketches, estimates.monthly_sketches
    )
    return estimates.estimate_distinct_by_period(sketches.read())


def write_line_history(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Write the line history built from every version ever staged, and return the stored table."""
    warehouse.invoice_line_history.replace(invoice_line_history(staged))
    return warehouse.invoice_line_history.read()


def _read_landing(warehouse: Warehouse) -> DataFrame:
    landing = warehouse.raw_sales
    return (
        landing.read()
        if landing.exists()
        else create_empty_df(warehouse.spark, LANDING_SCHEMA)
    )


def _load_plan(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    export_counts = count_rows_by_month(export.records(lines), col("invoicedate"))
    return month_load_plan(
        export_counts, count_rows_by_month(_read_landing(warehouse), invoice_time())
    )


def _export_reconciliation(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    return reconciliation.source_landing_reconciliation(
        export.records(lines), _read_landing(warehouse)
    )


# Reports on an export's parsed lines, available before any of them are loaded.
EXPORT_REPORTS: dict[str, Callable[[DataFrame, Warehouse], DataFrame]] = {
    "dataset_profile": lambda lines, _warehouse: profiles.dataset_profile(lines),
    "month_load_plan": _load_plan,
    "source_landing_reconciliation": _export_reconciliation,
}

REPORTS: dict[str, Report] = {
    "loaded_months": _make_table_report(
        lambda df: loaded_months(df, invoice_time()), "raw_sales"
    ),
    "approx_column_profile": _make_table_report(profiles.column_profile, "raw_sales"),
    "approx_hot_keys": _make_table_report(profiles.hot_keys, "raw_sales"),
    "quality_by_month": _make_table_report(quality.quality_by_month, "stg_sales"),
    "rule_overlap": _make_table_report(quality.rule_overlap, "stg_sales"),
    "duplicate_key_audit": _make_table_report(quality.duplicate_key_audit, "stg_sales"),
    "dropped_rows": _make_persisted_report(
        "dropped_rows", _make_table_report(quality.dropped_rows, "stg_sales")
    ),
    "price_outliers": _make_sales_report(quality.price_outliers),
    "check_not_null": _make_table_report(
        partial(check_not_null, columns=REQUIRED_COLUMNS), "stg_sales"
    ),
    "check_unique": _make_sales_report(partial(check_unique, columns=["invoice_no"])),
    "layer_reconciliation": _make_table_report(
        reconciliation.layer_reconciliation,
        "raw_sales",
        "stg_sales",
        "processed_sales",
        "fact_sales",
    ),
    "incremental_drift": _make_table_report(
        reconciliation.incremental_drift, "raw_sales", "fact_sales"
    ),
    "star_join_audit": _star_join_audit,
    "invoice_totals": _make_sales_report(revenue.invoice_totals),
    "monthly_revenue_growth": _make_sales_report(revenue.monthly_revenue_growth),
    "daily_revenue_rolling": _make_sales_report(revenue.daily_revenue_rolling),
    "revenue_cube": _make_sales_report(cube.revenue_cube),
    "return_rates": _make_sales_report(fulfilment.return_rates),
    "shipping_costs": _make_sales_report(fulfilment.shipping_costs),
    "credit_matching": _make_sales_report(fulfilment.credit_matching),
    "dim_customers_current": _make_sales_report(customers.dim_customers_current),
    "customer_rfm": _make_sales_report(customers.customer_rfm),
    "cohort_retention": _make_sales_report(customers.cohort_retention),
    "dim_products_history": _make_sales_report(products.dim_products_history),
    "top_products": _make_sales_report(products.top_products),
    "product_abc": _make_sales_report(products.product_abc),
    "product_pairs": _make_sales_report(products.product_pairs),
    "product_alias_groups": _make_table_report(
        products.product_alias_groups, "dim_products"
    ),
    "sales_wide": _make_persisted_report(
        "sales_wide", _make_sales_report(wide.sales_wide)
    ),
    "approx_distinct_by_period": _distinct_by_period,
    "approx_amount_quantiles": _make_sales_report(estimates.order_value_percentiles),
    "return_risk": _make_sales_report(returns.return_risk),
    "shipping_cost_estimate": _make_sales_report(shipping.shipping_cost_estimate),
    "demand_forecast": _make_sales_report(demand.demand_forecast),
    "customer_segments": _make_sales_report(segments.customer_segments),
    "product_recommendations": _make_sales_report(
        recommendations.product_recommendations
    ),
}
