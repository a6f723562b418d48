"""Test reports and audits against hand-calculated results on small datasets."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.audits import quality, reconciliation
from tallyhouse.operators import periods
from tallyhouse.plans.history import invoice_line_history, get_lines_as_of
from tallyhouse.plans.marts import DIMENSION_BUILDERS, fact_sales
from tallyhouse.plans.processed import processed_sales
from tallyhouse.plans.staging import stage_deliveries, stg_sales
from tallyhouse.reports import cube, customers, fulfilment, products, revenue, wide
from tallyhouse.scratch import materialize
from tallyhouse.sources.schemas import LANDING_KEY, invoice_time, with_period
from tallyhouse.sources.sinks import build_incrementally
from tests.support import day, delivered, landed, rows, make_sale


def staged(spark, *records):
    return materialize(stg_sales(landed(spark, *records), day(1)))


def processed(spark, *records):
    return materialize(processed_sales(staged(spark, *records), day(1)))


def test_cube_distinguishes_null_country_from_subtotal(spark):
    sales_df = processed(
        spark,
        make_sale("A1", "S1"),
        make_sale("A1", "S2", category="Toys", discount=0.5),
        make_sale("A2", "S1", country=None, quantity=3),
        make_sale("A2", "S2"),
    )
    cube_df = cube.revenue_cube(sales_df).where("rolled_up IN (11, 15)")
    assert rows(
        cube_df, "rolled_up", "country", "line_count", "order_count", "net_amount"
    ) == [
        (11, "FRANCE", 3, 2, 25.0),
        (11, None, 1, 1, 30.0),
        (15, None, 4, 2, 55.0),
    ]


def test_growth_is_null_when_comparison_month_is_missing(spark):
    units_by_month = {"2020-01": 1, "2020-02": 3, "2020-04": 2, "2021-02": 6}
    records = [
        make_sale(month, "S1", f"{month}-05", quantity=units)
        for month, units in units_by_month.items()
    ]
    guest_sale = make_sale("G", "S1", "2020-04-06", customerid=None)
    assert rows(
        revenue.monthly_revenue_growth(processed(spark, *records, guest_sale))
    ) == [
        (2020, 1, 1, 1, 10.0, 0.0, 10.0, None, None),
        (2020, 2, 1, 1, 30.0, 0.0, 40.0, 2.0, None),
        (2020, 4, 2, 1, 30.0, 10.0, 70.0, None, None),
        (2021, 2, 1, 1, 60.0, 0.0, 60.0, None, 1.0),
    ]


def test_rolling_totals_use_calendar_days_not_trading_days(spark):
    sales_df = processed(
        spark, make_sale("A1", "S1", "2020-01-01"), make_sale("A2", "S1", "2020-01-08")
    )
    daily_totals = rows(revenue.daily_revenue_rolling(sales_df).drop("sales_channel"))
    assert len(daily_totals) == 8
    assert daily_totals[-2:] == [
        (date(2020, 1, 7), 0, 0.0, 10.0, 10.0),
        (date(2020, 1, 8), 1, 10.0, 10.0, 20.0),
    ]


def test_overflow_error_reports_invoice_and_amount(spark):
    with pytest.raises(
        SparkRuntimeException, match=r"invoice_no = A1 and \w+_amount = 1.0E40"
    ):
        revenue.invoice_totals(
            processed(spark, make_sale("A1", "S1", unitprice=1e40))
        ).collect()


def test_low_discount_band_includes_exactly_20_percent(spark):
    sales_df = processed(
        spark,
        *(
            make_sale("A1", f"S{i}", discount=discount)
            for i, discount in enumerate((None, 0.0, 0.1, 0.21))
        ),
        make_sale("A2", "S1", discount=0.2, returnstatus="Returned"),
        make_sale("CN1", "S1", quantity=-1, returnstatus="Returned"),
    )
    assert rows(
        fulfilment.return_rates(sales_df).drop("category", "sales_channel")
    ) == [
        ("HIGH", 1, 0, 0.0, 7.9, 0.0),
        ("LOW", 2, 1, 0.5, 17.0, 8.0),
        ("NONE", 1, 0, 0.0, 10.0, 0.0),
        ("UNKNOWN", 1, 0, 0.0, 0.0, 0.0),
    ]


@pytest.fixture(scope="module")
def shoppers(spark):
    """Return processed sales with changing customer and product attributes.

    Customer 1 moves to Spain, customer 2's only repeat transaction is a credit note,
    and product S1 is renamed from Mug to Cup and back.
    """
    return processed(
        spark,
        make_sale("A1", "S1", "2020-01-05"),
        make_sale("A2", "S1", "2020-01-06", customerid=2.0),
        make_sale(
            "CN1", "S1", "2020-02-01", customerid=2.0, quantity=-1, description="Cup"
        ),
        make_sale("A3", "S1", "2020-03-01", country="Spain", quantity=2),
        make_sale("A4", "S1", "2020-03-02", customerid=None),
    )


def test_cohort_retention_excludes_credit_notes(shoppers):
    assert rows(customers.cohort_retention(shoppers)) == [
        (date(2020, 1, 1), 0, 2, 2, 1.0, 20.0),
        (date(2020, 1, 1), 2, 2, 1, 0.5, 20.0),
    ]


def test_customer_dimension_uses_attributes_from_latest_line(shoppers):
    columns = (
        "customer_id",
        "country",
        "last_purchase_date",
        "total_orders",
        "lifetime_revenue",
    )
    assert rows(customers.dim_customers_current(shoppers), *columns) == [
        (1.0, "SPAIN", datetime(2020, 3, 1, 9), 2, 30.0),
        (2.0, "FRANCE", datetime(2020, 2, 1, 9), 2, 0.0),
    ]


def test_reverted_product_attributes_create_new_version(shoppers):
    assert rows(
        products.dim_products_history(shoppers).drop("stock_code", "category")
    ) == [
        (1, "Mug", date(2020, 1, 5), date(2020, 2, 1), False),
        (2, "Cup", date(2020, 2, 1), date(2020, 3, 1), False),
        (3, "Mug", date(2020, 3, 1), None, True),
    ]


def test_sales_wide_joins_current_customer_and_point_in_time_product(shoppers):
    assert rows(
        wide.sales_wide(shoppers), "invoice_no", "customer_country", "product_version"
    ) == [
        ("A1", "SPAIN", 1),
        ("A2", "FRANCE", 1),
        ("A3", "SPAIN", 3),
        ("A4", None, 3),
        ("CN1", "FRANCE", 2),
    ]


def test_star_join_audit_counts_unmatched_rows_and_fan_out(shoppers):
    dimensions = {name: build(shoppers) for name, build in DIMENSION_BUILDERS.items()}
    dimensions["dim_date"] = dimensions["dim_date"].where("month < 3")
    assert rows(reconciliation.star_join_audit(fact_sales(shoppers), dimensions)) == [
        ("dim_customers", 5, 1, 0, 2, 6, 2),
        ("dim_date", 5, 0, 2, 0, 3, 1),
        ("dim_products", 5, 0, 0, 5, 10, 2),
    ]


@pytest.fixture(scope="module")
def sellers(spark):
    prices = {"a": 60.0, "b": 20.0, "c": 7.5, "d": 7.5, "e": 5.0, "f": -9.0, None: 99.0}
    return processed(
        spark,
        *(make_sale("A1", code, unitprice=price) for code, price in prices.items()),
    )


def test_top_products_breaks_ties_by_stock_code(sellers):
    top_products_df = products.top_products(sellers, limit=3)
    assert rows(top_products_df, "sales_rank", "stock_code") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_next_abc_class_starts_when_preceding_share_is_exactly_80_or_95_percent(
    sellers,
):
    assert rows(
        products.product_abc(sellers), "stock_code", "cumulative_share", "abc_class"
    ) == [
        ("a", 0.6, "A"),
        ("b", 0.8, "A"),
        ("c", 0.875, "B"),
        ("d", 0.95, "B"),
        ("e", 1.0, "C"),
    ]


def test_price_of_exactly_five_times_median_is_not_an_outlier(spark):
    prices = (1.0, 2.0, 10.0, 10.0, 10.0, 50.0, 51.0)
    large_sample = [
        make_sale(f"A{i}", "S1", unitprice=price) for i, price in enumerate(prices)
    ]
    small_sample = [
        make_sale(f"A{i}", "S2", unitprice=price)
        for i, price in enumerate((1.0, 1.0, 99.0))
    ]
    outliers_df = quality.price_outliers(processed(spark, *large_sample, *small_sample))
    assert rows(outliers_df) == [
        ("A0", "S1", 1, 10, 7, "LOW"),
        ("A6", "S1", 51, 10, 7, "HIGH"),
    ]


def test_duplicate_key_audit_classifies_copies_conflicts_and_cross_month_duplicates(
    spark,
):
    originals = [
        make_sale(invoice_no, "S1")
        for invoice_no in ("copy", "conflict", "moved", "single")
    ]
    duplicates = [
        originals[0],
        make_sale("conflict", "S1", None),
        make_sale("moved", "S1", "2020-02-01"),
    ]
    assert rows(
        quality.duplicate_key_audit(staged(spark, *originals, *duplicates)).drop(
            "stock_code"
        )
    ) == [
        ("conflict", 2, 2, 1, 1, "CONFLICT"),
        ("copy", 2, 1, 2, 1, "COPY"),
        ("moved", 2, 2, 2, 2, "ACROSS_MONTHS"),
    ]


def test_late_rows_audit_classifies_resends_corrections_and_new_lines(spark):
    landing_df = landed(spark, make_sale("A1", "S1", "2022-12-30"))
    late_df = delivered(
        spark,
        make_sale("A1", "S1", "2022-12-30", landed_at=day(1)),
        make_sale("A1", "S1", "2022-12-30", quantity=2, landed_at=day(2)),
        make_sale("A2", "S1", "2022-12-01", landed_at=day(3)),
        make_sale("A3", "S1", "2023-01-01", landed_at=day(3)),
    )
    assert rows(reconciliation.late_rows_audit(landing_df, late_df)) == [
        (2022, 12, "CORRECTION", 1, 3),
        (2022, 12, "NEW_LINE", 1, 33),
        (2022, 12, "RESEND", 1, 2),
    ]


def test_drift_and_layer_reconciliation_detect_late_line_missing_from_fact(spark):
    initial_records = [
        make_sale("A1", "S1"),
        make_sale("A1", "S1"),
        make_sale("A2", "S1", None),
    ]
    records = [*initial_records, make_sale("late", "S1", quantity=2)]
    landing_df = landed(spark, *records)
    fact_df = fact_sales(processed(spark, *initial_records))
    drift_df = reconciliation.incremental_drift(landing_df, fact_df)
    assert rows(drift_df, "invoice_no", "incremental_rows", "rebuilt_rows") == [
        ("late", 0, 1)
    ]

    layers = (landing_df, staged(spark, *records), processed(spark, *records), fact_df)
    assert rows(reconciliation.layer_reconciliation(*layers)) == [
        (2020, 1, 3, 3, 3, 2, 1, 30.0, 10.0, False),
        (None, None, 1, 1, 0, 0, 0, 0.0, 0.0, True),
    ]


def test_source_to_landing_reconciliation_and_monthly_load_plan(spark):
    def make_landing_df(**month_by_invoice):
        return landed(
            spark,
            *(
                make_sale(invoice_no, None, f"2020-0{month}-05")
                for invoice_no, month in month_by_invoice.items()
            ),
        )

    source_df = make_landing_df(a=1, b=2, c=3, d=5)
    landing_df = make_landing_df(a=1, x=2, y=2, z=4)
    typed_source_df = source_df.withColumn("invoicedate", invoice_time())
    assert rows(
        reconciliation.source_landing_reconciliation(typed_source_df, landing_df)
    ) == [
        (2020, 1, 1, 1, 0, 0, "MATCHED"),
        (2020, 2, 1, 2, 1, 2, "DIFFERS"),
        (2020, 3, 1, 0, 1, 0, "NOT_LOADED"),
        (2020, 4, 0, 1, 0, 1, "NOT_IN_SOURCE"),
        (2020, 5, 1, 0, 1, 0, "NOT_LOADED"),
    ]
    assert rows(periods.loaded_months(landing_df, invoice_time()).drop("yr")) == [
        (1, 1, 1, True),
        (2, 2, 1, True),
        (3, 0, 0, False),
        (4, 1, 1, True),
    ]
    monthly_counts = [
        periods.count_rows_by_month(df, invoice_time())
        for df in (source_df, landing_df)
    ]
    assert rows(
        periods.month_load_plan(*monthly_counts), "mn", "status", "load_order"
    ) == [
        (1, "LOADED", None),
        (2, "LOADED", None),
        (3, "NEXT", 1),
        (5, "PENDING", 2),
    ]
    assert rows(periods.build_load_summary(*monthly_counts)) == [
        (1, "2020-03 (March 2020)", 1, 2, False)
    ]


def test_incremental_build_upserts_new_periods_and_quarantines_ambiguous_rows(
    spark, warehouse
):
    january_records = [make_sale("moved", "S1"), make_sale("contested", "S1")]
    february_records = [
        make_sale(invoice_no, "S1", "2020-02-01")
        for invoice_no in ("moved", "new", "contested", "contested")
    ]
    table = warehouse.raw_sales
    quarantine_table = warehouse.ambiguous_rows
    for records in (january_records, [*february_records, make_sale("late", "S1")]):
        batch_df = with_period(landed(spark, *records))
        build_incrementally(
            table,
            batch_df,
            LANDING_KEY,
            periods.new_periods,
            set_aside=quarantine_table,
        )
    stored_rows = rows(table.read(), "invoiceno", "invoice_month")
    assert stored_rows == [("contested", 1), ("moved", 2), ("new", 2)]
    assert (
        rows(quarantine_table.read(), "invoiceno", "invoice_month")
        == [("contested", 2)] * 2
    )


def test_line_history_tracks_correction_withdrawal_and_reinstatement(spark):
    changes = [
        {},
        {"description": "Cup"},
        {"quantity": 2},
        {"unitprice": None},
        {"quantity": 2},
    ]
    versions = (
        make_sale("A1", None, landed_at=day(day_number), **change)
        for day_number, change in enumerate(changes, 1)
    )
    history_df = materialize(
        invoice_line_history(stage_deliveries(delivered(spark, *versions)))
    )
    assert rows(
        history_df, "version_no", "quantity", "valid_from", "valid_to", "end_reason"
    ) == [
        (1, 1, day(1), day(3), "CORRECTED"),
        (2, 2, day(3), day(4), "WITHDRAWN"),
        (3, 2, day(5), None, None),
    ]
    snapshots = [
        rows(get_lines_as_of(history_df, day(day_number)), "quantity")
        for day_number in (2, 3, 4, 9)
    ]
    assert snapshots == [[(1,)], [(2,)], [], [(2,)]]
