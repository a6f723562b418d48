"""Tests that the customer dimension shuffles each order once and avoids skew from resellers."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, second, sha2

from tallyhouse.plans.marts import dim_customers
from tests.support import make_df, rows, measure_shuffle_writes

ATTRIBUTE_EXPRESSIONS = (
    "'FRANCE' AS country",
    "string(NULL) AS payment_method",
    "'ONLINE' AS sales_channel",
    "false AS is_guest_customer",
)


def orders(spark, num_rows, customer_expr, invoice_expr):
    return spark.range(0, num_rows, 1, 2).selectExpr(
        f"double({customer_expr}) AS customer_id",
        f"string({invoice_expr}) AS invoice_no",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ'2020-01-05 09:00:00') AS invoice_date",
        *ATTRIBUTE_EXPRESSIONS,
    )


def test_regular_customer_orders_are_shuffled_once(spark):
    lines_df = orders(spark, 20_000, "id % 10000", "id")
    baseline_writes = measure_shuffle_writes(
        spark, lines_df.repartition("customer_id").toArrow
    )
    actual_writes = measure_shuffle_writes(spark, dim_customers(lines_df).toArrow)
    assert sum(size for _, size in actual_writes) < 1.5 * sum(
        size for _, size in baseline_writes
    )
    assert rows(dim_customers(lines_df).groupBy("total_orders").count()) == [
        (2, 10_000)
    ]


def test_reseller_lines_are_aggregated_before_shuffle(spark):
    lines_df = orders(spark, 150_000, "id DIV 149999", "id % 100")
    assert (
        sum(
            count
            for count, _ in measure_shuffle_writes(
                spark, dim_customers(lines_df).toArrow
            )
        )
        < 1000
    )
    assert rows(dim_customers(lines_df), "customer_id", "total_orders") == [
        (0.0, 100),
        (1.0, 1),
    ]


def test_edge_case_ids_give_same_result_regardless_of_skew_threshold(
    spark, monkeypatch
):
    customer_ids = [0.0, -0.0, 0.0, float("nan"), float("nan"), None, 7.0]
    values = [
        (customer_id, f"A{n // 2}", datetime(2020, 1, n + 1))
        for n, customer_id in enumerate(customer_ids)
    ]
    schema = "customer_id double, invoice_no string, invoice_date timestamp_ntz"
    lines_df = make_df(spark, schema, values).selectExpr("*", *ATTRIBUTE_EXPRESSIONS)
    metric_exprs = (
        "day(first_purchase_date)",
        "day(last_purchase_date)",
        "total_orders",
    )
    for skew_threshold in (0, 2, 3):
        monkeypatch.setattr("tallyhouse.plans.marts.MAX_LINES_TOGETHER", skew_threshold)
        result_df = dim_customers(lines_df).selectExpr("customer_id", *metric_exprs)
        assert rows(result_df) == [(0.0, 1, 3, 2), (7.0, 7, 7, 1), ("NaN", 4, 5, 2)]


def test_dictionary_encoding_common_attributes_reduces_shuffle_bytes(spark):
    country = sha2((F.hash("invoice_no") % 100).cast("string"), 256)
    lines_df = orders(spark, 20_000, "id % 1000", "id").withColumn("country", country)
    baseline_writes = measure_shuffle_writes(
        spark, lines_df.repartition("customer_id").toArrow
    )
    actual_writes = measure_shuffle_writes(
        spark, lambda: dim_customers(lines_df).toArrow()
    )
    assert sum(size for _, size in actual_writes) < 0.7 * sum(
        size for _, size in baseline_writes
    )


@pytest.mark.parametrize("codes", [0, 2, 100])
def test_result_is_same_with_and_without_dictionary_encoding(spark, monkeypatch, codes):
    monkeypatch.setattr("tallyhouse.operators.codes.MAX_CODES", codes)
    countries = lit([None, "", " ", "FRANCE", "X" * 1000])
    lines_df = orders(spark, 60, "id % 2", "id % 4")
    lines_df = lines_df.withColumn("country", countries[second("invoice_date") % 5])
    expected_df = lines_df.groupBy(
        lines_df.drop("invoice_no", "invoice_date").columns
    ).agg(F.min("invoice_date"), F.max("invoice_date"), count_distinct("invoice_no"))
    assert rows(dim_customers(lines_df)) == rows(expected_df)
