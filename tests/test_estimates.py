"""Compare sketch-based approximations with exact results."""

import math

import pytest

from tallyhouse.queries import audits, reports
from tallyhouse.queries.models_sql import PROCESSED_SALES
from tallyhouse.queries.reports_sql import INVOICE_TOTALS
from tests.odd_data import write_dataset
from tests.support import get_dataset_folder, rows, run_sql


@pytest.fixture(scope="module", params=["retail", "odd", "empty"])
def folder(request, tmp_path_factory):
    if request.param == "retail":
        return get_dataset_folder("sf0.01")
    return write_dataset(
        tmp_path_factory.mktemp("data"), size=500 if request.param == "odd" else 0
    )


def query_exact_rows(sql, folder):
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profiles(spark, folder):
    profiles = rows(audits.approx_column_profile(spark, folder))
    assert len(profiles) == 17
    for name, *metrics in profiles:
        ((*counts, distinct_count),) = query_exact_rows(
            f"""SELECT count(*), count(*) - count({name}),
                count(*) FILTER (trim({name}::VARCHAR, ' ') = ''), count(DISTINCT {name})
            FROM raw_sales""",
            folder,
        )
        assert metrics == [*counts, approx_count(distinct_count)]


def test_hot_keys_appear_in_at_least_one_percent_of_rows(spark, folder):
    hot_keys_df = audits.approx_hot_keys(spark, folder)
    for name, other_name in (("customerid", "stockcode"), ("stockcode", "customerid")):
        actual_df = hot_keys_df.where(
            f"key_column = '{name}' AND {other_name} IS NULL"
        ).drop("key_column", other_name)
        expected = query_exact_rows(
            f"""SELECT {name}, count(*) AS n, (SELECT count(*) FROM raw_sales) AS total
            FROM raw_sales WHERE {name} IS NOT NULL GROUP BY 1 HAVING n * 100 >= total""",
            folder,
        )
        assert sorted(str(tuple(row)) for row in actual_df.collect()) == sorted(
            map(str, expected)
        )


def test_period_rollups_count_each_distinct_value_once(spark, folder):
    expected = query_exact_rows(
        f"""SELECT period, count(*), count(DISTINCT customer_id), count(DISTINCT invoice_no)
        FROM (
            SELECT *, unnest(['ALL ALL', strftime(invoice_date, 'YEAR %Y'),
                strftime(invoice_date, 'QUARTER %Y-Q') || quarter(invoice_date),
                strftime(invoice_date, 'MONTH %Y-%m')]) AS period
            FROM ({PROCESSED_SALES}))
        GROUP BY period ORDER BY period""",
        folder,
    )
    assert rows(reports.approx_distinct_by_period(spark, folder)) == [
        (
            *period.split(),
            line_count,
            approx_count(customer_count),
            approx_count(order_count),
        )
        for period, line_count, customer_count, order_count in expected
    ]


def test_order_value_percentiles_are_observed_values_within_rank_tolerance(
    spark, folder
):
    monthly_rows = query_exact_rows(
        f"""SELECT year(invoice_date), month(invoice_date), list_sort(list(total_amount))
        FROM ({INVOICE_TOTALS}) GROUP BY ALL""",
        folder,
    )
    totals_by_month = {(year, month): values for year, month, values in monthly_rows}
    estimates = rows(reports.approx_amount_quantiles(spark, folder))
    assert {row[:3] for row in estimates} == {
        (*m, p) for m in totals_by_month for p in (50, 90, 99)
    }
    for year, month, percentile, count, estimate in estimates:
        values = totals_by_month[year, month]
        min_rank = max(math.floor((percentile / 100 - 0.005) * count), 1)
        max_rank = math.ceil((percentile / 100 + 0.005) * count)
        assert count == len(values)
        assert estimate in values[min_rank - 1 : max_rank]
