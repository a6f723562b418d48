"""Edge cases for the date, number, money and text functions."""

import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tallyhouse.functions import dates, money, numbers, text
from tallyhouse.operators import clean
from tests.support import make_df, rows


def check(spark, data_type, function, cases):
    """Assert that `function` maps each input key in `cases` to its expected value."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    results = df.select(function(col("value"))).toArrow().column(0).to_pylist()
    assert dict(zip(cases, results)) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_try_parse_timestamp_accepts_only_valid_times_in_exact_format(
    spark, either_mode
):
    invalid = [
        None,
        "",
        "2021-02-29 00:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2020-1-01 00:00:00",
        "2020-01-01T00:00:00",
        "2020-01-01 00:00",
        " 2020-01-01 00:00:00",
        "2020-01-01 00:00:00\n",
        "2020-01-01 00:00:00Z",
    ]
    valid = ["2020-02-29 23:59:59", "2020-03-08 02:30:00", "1582-10-10 00:00:00"]
    cases = dict.fromkeys(invalid) | {
        time: datetime.fromisoformat(time) for time in valid
    }
    check(spark, "string", dates.try_parse_timestamp, cases)


def test_reformatting_export_timestamps_adds_seconds_and_preserves_dst_gap_times(spark):
    def reformat(value):
        return dates.format_timestamp(dates.parse_timestamp(value, dates.MINUTE_FORMAT))

    times = ["2020-03-08 02:30", "0099-01-01 00:00", "9999-12-31 23:59"]
    check(
        spark, "string", reformat, {None: None} | {time: f"{time}:00" for time in times}
    )


def test_parse_timestamp_error_includes_invalid_input(spark):
    with pytest.raises(SparkRuntimeException, match="tomorrow"):
        spark.range(1).select(dates.parse_timestamp(lit("tomorrow"))).collect()


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        datetime(2022, 5, 1, 0, 30, tzinfo=UTC): date(2022, 5, 1),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC): date(1969, 12, 31),
    }
    check(spark, "timestamp", dates.utc_date, cases)


def test_calendar_parts_use_iso_week_with_calendar_year(spark):
    parts_df = (
        spark.range(1)
        .withColumns(dates.calendar_parts(lit(date(2021, 1, 1))))
        .drop("id")
    )
    assert rows(parts_df) == [(2021, 1, 1, "Fri", 53, 1)]


def test_month_labels_are_english(spark):
    labels = {7: "2021-07 (July 2021)"}
    check(spark, "int", lambda month: dates.month_label(lit(2021), month), labels)


def test_try_integer(spark, either_mode):
    invalid = [
        None,
        "",
        "3.7",
        "2.0",
        "1e2",
        "1,200",
        "\t1",
        "1\n",
        "٣",
        str(2**63),
        "- 1",
    ]
    valid = {
        "+3": 3,
        "007": 7,
        " -12  ": -12,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    check(spark, "string", numbers.try_integer, dict.fromkeys(invalid) | valid)


def test_try_double(spark, either_mode):
    invalid = [None, "", ".", "NaN", "Infinity", "1e999", "12.5f", "1d", "0x1p3"]
    invalid += ["1,5", "5%", "1e"]
    valid = {"19.": 19.0, ".25": 0.25, " +1.25E1 ": 12.5, "1e-999": 0.0, "-4": -4.0}
    check(spark, "string", numbers.try_double, dict.fromkeys(invalid) | valid)


def test_nearest_integer(spark, either_mode):
    invalid = [None, math.nan, math.inf, -math.inf, 2.0**63, -1e19]
    valid = {0.5: 1, -2.5: -3, 0.49999999999999994: 0, -(2.0**63): -(2**63)}
    check(spark, "double", numbers.nearest_integer, dict.fromkeys(invalid) | valid)


def test_half_cents_round_away_from_zero_and_non_finite_amounts_are_null(spark):
    cases = {1.005: 1.01, -1.005: -1.01, 1.0049999999: 1.01, 1.00499: 1.0, 1e300: 1e300}
    cases[1_250_000_004.995] = 1_250_000_005.0
    check(
        spark,
        "double",
        money.to_the_cent,
        cases | dict.fromkeys([None, math.nan, math.inf]),
    )


def test_total_amount_matches_decimal_arithmetic(spark):
    rng = Random(1)
    lines = [
        (
            rng.randint(-50, 300),
            rng.randint(0, 99_999) / 1000,
            rng.randint(0, 8) / 8,
            4.995,
        )
        for _ in range(3000)
    ]
    lines_df = make_df(
        spark, "quantity bigint, price double, discount double, shipping double", lines
    )
    totals_df = lines_df.withColumn(
        "total", money.total_amount(*map(col, lines_df.columns))
    )
    for line in rows(totals_df):
        quantity, price, discount, shipping, total = (
            Decimal(str(value)) for value in line
        )
        exact_total = quantity * price * (1 - discount) + shipping
        assert total == exact_total.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_money_sums_are_exact_and_never_null(spark):
    amounts_df = make_df(
        spark, "amount double", [(1e13,), *[(0.01,)] * 1000, (-1e13,), (None,)]
    )
    sums_df = amounts_df.agg(
        money.money_sum("amount"), money.money_sum("amount", only=lit(False))
    )
    assert rows(sums_df) == [(10.0, 0.0)]


def test_text_normalization_uppercases_and_trims_only_spaces(spark):
    cases = {None: None, "  ": "", " côte ": "CÔTE", "straße": "STRASSE"}
    cases |= {"a\t": "A\t", "\xa0a": "\xa0A"}
    check(spark, "string", text.normalize_text, cases)
    check(spark, "string", text.fold_ascii, {" große é ": "GROßE é"})


def test_headers_are_normalized_except_helper_columns(spark):
    df = make_df(spark, "InvoiceNo string, ` UnitPrice ` double, _Year int", [])
    assert clean.normalize_headers(df).columns == ["invoiceno", "unitprice", "_Year"]
    uppercase_df = clean.normalize_headers(df, str.upper)
    assert uppercase_df.columns == ["INVOICENO", " UNITPRICE ", "_Year"]


def test_drop_negative_keeps_zero_null_and_nan(spark):
    df = make_df(
        spark, "a int, b double", [(0, 0.0), (-1, -1.0), (1, -0.1), (None, math.nan)]
    )
    assert rows(clean.drop_negative(df, ["a", "b"])) == [(0, 0.0), (None, "NaN")]


def test_audit_timestamp_requires_time_zone(spark):
    with pytest.raises(ValueError, match="zone"):
        clean.add_audit_timestamp(spark.range(1), "at", datetime(2022, 1, 1))
