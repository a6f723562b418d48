"""The ML models beat simple baselines on held-out data, without leaking that data into training."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from tallyhouse.learning import recommendations
from tallyhouse.learning.demand import demand_forecast
from tallyhouse.learning.recommendations import product_recommendations
from tallyhouse.learning.returns import return_risk
from tallyhouse.learning.segments import customer_segments
from tallyhouse.learning.shipping import shipping_cost_estimate
from tallyhouse.plans.processed import processed_sales
from tallyhouse.plans.staging import stg_sales
from tallyhouse.queries import learning
from tallyhouse.queries.models_sql import PROCESSED_SALES
from tallyhouse.queries.reports_sql import CUSTOMER_RFM
from tallyhouse.scratch import materialize
from tests.odd_data import LOADED_MONTHS, generate_edge_case_sales
from tests.support import get_dataset_folder, day, landed, rows, run_sql, make_sale

LINE_KEY = ["invoice_no", "stock_code"]
CUSTOMER_PRODUCT_KEY = ["customer_id", "stock_code"]


@pytest.fixture(scope="module")
def folder():
    return get_dataset_folder("sf0.01")


@pytest.fixture(scope="module")
def retail(folder):
    """Return the retail sales as a pandas DataFrame, treating null categoricals as their own level."""
    lines = run_sql(PROCESSED_SALES, folder).to_pandas()
    lines = lines.fillna(
        dict.fromkeys(["category", "shipment_provider", "order_priority"], "none")
    )
    month_index = lines.invoice_year * 12 + lines.invoice_month
    return lines.assign(held_out=month_index == month_index.max())


@pytest.fixture(scope="module")
def odd_lines(spark):
    return processed(spark, *generate_edge_case_sales(Random(10), 400, LOADED_MONTHS))


def processed(spark, *records):
    return materialize(
        processed_sales(stg_sales(landed(spark, *records), day(1)), day(1))
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def override_last_month_values(lines_df, **overrides):
    is_last_month = expr("invoice_year = 2020 AND invoice_month = 3")
    return lines_df.withColumns(
        {
            name: when(is_last_month, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def test_return_risk_beats_category_rate_baseline(spark, folder, retail):
    sales = retail[retail.quantity > 0]
    train = sales[~sales.held_out]
    holdout = sales[sales.held_out]
    scores = to_pandas(learning.return_risk(spark, folder))
    scored = holdout.merge(scores, on=[*LINE_KEY, "is_returned"])
    category_rates = train.groupby("category").is_returned.mean()
    baseline = scored.category.map(category_rates).fillna(train.is_returned.mean())

    assert len(scores) == len(scored) == len(holdout)
    brier_score = ((scored.return_probability - scored.is_returned) ** 2).mean()
    assert brier_score < ((baseline - scored.is_returned) ** 2).mean()


def test_return_risk_does_not_leak_holdout_labels(odd_lines):
    scores = to_pandas(return_risk(odd_lines).orderBy(*LINE_KEY)).return_probability
    altered_df = return_risk(override_last_month_values(odd_lines, is_returned=True))
    assert scores.between(0, 1).all()
    assert np.allclose(
        scores, to_pandas(altered_df.orderBy(*LINE_KEY)).return_probability
    )


@pytest.mark.parametrize(
    ("status", "expected"), [("Not Returned", 0.0), ("Returned", 1.0)]
)
def test_return_risk_with_single_class_training_data(spark, status, expected):
    unseen_record = make_sale("A2", None, "2020-02-01", category=None, discount=None)
    lines_df = processed(
        spark, make_sale("A1", "S1", returnstatus=status), unseen_record
    )
    assert rows(return_risk(lines_df)) == [("A2", None, False, pytest.approx(expected))]


def test_shipping_estimates_beat_carrier_mean_baseline(spark, folder, retail):
    service_key = ["shipment_provider", "order_priority"]
    train = retail[~retail.held_out]
    to_score = retail[retail.held_out | retail.shipping_cost.isna()]
    estimates = to_pandas(learning.shipping_cost_estimate(spark, folder))
    scored = to_score.merge(estimates, on=[*LINE_KEY, "shipping_cost"])
    service_means = train.groupby(service_key).shipping_cost.mean().rename("usual")
    baseline = scored.join(service_means, on=service_key).usual.fillna(
        train.shipping_cost.mean()
    )

    assert len(estimates) == len(scored) == len(to_score)
    mae = (scored.estimated_cost - scored.shipping_cost).abs().mean()
    assert mae < 0.7 * (baseline - scored.shipping_cost).abs().mean()


def test_shipping_estimates_do_not_leak_holdout_costs(odd_lines):
    costs = to_pandas(
        shipping_cost_estimate(odd_lines).orderBy(*LINE_KEY)
    ).estimated_cost
    altered_df = shipping_cost_estimate(
        override_last_month_values(odd_lines, shipping_cost=99.0)
    )
    assert np.isfinite(costs).all() and (costs >= 0).all()
    assert np.allclose(costs, to_pandas(altered_df.orderBy(*LINE_KEY)).estimated_cost)


@pytest.mark.parametrize("cost", [0.0, 4.5])
def test_shipping_estimates_with_single_known_cost(spark, cost):
    unseen_record = make_sale(
        "A2", "S1", "2020-02-01", shippingcost=None, shipmentprovider=None
    )
    lines_df = processed(spark, make_sale("A1", "S1", shippingcost=cost), unseen_record)
    assert rows(shipping_cost_estimate(lines_df)) == [
        ("A2", "S1", None, pytest.approx(cost))
    ]


def test_models_beat_baselines_with_high_cardinality_categories_and_carriers(spark):
    rng = Random(12)
    return_rates, tariffs = ([rng.random() for _ in range(3000)] for _ in range(2))
    records = [
        make_sale(
            f"A{n}",
            "S1",
            "2020-01-05" if n < 36_000 else "2020-02-05",
            category=f"C{(group_id := n % 3000)}",
            shipmentprovider=f"P{group_id}",
            returnstatus=(
                "Returned" if rng.random() < return_rates[group_id] else "Not Returned"
            ),
            shippingcost=10 + 5 * tariffs[group_id] + rng.gauss(0, 2),
        )
        for n in range(45_000)
    ]
    lines_df = processed(spark, *records)
    train, holdout = (
        to_pandas(lines_df.where(f"invoice_month = {month}")) for month in (1, 2)
    )
    holdout = holdout.merge(to_pandas(return_risk(lines_df)))
    holdout = holdout.merge(to_pandas(shipping_cost_estimate(lines_df)))

    baseline_rate = holdout.category.map(train.groupby("category").is_returned.mean())
    risks = (holdout.return_probability, baseline_rate)
    model_error, baseline_error = (
        ((risk - holdout.is_returned) ** 2).mean() for risk in risks
    )
    assert model_error < baseline_error
    baseline_cost = holdout.shipment_provider.map(
        train.groupby("shipment_provider").shipping_cost.mean()
    )
    costs = (holdout.estimated_cost, baseline_cost)
    model_error, baseline_error = (
        (cost - holdout.shipping_cost).abs().mean() for cost in costs
    )
    assert model_error < baseline_error


def test_demand_forecast_beats_recent_mean_baseline(spark, folder, retail):
    sales = retail[retail.quantity > 0]
    dates = sales.invoice_date.dt.normalize()
    is_train = dates <= dates.max() - pd.Timedelta(days=28)
    recent_sales = sales[dates.isin(sorted(set(dates[is_train]))[-28:])]
    forecast = to_pandas(learning.demand_forecast(spark, folder)).fillna(
        {"category": "none"}
    )
    baseline = forecast.category.map(recent_sales.category.value_counts() / 28).fillna(
        0
    )

    known_categories = set(sales[is_train].category)
    assert len(forecast) == 28 * len(known_categories)
    assert (
        forecast.actual_lines.sum()
        == sales[~is_train].category.isin(known_categories).sum()
    )
    error = (forecast.forecast_lines - forecast.actual_lines).abs().sum()
    assert error < (baseline - forecast.actual_lines).abs().sum()


def test_demand_forecast_does_not_leak_horizon_data(spark):
    history = [
        make_sale(f"A{n}", "S1", f"2020-01-{n + 1:02d}", category=None)
        for n in range(14)
    ]
    spike = [make_sale(f"B{n}", "S1", "2020-03-01", category=None) for n in range(50)]
    new_category_sale = make_sale("C1", "S1", "2020-02-03", category="Toys")
    forecast = to_pandas(
        demand_forecast(processed(spark, *history, *spike, new_category_sale))
    )
    assert forecast.category.isna().all()
    assert sorted(forecast.actual_lines) == [0] * 27 + [50]
    assert np.allclose(forecast.forecast_lines, 1)


def test_old_bulk_import_does_not_distort_weekday_seasonality(spark):
    dates = pd.date_range("2020-01-01", "2020-06-30").strftime("%Y-%m-%d")
    daily_sales = [make_sale(f"A{date}", "S1", date) for date in dates]
    bulk_sales = [make_sale(f"B{n}", "S1", "2020-01-15") for n in range(500)]
    forecast = to_pandas(demand_forecast(processed(spark, *daily_sales, *bulk_sales)))
    assert np.allclose(forecast.forecast_lines, 1, atol=0.2)


def test_demand_forecast_captures_level_shift_in_one_category(spark):
    daily_df = spark.range(170).selectExpr(
        "date_add(DATE '2020-01-01', int(id)) AS invoice_date",
        "stack(2, 'risen', if(id < 102, 20, 400), 'steady', 30) AS (category, lines)",
    )
    lines_df = daily_df.selectExpr(
        "invoice_date", "category", "explode(sequence(1, lines)) AS quantity"
    )
    forecast_df = (
        demand_forecast(lines_df).select("category", "forecast_lines").distinct()
    )
    assert rows(forecast_df) == [("risen", 400), ("steady", 30)]


def test_segments_converge_and_are_tighter_than_spend_quintiles(spark, folder):
    rfm = run_sql(CUSTOMER_RFM, folder).to_pandas()
    customers = rfm.merge(to_pandas(learning.customer_segments(spark, folder)))
    log_features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert len(customers) == len(rfm)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert customers.groupby("segment").monetary.mean().is_monotonic_increasing
    assert (distances.argmin(axis=1) + 1 == customers.segment).mean() >= 0.95
    assert compute_inertia(customers.segment) <= compute_inertia(customers.m_score)


@pytest.mark.parametrize(
    ("spends", "segments"),
    [
        ([5], [1]),
        ([-3, 0, 7, 7, 90], [1, 1, 2, 2, 3]),
        ([1] * 30 + [2, 4, 8, 16], [1] * 30 + [2, 3, 4, 5]),
    ],
)
def test_few_distinct_customer_profiles_each_get_own_segment(spark, spends, segments):
    records = [
        make_sale(f"A{n}", "S1", customerid=n, unitprice=spend)
        for n, spend in enumerate(spends)
    ]
    assignments = rows(
        customer_segments(processed(spark, *records)), "customer_id", "segment"
    )
    assert [segment for _, segment in sorted(assignments)] == segments


def test_recommendations_exclude_purchases_and_perform_near_popularity_baseline(
    spark, folder, retail
):
    sales = retail[retail.quantity > 0].dropna(subset=CUSTOMER_PRODUCT_KEY)
    purchased = sales[~sales.held_out][CUSTOMER_PRODUCT_KEY].drop_duplicates()
    holdout_pairs = set(
        sales[sales.held_out][CUSTOMER_PRODUCT_KEY].itertuples(index=False, name=None)
    )
    ranked = to_pandas(learning.product_recommendations(spark, folder))
    by_customer = ranked.sort_values("recommendation_rank").groupby("customer_id")

    assert set(ranked.customer_id) == set(purchased.customer_id)
    assert all(
        list(ranks) == list(range(1, 11))
        for _, ranks in by_customer.recommendation_rank
    )
    assert (
        by_customer.score.is_monotonic_decreasing.all()
        and np.isfinite(ranked.score).all()
    )
    assert (
        ranked.merge(purchased).empty
        and not ranked.duplicated(CUSTOMER_PRODUCT_KEY).any()
    )

    popular_codes = list(purchased.stock_code.value_counts().index)
    baseline = {
        (customer, code)
        for customer, codes in purchased.groupby("customer_id")
        .stock_code.agg(set)
        .items()
        for code in [code for code in popular_codes if code not in codes][:10]
    }
    hits = holdout_pairs & set(
        ranked[CUSTOMER_PRODUCT_KEY].itertuples(index=False, name=None)
    )
    assert len(hits) >= 0.9 * len(holdout_pairs & baseline)


def test_recommendations_scale_partition_count_without_changing_results(
    spark, monkeypatch
):
    rng = Random(3)
    purchases = {customer: rng.sample(range(40), customer) for customer in range(1, 41)}
    records = [
        make_sale(
            f"A{customer}", f"S{code}", customerid=customer, category=f"kind {code % 2}"
        )
        for customer, codes in purchases.items()
        for code in codes
    ]
    lines_df = processed(spark, *records, make_sale("B1", "S1", "2020-02-01"))
    expected = rows(product_recommendations(lines_df))
    for name, value in {
        "_ROWS_PER_TASK": 50,
        "_RUN_LENGTH": 4,
        "_BROADCAST_PLACES": 9,
    }.items():
        monkeypatch.setattr(recommendations, name, value)
    ranked_df = product_recommendations(lines_df)
    assert rows(ranked_df) == expected and ranked_df.rdd.getNumPartitions() > 20
    assert len(expected) == sum(
        min(10, 40 - len(codes)) for codes in purchases.values()
    )


def test_recommendations_use_category_affinity_and_stop_when_catalog_is_exhausted(
    spark,
):
    purchases = {1: ["toy1", "toy2"], 2: ["pan1", "pan2"], 3: ["toy1", "toy2", "toy3"]}
    purchases[3] += ["pan1", "pan2", "pan3"]
    records = [
        make_sale(f"A{customer}", code, customerid=customer, category=code[:3])
        for customer, codes in purchases.items()
        for code in codes
    ]
    holdout = [
        make_sale("B1", code, "2020-02-01", customerid=1) for code in ("toy3", "new")
    ]
    ranked_df = product_recommendations(processed(spark, *records, *holdout))
    # Twice as many buyers outweighs the category affinity from two purchases; affinity breaks ties.
    assert [row[2] for row in rows(ranked_df)] == [
        *["pan1", "pan2", "toy3", "pan3"],
        *["toy1", "toy2", "pan3", "toy3"],
    ]


@pytest.mark.parametrize(
    "estimate",
    [return_risk, shipping_cost_estimate, demand_forecast, product_recommendations],
)
def test_no_predictions_without_training_data(spark, estimate):
    assert estimate(processed(spark, make_sale("A1", "S1"))).count() == 0
    assert estimate(processed(spark)).count() == 0


def test_no_segments_without_customers(spark):
    assert (
        customer_segments(
            processed(spark, make_sale("A1", "S1", customerid=None))
        ).count()
        == 0
    )
