"""Impute missing shipping costs, which the line totals treat as zero."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, lit, when

from tallyhouse.functions.dates import PERIOD_COLUMNS
from tallyhouse.functions.numbers import is_finite
from tallyhouse.learning import features
from tallyhouse.learning.effects import EffectModel
from tallyhouse.plans.staging import LINE_KEY

_CATEGORICAL_FEATURES = (
    "shipment_provider",
    "order_priority",
    "warehouse_location",
    "country",
)

# Columns that the model reads from the processed lines.
INPUTS = (
    *LINE_KEY,
    *PERIOD_COLUMNS,
    *_CATEGORICAL_FEATURES,
    "quantity",
    "shipping_cost",
)


def shipping_cost_estimate(processed: DataFrame) -> DataFrame:
    """Estimate shipping for all lines with a null cost, and for the latest month as a holdout.

    Fits an additive model on the known costs from earlier months. Returns an empty DataFrame
    if there are none.
    """
    history, latest = features.split_latest_month(processed)
    categorical_cols = {
        name: features.clean_label(name) for name in _CATEGORICAL_FEATURES
    }
    feature_cols = {
        **categorical_cols,
        "service": concat_ws(
            "/",
            categorical_cols["shipment_provider"],
            categorical_cols["order_priority"],
        ),
        "units": features.log_bucket("quantity", steps_per_doubling=3),
    }
    cost = col("shipping_cost")
    model = EffectModel.fit(history.where(is_finite(cost)), feature_cols, cost)
    predictions = model.predict(
        latest.unionByName(history.where(cost.isNull())), "tariff"
    )
    estimate = greatest(when(is_finite(col("tariff")), col("tariff")), lit(0.0))
    return predictions.select(
        *LINE_KEY, "shipping_cost", estimate.alias("estimated_cost")
    )
