"""Predict the return probability of the most recent sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, rint

from tallyhouse.functions.dates import PERIOD_COLUMNS
from tallyhouse.learning import features
from tallyhouse.learning.effects import EffectModel
from tallyhouse.plans.staging import LINE_KEY

# Columns that the model reads from the processed lines.
INPUT_COLUMNS = (
    *LINE_KEY,
    *PERIOD_COLUMNS,
    "quantity",
    "unit_price",
    "discount",
    "category",
    "sales_channel",
    "is_returned",
)


def return_risk(processed: DataFrame) -> DataFrame:
    """Score the latest month's sales lines using historical return rates per feature value.

    Returns an empty DataFrame if there are no earlier lines to train on.
    """
    history, latest = features.split_latest_month(processed.where("quantity > 0"))
    feature_cols = {
        "category": features.clean_label("category"),
        "channel": features.clean_label("sales_channel"),
        "discount": rint(col("discount") * 10).cast("int"),
        "price": features.log_bucket("unit_price", steps_per_doubling=1),
    }
    model = EffectModel.fit(history, feature_cols, col("is_returned").cast("double"))
    predictions = model.predict(latest, "rate")
    probability = greatest(least("rate", lit(1.0)), lit(0.0))
    return predictions.select(
        *LINE_KEY, "is_returned", probability.alias("return_probability")
    )
