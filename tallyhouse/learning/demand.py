"""Forecast daily order lines per category for the latest weeks and compare them with actuals."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.marts import with_date_key
from tallyhouse.scratch import materialize

# Number of most recent trading days used to estimate the demand level.
_RECENT_DAYS = 28

# Exponential decay half-lives, in days. The demand level changes faster than the category mix.
_LEVEL_HALF_LIFE = 14
_MIX_HALF_LIFE = 180

# Z-score range over which a category's recent share gradually replaces its long-term share.
_CHANCE, _CHANGE = 2, 5

_EPOCH_WEEKDAY = date(1970, 1, 1).weekday()


def demand_forecast(processed: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast the last `horizon_days` dates from the preceding history.

    Each forecast is the product of the recent overall demand level, a weekday factor and the
    category's share. The level and weekday factors are pooled across categories, because counts
    for small categories are mostly noise. Dates without any sales are treated as closed days or
    missing loads, not as zero demand.
    """
    sales = with_date_key(processed.where("quantity > 0"))
    actuals = materialize(
        sales.groupBy("category", "date_key").agg(count("*").alias("lines"))
    )
    last_date = lit(actuals.agg(F.max("date_key")).head()[0]).cast("date")
    first_date = date_sub(last_date, horizon_days - 1)

    history = actuals.where(col("date_key") < first_date)
    history = history.withColumn("day", unix_date("date_key"))
    daily_totals = sorted(history.groupBy("day").agg(F.sum("lines")).collect())
    days, line_counts = np.array(daily_totals or [(0, 1)]).T
    daily_forecast = lit(_forecast_lines_by_weekday(days, line_counts))[
        F.weekday("date_key")
    ]

    shares = _estimate_category_shares(history, days, line_counts)
    forecasts = shares.withColumn("date_key", explode(sequence(first_date, last_date)))
    return lookup_join(
        forecasts, actuals, ["category", "date_key"], nulls_match=True
    ).select(
        "category",
        "date_key",
        zeroifnull("lines").alias("actual_lines"),
        F.round(col("share") * daily_forecast, 6).alias("forecast_lines"),
    )


def _forecast_lines_by_weekday(
    days: np.ndarray, line_counts: np.ndarray
) -> list[float]:
    """Return the expected line count across all categories for each weekday, Monday first.

    A weekday's factor is the median of its ratios to the centered 7-day moving average, which is
    robust to bulk imports and level shifts.
    """
    start = np.searchsorted(days, days - 3)
    end = np.searchsorted(days, days + 4)
    cumulative = np.concatenate([[0], line_counts.cumsum()])
    ratios = line_counts * (end - start) / (cumulative[end] - cumulative[start])
    weekdays = (days + _EPOCH_WEEKDAY) % 7
    ratios_by_weekday = (ratios[weekdays == weekday] for weekday in range(7))
    factors = np.array(
        [np.median(sample) if len(sample) else 1.0 for sample in ratios_by_weekday]
    )

    recent = slice(-_RECENT_DAYS, None)
    weights = 0.5 ** ((days[-1] - days[recent]) / _LEVEL_HALF_LIFE)
    level = (weights @ line_counts[recent]) / (weights @ factors[weekdays[recent]])
    return (level * factors).tolist()


def _estimate_category_shares(
    history: DataFrame, days: np.ndarray, line_counts: np.ndarray
) -> DataFrame:
    """Estimate each category's long-term `share`, or its recent one after a significant shift."""
    last_day = int(days[-1])
    recent_start = int(days[-_RECENT_DAYS:][0])
    decayed_total = float(line_counts @ 0.5 ** ((last_day - days) / _MIX_HALF_LIFE))
    recent_total = int(line_counts[-_RECENT_DAYS:].sum())

    decayed_count = F.sum(
        col("lines") * F.pow(0.5, (last_day - col("day")) / _MIX_HALF_LIFE)
    )
    expected = decayed_count / decayed_total * recent_total
    residual = (
        zeroifnull(F.sum(when(col("day") >= recent_start, col("lines")))) - expected
    )
    z_score = F.abs(residual) / sqrt(expected + 1)
    blend_weight = greatest(
        least((z_score - _CHANCE) / (_CHANGE - _CHANCE), lit(1)), lit(0)
    )
    share = (expected + blend_weight * residual) / recent_total
    return history.groupBy("category").agg(share.alias("share"))
