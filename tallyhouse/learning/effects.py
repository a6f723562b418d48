"""Linear regression on target-encoded categorical features of any cardinality.

Each feature value has its own effect: the deviation of its mean label from the global mean, shrunk
to account for sampling noise. The effects stay in a DataFrame and are joined to the input rows, so
only one weight per feature needs to be fitted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.staging import LINE_KEY
from tallyhouse.scratch import materialize

_NUM_FOLDS = 8


@dataclass(frozen=True)
class EffectModel:
    """A fitted model: the `mean` label, per-value `effects` and informative features' `weights`."""

    traits: Mapping[str, Column]
    mean: float | None
    effects: DataFrame
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, Column], label: Column
    ) -> EffectModel:
        """Fit the model on all input rows.

        The weights are fitted by least squares on out-of-fold effects, which prevents target
        leakage through rare values.
        """
        features = {name: value.cast("string") for name, value in features.items()}
        fold = pmod(xxhash64(*LINE_KEY), lit(_NUM_FOLDS)).alias("fold")
        group_stats = materialize(
            df.groupBy(
                fold, *(value.alias(name) for name, value in features.items())
            ).agg(
                count("*").cast("double").alias("lines"),
                F.sum(label).alias("total"),
                F.sum(label * label).alias("squares"),
            )
        )
        mean = group_stats.agg(F.sum("total") / F.sum("lines")).head()[0]
        if mean is None:
            return cls(features, None, group_stats, {})
        group_stats = group_stats.withColumns(
            {
                "excess": col("total") - mean * col("lines"),
                "scatter": col("squares")
                - mean * (2 * col("total") - mean * col("lines")),
            }
        )
        effects, informative_features = _estimate_effects(group_stats, list(features))
        weights = _fit_feature_weights(group_stats, effects, informative_features)
        return cls(
            features,
            mean,
            effects.select("trait", "value", "effect").distinct(),
            weights,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Unseen feature values have zero effect.

        A model fitted on no rows returns an empty DataFrame.
        """
        if self.mean is None:
            return df.withColumn(output_col, lit(0.0)).limit(0)
        df = df.withColumn(output_col, lit(self.mean))
        for feature, weight in self.weights.items():
            effects = self.effects.where(col("trait") == feature).drop("trait")
            with_value = df.withColumn("value", self.traits[feature])
            df = (
                lookup_join(with_value, effects, ["value"], nulls_match=True)
                .withColumn(output_col, col(output_col) + weight * zeroifnull("effect"))
                .drop("value", "effect")
            )
        return df


def _estimate_effects(
    group_stats: DataFrame, features: list[str]
) -> tuple[DataFrame, list[str]]:
    """Return each value's overall and out-of-fold effects, and the informative features' names."""
    value_window = Window.partitionBy("trait", "value")
    fold_stats = materialize(
        group_stats.unpivot(
            ["fold", "lines", "excess", "scatter"], features, "trait", "value"
        )
        .groupBy("trait", "value", "fold")
        .agg(*(F.sum(name).alias(name) for name in ("lines", "excess", "scatter")))
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(value_window)
                for name in ("lines", "excess")
            }
        )
    )
    anova_stats = fold_stats.groupBy("trait").agg(
        F.sum("lines").alias("lines"),
        F.round(F.sum(col("lines") / col("all_lines"))).alias("values"),
        F.sum(col("lines") * col("all_lines")).alias("squared_sizes"),
        F.sum(col("excess") * col("all_excess") / col("all_lines")).alias("between"),
        F.sum("scatter").alias("scatter"),
    )
    shrinkage = {row.trait: _estimate_shrinkage(row) for row in anova_stats.collect()}
    prior = coalesce(*(when(col("trait") == name, k) for name, k in shrinkage.items()))
    out_of_fold_count = col("all_lines") - col("lines") + prior
    effects = fold_stats.withColumns(
        {
            "effect": col("all_excess") / (col("all_lines") + prior),
            "without_fold": try_divide(
                col("all_excess") - col("excess"), out_of_fold_count
            ),
        }
    )
    return effects, [name for name in features if math.isfinite(shrinkage[name])]


def _estimate_shrinkage(stats: Row) -> float:
    """Return a feature's smoothing pseudo-count: within-group over between-group variance.

    Both come from a one-way ANOVA. The result is infinite if noise explains all the variation.
    """
    num_rows = stats["lines"]
    num_values = stats["values"]
    if not 1 < num_values < num_rows:
        return math.inf
    within = max(stats.scatter - stats.between, 0) / (num_rows - num_values)
    between = (stats.between - (num_values - 1) * within) / (
        num_rows - stats.squared_sizes / num_rows
    )
    return within / between if between > 0 else math.inf


def _fit_feature_weights(
    group_stats: DataFrame, effects: DataFrame, features: list[str]
) -> dict[str, float]:
    if not features:
        return {}
    effect_cols = [f"effect_of_{feature}" for feature in features]
    for feature, name in zip(features, effect_cols):
        feature_effects = effects.where(col("trait") == feature).select(
            col("value").alias(feature), "fold", zeroifnull("without_fold").alias(name)
        )
        group_stats = lookup_join(
            group_stats, feature_effects, [feature, "fold"], "inner", nulls_match=True
        )
    terms = [*(f"lines * {name}" for name in effect_cols), "excess"]
    sums = group_stats.agg(
        *(expr(f"sum({a} * {b})") for a, b in product(effect_cols, terms))
    ).head()
    equations = np.reshape(sums, (len(effect_cols), -1))
    if not np.isfinite(equations).all():
        return {}
    return dict(
        zip(
            features,
            np.linalg.lstsq(equations[:, :-1], equations[:, -1], 1e-9)[0].tolist(),
        )
    )
