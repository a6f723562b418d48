"""A quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

The Gaussian kernel is approximated as in Rahimi and Recht, "Random Features for Large-Scale
Kernel Machines" (2007), so fitting only requires sums over the labelled rows, with no sampling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
)

from tallyhouse.llm.arrays import flatten_lists, to_list_array
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.runtime import prepare_session
from tallyhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import materialized

ACCEPTANCE_THRESHOLD = 0.5

# Bin width of the calibration histogram. Ridge scores are clipped to [-1, 2] before binning.
_SCORE_STEP = 0.001


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample features for the kernel exp(-|(x - y) / length_scales|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, samples: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            samples @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights fitted to mean-centred labels, with an isotonic calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text with these statistics has label 1."""

        @arrow_udf("double")
        def quality_score(samples: pa.Array) -> pa.Array:
            ridge_scores = (
                self.prior + self.features(_to_feature_matrix(samples)) @ self.weights
            )
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return quality_score(statistics)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `statistics` of its full text, the model's only input."""
    prepare_session(docs.sparkSession)
    return docs.select("doc_id", _statistics_column().alias("statistics"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column in [0, 1]. Null text is scored as empty, and ids are ignored."""
    prepare_session(docs.sparkSession)
    return docs.withColumn("score", model.score(_statistics_column()))


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows scoring at least `ACCEPTANCE_THRESHOLD`, unchanged and without a shuffle."""
    prepare_session(docs.sparkSession)
    return docs.where(model.score(_statistics_column()) >= ACCEPTANCE_THRESHOLD)


def fit_quality_model(
    doc_features: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 384,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to the binary `labels.quality`, joined to `extract_features` output on `doc_id`.

    Labels with a null id or value are ignored, and multiple labels for one id are averaged. With
    no labels, every text scores 0.5. The kernel `bandwidth` is in standard deviations. Only the
    normal equations and a score histogram are collected, and neither grows with the data.
    """
    prepare_session(doc_features.sparkSession)
    targets = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    labelled = lookup_join(
        doc_features.select("doc_id", "statistics"), targets, ["doc_id"], "inner"
    )
    with materialized(labelled.select("statistics", "label")) as examples:
        stddev_exprs = (
            stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS))
        )
        prior, *stddevs = examples.agg(
            coalesce(avg("label"), lit(0.5)), *stddev_exprs
        ).head()
        # Floor the scales so that a near-constant statistic cannot dominate the kernel.
        scales = np.array([max(stddev or 0, 0.02) for stddev in stddevs])
        features = FourierFeatures.draw(bandwidth * scales, n_features, seed)

        gram, moments = _compute_normal_equations(examples, features, prior)
        inverse = np.linalg.inv(gram + ridge * np.eye(n_features))
        weights = inverse @ moments

        @arrow_udf("double")
        def leave_one_out_score(samples: pa.Array, label: pa.Array) -> pa.Array:
            """Return the leave-one-out prediction for each example."""
            basis = features(_to_feature_matrix(samples))
            leverage = ((basis @ inverse) * basis).sum(axis=1)
            self_influence = leverage * (label.to_numpy() - prior)
            return pa.array(prior + (basis @ weights - self_influence) / (1 - leverage))

        scored = examples.select(
            leave_one_out_score("statistics", "label").alias("score"), "label"
        )
        return QualityModel(features, prior, weights, *_fit_calibration(scored, prior))


def fit_isotonic_curve(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ascending scores. Return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, labels * counts, counts]):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.array(pools).T
    return score_sums / sizes, label_sums / sizes


def _statistics_column() -> Column:
    @arrow_udf("array<double>")
    def document_statistics(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * len(STATISTICS)
        return to_list_array(compute_text_statistics(texts).ravel(), offsets)

    return document_statistics(text_or_empty().cast("binary"))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return flatten_lists(statistics)[0].reshape(-1, len(STATISTICS))


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y as per-partition partial sums, then aggregate them element-wise."""
    size = len(features.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            basis = features(_to_feature_matrix(batch["statistics"]))
            augmented = np.column_stack([basis, batch["label"].to_numpy() - prior])
            products += augmented.T @ augmented
        cells = np.ravel_multi_index(np.triu_indices(size), products.shape)
        yield pa.record_batch({"cell": cells, "value": products.flat[cells]})

    partial_sums = examples.mapInArrow(compute_partial_sums, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((size, size))
    upper.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    products = upper + np.triu(upper, 1).T
    return products[:-1, :-1], products[:-1, -1]


def _fit_calibration(scored: DataFrame, prior: float) -> tuple[np.ndarray, np.ndarray]:
    clipped = greatest(lit(-1.0), least("score", lit(2.0)))
    score_bin = (F.round(clipped / _SCORE_STEP) * _SCORE_STEP).alias("step")
    histogram = (
        scored.select(score_bin, "label").groupBy("step").agg(avg("label"), count("*"))
    )
    return fit_isotonic_curve(
        *np.array(sorted(histogram.collect()) or [(prior, prior, 1)]).T
    )
