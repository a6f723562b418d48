"""Tests for the quality classifier, including its accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import quality, queries
from tallyhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import (
    to_sorted_tuples,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_dataset_folder, make_df


def test_text_statistics_match_hand_computed_values():
    text = "aa B1 cccc.\naa B1 cccc."
    empty_stats, text_stats, _ = compute_text_statistics(pa.array(["", text, "aa B1"]))
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, text_stats)) == pytest.approx(
        {
            "letters": 12 / 23,
            "capitals": 2 / 23,
            "digits": 2 / 23,
            "spaces": 4 / 23,
            "line_feeds": 1 / 23,
            "stops": 2 / 23,
            "exclamations": 0,
            "symbols": 0,
            "log_words": np.log(7),
            "log_word_length": np.log(4),
            "short_words": 4 / 6,
            "vocabulary_growth": np.log(4) / np.log(7),
            "commonest_word": 2 / 6,
            "repeated_trigrams": 1 / 6,
            "repeated_lines": 1 / 2,
        }
    )


def test_random_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = quality.FourierFeatures.draw(scales, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_calibration_pools_adjacent_violators():
    curve = quality.fit_isotonic_curve(
        np.arange(4.0), np.array([0, 1, 0, 1]), np.array([1, 1, 3, 1])
    )
    assert [values.tolist() for values in curve] == [[0, 1.75, 3], [0, 0.25, 1]]


def test_distributed_fit_matches_closed_form_ridge_and_scores_edge_cases(spark):
    # Synthetic low-quality texts: prose with symbols after every word.
    texts = [
        generate_text(n, 50 + n).replace(" ", " " if n % 3 else "### ")
        for n in range(90)
    ]
    targets = np.array([n % 3 > 0 for n in range(90)], int)
    docs_df = documents(spark, [*enumerate(texts, 100), *make_edge_case_documents()])
    label_rows = [
        *enumerate(targets.tolist(), 100),
        (101, 1),
        (None, 0),
        (4, None),
        (999, 0),
    ]
    labels_df = make_df(spark, "doc_id long, quality int", label_rows)
    model = quality.fit_quality_model(
        quality.extract_features(docs_df), labels_df, n_features=64, ridge=0.1
    )

    features = model.features(compute_text_statistics(pa.array(texts)))
    gram = features.T @ features + 0.1 * np.eye(64)
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, features.T @ (targets - 2 / 3))
    )

    scores = [
        score
        for (score,) in to_sorted_tuples(quality.score_quality(docs_df, model), "score")
    ]
    assert len(scores) == docs_df.count() and all(0 <= score <= 1 for score in scores)
    accepted_df = quality.filter_by_quality(docs_df, model).where(
        "doc_id BETWEEN 100 AND 189"
    )
    assert to_sorted_tuples(accepted_df, "doc_id", "score") == [
        (100 + n, "theirs") for n in range(90) if n % 3
    ]


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(4, 1), (6, 1)], 1.0), ([(4, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, score):
    docs_df = documents(spark, make_edge_case_documents())
    labels_df = make_df(spark, "doc_id long, quality int", marks)
    model = quality.fit_quality_model(
        quality.extract_features(docs_df), labels_df, n_features=8
    )
    assert set(to_sorted_tuples(quality.score_quality(docs_df, model), "score")) == {
        (score,)
    }


def test_query_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_dataset_folder("sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels")
    true_labels = dict(to_sorted_tuples(labels_df, "doc_id", "quality"))
    scored = sorted(queries.quality_scores(spark, data_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scored)
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.95
    )

    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rescored = sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in scored]
    )
