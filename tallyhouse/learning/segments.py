"""Segment customers with k-means on recency, frequency and monetary value (RFM).

MLlib's k-means starts from random centroids that depend on the partitioning. This implementation
starts from the spend quintiles, so segments are reproducible and never fit worse than the quintiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.reports.customers import customer_rfm
from tallyhouse.scratch import materialize

NUM_SEGMENTS = 5

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")
_FEATURE_COLUMNS = ("x", "y", "z")

# Stop iterating once at most this fraction of customers would be reassigned.
_CONVERGENCE_THRESHOLD = 0.02

Point = tuple[float, ...]


def customer_segments(processed: DataFrame) -> DataFrame:
    """Assign each customer a `segment` from 1 (lowest mean spend) to 5.

    Customers are clustered on their standardized, log-transformed RFM values. If there are fewer
    than five distinct feature vectors, each one becomes a segment.
    """
    points = materialize(_standardize_features(customer_rfm(processed)))
    centroids = [
        _get_centroid(cluster)
        for cluster in _compute_cluster_stats(points, F.col("m_score"))
    ]
    segment = lit(None).cast("int")
    if centroids:
        centroids, clusters = _run_kmeans(points, centroids)
        ids_by_spend = [
            cluster.group
            for cluster in sorted(clusters, key=lambda cluster: cluster.spend)
        ]
        segment = array_position(
            lit(ids_by_spend), _nearest_centroid(centroids)["number"]
        ).cast("int")
    return points.select("customer_id", *_RFM_COLUMNS, segment.alias("segment"))


def _standardize_features(customers: DataFrame) -> DataFrame:
    log_cols = [log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS]
    stats = customers.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).head()
    return customers.withColumns(
        {
            name: (col - mean) / stddev if has_variance else lit(0.0)
            for name, col, (mean, stddev, has_variance) in zip(
                _FEATURE_COLUMNS, log_cols, stats
            )
        }
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its index, `number`."""

    def build_distance_sql(index: int, centroid: Point) -> str:
        squares = (
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_FEATURE_COLUMNS, centroid)
        )
        return f"struct({' + '.join(squares)} AS distance, {index} AS number)"

    candidates = ", ".join(build_distance_sql(*item) for item in enumerate(centroids))
    return expr(f"array_min(array({candidates}))")


def _compute_cluster_stats(
    points: DataFrame, cluster_id: Column, previous_id: Column | None = None
) -> list[Row]:
    """Compute each cluster's centroid, mean spend, size and reassignment count in one scan."""
    is_reassigned = lit(True) if previous_id is None else cluster_id != previous_id
    stats = points.groupBy(cluster_id.alias("group")).agg(
        *(avg(name).alias(name) for name in _FEATURE_COLUMNS),
        avg("monetary").alias("spend"),
        count("*").alias("size"),
        count_if(is_reassigned).alias("newcomers"),
        expr(
            " OR ".join(f"min({name}) < max({name})" for name in _FEATURE_COLUMNS)
        ).alias("mixed"),
    )
    return sorted(stats.collect())


def _get_centroid(row: Row) -> Point:
    return tuple(row[name] for name in _FEATURE_COLUMNS)


def _run_kmeans(
    points: DataFrame, centroids: list[Point]
) -> tuple[list[Point], list[Row]]:
    """Run Lloyd's algorithm until convergence and return the centroids and their cluster stats.

    Every iteration that reassigns customers lowers the within-cluster sum of squares, so the loop
    always terminates.
    """
    clusters = _compute_cluster_stats(points, _nearest_centroid(centroids)["number"])
    while True:
        assignment = _nearest_centroid(centroids)
        means = [_get_centroid(cluster) for cluster in clusters]
        splittable_ids = [cluster.group for cluster in clusters if cluster.mixed]
        if len(clusters) < NUM_SEGMENTS and splittable_ids:
            farthest_points = points.where(
                assignment["number"].isin(splittable_ids)
            ).orderBy(_nearest_centroid(means)["distance"].desc(), *_FEATURE_COLUMNS)
            centroids = [*means, _get_centroid(farthest_points.head())]
            clusters = _compute_cluster_stats(
                points, _nearest_centroid(centroids)["number"]
            )
            continue
        new_clusters = _compute_cluster_stats(
            points, _nearest_centroid(means)["number"], assignment["number"]
        )
        num_reassigned = sum(cluster.newcomers for cluster in new_clusters)
        if num_reassigned <= _CONVERGENCE_THRESHOLD * sum(
            cluster.size for cluster in new_clusters
        ):
            return centroids, clusters
        centroids, clusters = means, new_clusters
