"""Near-duplicate detection for embeddings by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
    zeroifnull,
)

from tallyhouse.llm.corpus import digest
from tallyhouse.llm.crowds import mark_dense_clusters, drop_intra_cluster_edges
from tallyhouse.llm.neighbour_graph import (
    NNDescent,
    group_by_dimension,
    neighbours_above_threshold,
)
from tallyhouse.llm.runtime import prepare_session
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.linkage import find_connected_components
from tallyhouse.scratch import Workspace, materialize

_AUDIT_BATCH_SIZE = 2048


class NearDuplicates(NamedTuple):
    """The near-duplicate groups, the measured recall and the number of refinement iterations."""

    groups: DataFrame
    recall: float
    refinements: int


class RecallError(RuntimeError):
    """Raised when the measured recall is still below the minimum after all attempts."""


def find_near_duplicate_vectors(
    vectors: DataFrame,
    nn_descent: NNDescent = NNDescent(),
    *,
    crowd_size: int = 512,
    audit_size: int = 2048,
    audit_linked: int = 200,
    min_recall: float = 0.98,
    attempts: int = 5,
) -> NearDuplicates:
    """Group (`vec_id`, `embedding`) rows by linking pairs whose cosine meets the threshold.

    Each output row has `n_links` (its number of links to other rows), `component_id` (the smallest
    id in its connected component, nulls last) and `kept` (whether that id is its own). Vectors
    that are null, empty or zero, or contain a null or non-finite element, are never linked, nor
    are vectors of different dimensions. Identical vectors, including duplicate rows, are collapsed
    into one point before the search. Links within a dense cluster of at least `crowd_size` points
    are counted without being materialized.

    The search has no false positives but may miss links. To estimate recall, points are sampled
    `audit_size` at a time and compared with all others by brute force, until `audit_linked`
    sampled points outside the dense clusters have links or no points remain. Recall is the mean
    fraction of their true links found, weighted so that a pair counts as much as a whole cluster.
    While it is below `min_recall`, the graph is reseeded and refined further. `RecallError` is
    raised if it is still too low after `attempts` attempts.
    """
    prepare_session(vectors.sparkSession)
    rows = vectors.select(
        col("vec_id").cast("long"),
        when(_is_valid_embedding(), digest(col("embedding").cast("string"))).alias(
            "digest"
        ),
        "embedding",
    )
    with Workspace() as workspace:
        points = workspace.keep(_deduplicate_vectors(rows))
        n_points = points.count()
        graph, refinements = (
            workspace.keep(nn_descent.seed(points, n_points, None, 0)),
            0,
        )
        if (dense_graph := nn_descent.saturated(graph)).count() >= crowd_size:
            marked = mark_dense_clusters(
                points, dense_graph, nn_descent.threshold, crowd_size, workspace
            )
            points = workspace.advance(points, marked)
            graph = workspace.advance(graph, drop_intra_cluster_edges(graph, points))
        ground_truth = workspace.keep(
            _sample_ground_truth(points, nn_descent.threshold, audit_size, audit_linked)
        )
        for attempt in range(1, attempts + 1):
            graph = workspace.advance(
                graph, nn_descent.cross_leaves(points, n_points, graph, attempt - 1)
            )
            converged = False
            while not converged:
                refinements += 1
                graph = workspace.advance(
                    graph, nn_descent.refine(points, graph, refinements)
                )
                converged = graph.where("gained").isEmpty()
            recall = _recall(points, graph, ground_truth)
            if recall >= min_recall:
                return NearDuplicates(
                    _assign_components(rows, points, graph), recall, refinements
                )
            if attempt < attempts:
                graph = workspace.advance(
                    graph, nn_descent.seed(points, n_points, graph, attempt)
                )
    raise RecallError(f"the recall is {recall:.3f} after {attempts} attempts")


def _is_valid_embedding() -> Column:
    all_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return all_finite & exists("embedding", lambda value: value != 0)


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    deduplicated = (
        rows.dropna(subset="digest")
        .groupBy("digest", col("embedding").alias("vector"))
        .agg(F.min("vec_id").alias("first_id"), (count("*") - 1).alias("copies"))
    )
    singleton_cols = {"crowd": col("node"), "peers": lit(0), "peer_rows": lit(0)}
    return deduplicated.withColumn("node", monotonically_increasing_id()).withColumns(
        singleton_cols
    )


def _sample_ground_truth(
    points: DataFrame, threshold: float, sample_size: int, min_linked: int
) -> DataFrame:
    """Return `true_links` for points sampled in digest order until `min_linked` of them have links.

    Dense cluster members have links regardless of what the search finds, so they do not count
    towards `min_linked` and are only included in the first sample.
    """
    link_counts, n_linked, remaining = [], 0, points
    while True:
        sample_df = remaining.orderBy("digest").limit(sample_size)
        sample = sample_df.select("node", "vector", "crowd", "digest").toArrow()
        link_counts.append(_count_exact_neighbours(points, threshold, sample).toArrow())
        # `crowd` equals `node` only for points outside the dense clusters.
        n_linked += np.isin(
            sample["crowd"].to_numpy(), link_counts[-1]["node"].to_numpy()
        ).sum()
        if n_linked >= min_linked or len(sample) < max(sample_size, 1):
            return points.sparkSession.createDataFrame(
                pa.concat_tables(link_counts).combine_chunks()
            )
        remaining = points.where("crowd >= 0").where(
            points.digest > sample["digest"][-1].as_py()
        )


def _count_exact_neighbours(
    points: DataFrame, threshold: float, sample: pa.Table
) -> DataFrame:
    """Count each sampled node's `true_links` by brute force against all points, block by block."""
    nodes = sample["node"].to_numpy()
    queries = group_by_dimension(sample["vector"])

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(len(nodes), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
                block = group_by_dimension(
                    batch["vector"].slice(start, _AUDIT_BATCH_SIZE)
                )
                for dimension in block.keys() & queries.keys():
                    indices, unit_vectors = queries[dimension]
                    hits[indices] += (
                        unit_vectors @ block[dimension][1].T >= threshold
                    ).sum(axis=1)
        yield pa.record_batch({"node": nodes[hits > 0], "hits": hits[hits > 0]})

    hits = points.select("vector").mapInArrow(count_links, "node long, hits long")
    return (
        hits.groupBy("node")
        .agg((F.sum("hits") - 1).alias("true_links"))
        .where("true_links > 0")
    )


def _recall(points: DataFrame, graph: DataFrame, ground_truth: DataFrame) -> float:
    node_recall = (zeroifnull("links") + col("peers")) / col("true_links")
    sampled = ground_truth.join(points, "node").join(graph, "node", "left")
    weight = 1 / (col("true_links") + 1)
    return sampled.agg(
        coalesce(F.sum(weight * node_recall) / F.sum(weight), lit(1.0))
    ).head()[0]


def _assign_components(
    rows: DataFrame, points: DataFrame, graph: DataFrame
) -> DataFrame:
    # Members of a cluster share the same closed neighbourhood, so one copy of it connects them.
    neighbourhood = sort_array(
        array_append(neighbours_above_threshold(), col("node"))
    ).alias("circle")
    star_edges = (
        graph.select(neighbourhood)
        .distinct()
        .select(array_min("circle"), explode("circle"))
    )
    components = find_connected_components(
        points.select("crowd", "node").union(star_edges)
    )
    # Links are stored at both endpoints, so each point can pass its duplicate count to its
    # linked neighbours.
    linked_duplicates = (
        graph.join(points.where("copies > 0"), "node")
        .select(explode(neighbours_above_threshold()).alias("node"), "copies")
        .groupBy("node")
        .agg(F.sum("copies").alias("linked_copies"))
    )
    n_links = sum(map(zeroifnull, ("copies", "peer_rows", "links", "linked_copies")))
    roots = (
        points.join(graph, "node", "left")
        .join(linked_duplicates, "node", "left")
        .join(components.toDF("node", "leader"), "node", "left")
        .select(
            "digest",
            "first_id",
            n_links.alias("n_links"),
            coalesce("leader", "node").alias("root"),
        )
    )
    min_ids = roots.groupBy("root").agg(F.min("first_id").alias("smallest"))
    assignments = materialize(lookup_join(roots, min_ids, ["root"], "inner"))
    component_id = coalesce("smallest", "vec_id")
    return lookup_join(rows, assignments, ["digest"]).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
