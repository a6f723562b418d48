"""Detect large, fully connected clusters of vectors without pairwise comparisons.

By the triangle inequality, two vectors within half the threshold angle of the same centroid are
within the threshold angle of each other. Edges inside such a dense cluster can therefore be
counted without being materialized.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm.arrays import flatten_lists, to_list_array
from tallyhouse.llm.neighbour_graph import (
    group_by_dimension,
    neighbours_above_threshold,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.linkage import find_connected_components
from tallyhouse.scratch import Workspace


def mark_dense_clusters(
    points: DataFrame,
    dense_graph: DataFrame,
    threshold: float,
    min_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Assign a cluster id (`crowd`) to points near the centroid of a large connected component.

    Cluster ids are negative, so they never collide with node ids. `peers` is the number of other
    points in the cluster, and `peer_rows` is the number of input rows those points represent.
    """
    # Members of a cluster share the same few lowest-id neighbours, so two edges each connect it.
    lowest_ids = F.slice(sort_array(neighbours_above_threshold()), 1, 2)
    components = find_connected_components(
        dense_graph.select("node", explode(lowest_ids))
    )
    members = components.union(components.select("leader", "leader").distinct())
    members = members.select(
        col("member").alias("node"), (-1 - col("leader")).alias("crowd")
    )
    unit_vector = arrow_udf(_normalize_vectors, "array<double>")("vector").alias("unit")
    member_points = members.join(points.drop("crowd"), "node")
    normalized = workspace.keep(
        member_points.select("node", "crowd", "copies", unit_vector)
    )

    coordinate_sums = (
        normalized.select("crowd", posexplode("unit"))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("sum"), count("*").alias("size"))
        .where(col("size") >= min_size)
    )
    centroids = coordinate_sums.groupBy("crowd").agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("centre"),
        sqrt(F.sum(col("sum") ** 2)).alias("length"),
    )
    # The epsilon prevents rounding errors from admitting a pair just below the threshold.
    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    is_near = _dot("unit", "centre") > min_cosine * col("length")
    clustered = workspace.keep(
        lookup_join(normalized, centroids, ["crowd"], "inner")
        .where(is_near)
        .select("node", "crowd", "copies")
    )

    cluster_sizes = clustered.groupBy("crowd").agg(
        (count("*") - 1).alias("others"), F.sum("copies").alias("all_copies")
    )
    labels = lookup_join(clustered.drop("copies"), cluster_sizes, ["crowd"], "inner")
    cluster_cols = {
        "crowd": coalesce("crowd", "node"),
        "peers": zeroifnull("others"),
        "peer_rows": zeroifnull(col("others") + col("all_copies") - col("copies")),
    }
    return (
        points.drop("crowd")
        .join(labels, "node", "left")
        .withColumns(cluster_cols)[points.columns]
    )


def drop_intra_cluster_edges(graph: DataFrame, points: DataFrame) -> DataFrame:
    """Remove edges between members of the same dense cluster, since `peers` already counts them."""
    members = points.where("crowd < 0").select("node", "crowd")
    array_cols = ("neighbours", "cosines", "fresh")
    edges = (
        graph.join(members, "node")
        .select("node", "crowd", "links", posexplode(arrays_zip(*array_cols)))
        .select(
            "node",
            "crowd",
            "pos",
            "col.*",
            (col("pos") < col("links")).alias("is_link"),
        )
    )
    join_keys = ["neighbours", "crowd"]
    external_edges = lookup_join(
        edges, members.toDF(*join_keys), join_keys, "left_anti"
    )
    nearest_first = sort_array(collect_list(struct("pos", *array_cols)))
    pruned = external_edges.groupBy("node").agg(
        *(nearest_first[name].alias(name) for name in array_cols),
        count_if("is_link").cast("int").alias("links"),
        bool_or(col("is_link") & col("fresh")).alias("gained"),
    )
    return graph.join(members, "node", "left_anti").unionByName(pruned)


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    values, offsets = flatten_lists(vectors)
    normalized = np.empty(len(values))
    for dimension, (indices, unit_vectors) in group_by_dimension(vectors).items():
        normalized[offsets[indices, None] + np.arange(dimension)] = unit_vectors
    return to_list_array(normalized, offsets)
