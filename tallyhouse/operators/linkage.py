"""Record linkage: group members into connected components based on shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import Workspace, materialize
from tallyhouse.session import get_shuffle_partitions


def group_by_shared_value(
    df: DataFrame, member_col: str, value_col: str, component_col: str
) -> DataFrame:
    """Return one row per member, with the minimum member of its component in `component_col`.

    Two members are connected if they share a non-null value in `value_col`.
    """
    df = materialize(df.select(member_col, value_col).distinct())
    components = find_connected_components(
        link_to_min_member(df, member_col, value_col)
    ).toDF(member_col, component_col)
    members = df.select(member_col).distinct()
    return members.join(components, member_col, "left").withColumn(
        component_col, coalesce(component_col, member_col)
    )


def link_to_min_member(df: DataFrame, member_col: str, value_col: str) -> DataFrame:
    """Link each member to the minimum member with the same value: one edge per row, not per pair.

    The join key is salted to avoid skew when most members share one value.
    """
    salt = pmod(xxhash64(member_col), lit(get_shuffle_partitions(df.sparkSession) * 8))
    salted_df = df.withColumn("_salt", salt)
    min_members = (
        salted_df.groupBy(value_col, "_salt")
        .agg(F.min(member_col).alias("_lowest"))
        .withColumn("_lowest", F.min("_lowest").over(Window.partitionBy(value_col)))
    )
    return salted_df.join(min_members, [value_col, "_salt"]).select(
        member_col, "_lowest"
    )


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `member` of a two-column edge list to its component's minimum, `leader`.

    Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), whose iteration count grows only slowly with
    path length. Only the latest iteration's edges are kept on disk.
    """
    vertex_cols = pairs.columns
    oriented_edges = pairs.select(
        greatest(*vertex_cols).alias("high"), least(*vertex_cols).alias("low")
    )
    with Workspace() as workspace:
        edges = workspace.keep(oriented_edges.where("high != low").distinct())
        while not _is_star_forest(edges):
            edges = workspace.advance(edges, _small_star(_large_star(edges)))
        return materialize(edges.toDF("member", "leader"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower vertex with that vertex's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and all of its smaller neighbours to the minimum of those neighbours."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    edges_with_min = lookup_join(edges, _min_neighbours(edges), ["high"], "inner")
    return edges_with_min.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex that has a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "member")
    degrees = endpoints.groupBy("member").agg(
        bool_or(col("end") == "high").alias("follows"), count("*").alias("links")
    )
    return degrees.where("follows AND links > 1").isEmpty()
