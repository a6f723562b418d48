"""Approximate nearest-neighbour graph by cosine similarity, refined with NN-descent.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011).

Each point has a `node` id, a finite, non-zero `vector` and a cluster id, `crowd`. The cluster id is
the node's own id, or a negative id shared by the members of a dense cluster, which are known to be
linked and are never compared with each other.

The graph has one row per node with neighbours: its `neighbours` and their `cosines`, nearest first,
`fresh` flags marking the newly added ones, and the number of `links`. A link is an edge whose
cosine is at or above the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    ArrowColumn,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from tallyhouse.llm.runtime import map_small_groups
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.tables import create_empty_df

_CANDIDATES_SCHEMA = "node long, neighbours array<long>, cosines array<double>"
_GRAPH_SCHEMA = f"{_CANDIDATES_SCHEMA}, fresh array<boolean>, links int, gained boolean"


def to_unit_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix with L2-normalized rows."""
    matrix = flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(
    vectors: ArrowColumn,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to the row indices of its vectors and their `to_unit_matrix` result."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    indices_by_dim = {
        int(dim): np.flatnonzero(dimensions == dim) for dim in np.unique(dimensions)
    }
    return {
        dim: (indices, to_unit_matrix(vectors.take(indices)))
        for dim, indices in indices_by_dim.items()
    }


def neighbours_above_threshold() -> Column:
    """Return a column with each graph row's neighbours at or above the threshold."""
    return F.slice("neighbours", 1, "links")


@dataclass(frozen=True)
class NNDescent:
    """Parameters and steps of the NN-descent search.

    Each neighbour list has an initial capacity of `neighbours`. The capacity doubles while the list
    is saturated with links, so a link is never evicted. Lists are initialized by random-hyperplane
    locality-sensitive hashing (LSH), with buckets of about `tile` points and enough independent
    hash tables that a pair exactly at the threshold collides with probability `seed_recall`.
    Together, `seed` and `cross_leaves` cover every pair in a bucket, regardless of its size. Each
    local join compares at most about `2 * tile` points.
    """

    threshold: float = 0.95
    neighbours: int = 8
    tile: int = 128
    seed_recall: float = 0.99

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.seed_recall < 1):
            raise ValueError(
                "the threshold and the seed recall must lie between 0 and 1"
            )

    def seed(
        self, points: DataFrame, n_points: int, graph: DataFrame | None, draw: int
    ) -> DataFrame:
        """Initialize or extend a graph by comparing points that share an LSH bucket.

        `draw` is the random seed for the hyperplanes.
        """
        buckets = self._buckets(points, n_points, draw)
        graph = (
            create_empty_df(points.sparkSession, StructType.fromDDL(_GRAPH_SCHEMA))
            if graph is None
            else graph
        )
        return self._improve(points, graph, self._leaves(buckets), all_links=False)

    def cross_leaves(
        self, points: DataFrame, n_points: int, graph: DataFrame, draw: int
    ) -> DataFrame:
        """Compare the pairs that `seed` skipped, for the same `draw`, by splitting large buckets.

        This is a separate step so that dense clusters can be marked first and their internal pairs
        skipped. Buckets that contain cluster members are compared again, because neighbours from
        the same cluster may have displaced a link.
        """
        buckets = self._buckets(points, n_points, draw)
        return self._improve(points, graph, self._crossings(buckets), all_links=False)

    def refine(self, points: DataFrame, graph: DataFrame, draw: int) -> DataFrame:
        """Run one iteration: a local join of each node, its neighbours and its reverse neighbours.

        A node with a saturated list is also sent to two of its linked nodes, chosen by a random
        order shared by all nodes and seeded by `draw`. This groups a dense cluster at a few hubs
        rather than at every member. A node linked to a member of a marked cluster is compared with
        that whole cluster.
        """
        top_k = F.slice(arrays_zip("neighbours", "fresh"), 1, self.neighbours)
        edges = graph.select("node", inline(top_k))
        self_loops = graph.select("node", "node", lit(False))
        adjacency = edges.union(edges.select("neighbours", "node", "fresh")).union(
            self_loops
        )

        linked_nodes = array_append(neighbours_above_threshold(), col("node"))
        hashed_hubs = transform(
            linked_nodes, lambda n: struct(xxhash64(n, lit(draw)), n.alias("hub"))
        )
        hub_assignments = self.saturated(graph).select(
            explode(F.slice(sort_array(hashed_hubs), 1, 2)["hub"]), "node"
        )
        cluster_members = points.where("crowd < 0").select("crowd", "node")
        if not cluster_members.isEmpty():
            links = graph.select(
                "node", explode(neighbours_above_threshold()).alias("visitor")
            )
            cluster_links = links.union(links.select("visitor", "node")).join(
                cluster_members, "node"
            )
            hub_assignments = hub_assignments.union(cluster_members).union(
                cluster_links.select("crowd", "visitor")
            )

        groups = (
            adjacency.union(hub_assignments.withColumn("fresh", lit(True)))
            .toDF("hub", "node", "fresh")
            .groupBy("hub", "node")
            .agg(bool_or("fresh").alias("fresh"))
            .join(points.select("node", "crowd"), "node")
        )
        return self._improve(points, graph, self._tiles(groups), all_links=True)

    def saturated(self, graph: DataFrame) -> DataFrame:
        """Return the rows with enough links to fill the initial neighbour list capacity."""
        return graph.where(col("links") >= self.neighbours)

    def _buckets(self, points: DataFrame, n_points: int, draw: int) -> DataFrame:
        """Assign each point to one LSH bucket per hash table, with the bucket key as `hub`."""
        n_planes = max(math.ceil(math.log2(max(n_points, 1) / self.tile)), 1)
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        n_tables = math.ceil(
            math.log(1 - self.seed_recall) / math.log(1 - collision_prob)
        )

        @arrow_udf("array<long>")
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            codes = np.zeros((len(vectors), n_tables), np.int64)
            for dimension, (indices, unit_vectors) in group_by_dimension(
                vectors
            ).items():
                normals = np.random.default_rng(draw).normal(
                    size=(dimension, n_tables * n_planes)
                )
                sign_bits = (unit_vectors @ normals > 0).reshape(-1, n_tables, n_planes)
                codes[indices] = sign_bits @ (1 << np.arange(n_planes))
            return to_list_array(codes.ravel(), np.arange(len(vectors) + 1) * n_tables)

        dimension = size("vector").alias("d")
        hashed = points.select(
            "node", "crowd", dimension, posexplode(hash_vectors("vector"))
        )
        return hashed.select(xxhash64("d", "pos", "col").alias("hub"), "node", "crowd")

    def _leaves(self, buckets: DataFrame) -> DataFrame:
        """Hash-partition each bucket into tiles of bounded size."""
        tile_counts = buckets.groupBy("hub").agg(
            ceil(count("*") / (2 * self.tile)).alias("leaves")
        )
        return lookup_join(buckets, tile_counts, ["hub"], "inner").select(
            xxhash64("hub", pmod(xxhash64("hub", "node"), "leaves")).alias("tile"),
            lit(0).cast("byte").alias("side"),
            "node",
            lit(True).alias("fresh"),
        )

    def _crossings(self, buckets: DataFrame) -> DataFrame:
        """Slice buckets that are oversized or contain a dense cluster, and pair slices into tiles.

        Each dense cluster is a separate `part`, whose slices are paired with those of every other
        part. The remaining points form part 0, whose slices are also paired with each other and
        with themselves.
        """
        buckets = buckets.withColumn("part", least("crowd", lit(0)))
        slices_per_part = struct("part", ceil(col("count") / self.tile))
        slice_counts = (
            buckets.groupBy("hub", "part")
            .count()
            .groupBy("hub")
            .agg(
                map_from_entries(collect_list(slices_per_part)).alias("slices"),
                ((F.sum("count") > 2 * self.tile) | (F.min("part") < 0)).alias(
                    "unfinished"
                ),
            )
            .where("unfinished")
        )
        slice_index = pmod(xxhash64("hub", "node"), col("slices")[col("part")])
        replicated = (
            lookup_join(buckets, slice_counts, ["hub"], "inner")
            .withColumn("own", array("part", slice_index))
            .select(
                "hub", "node", "part", "own", explode("slices").alias("partner", "size")
            )
            .where("partner = 0 OR partner != part")
            .withColumn("slice", explode(sequence(lit(0), col("size") - 1)))
        )
        own_slice = col("own")
        other_slice = array("partner", "slice")
        return replicated.select(
            xxhash64(
                "hub", least(own_slice, other_slice), greatest(own_slice, other_slice)
            ).alias("tile"),
            (
                (own_slice > other_slice).cast("byte")
                - (own_slice < other_slice).cast("byte")
            ).alias("side"),
            "node",
            lit(True).alias("fresh"),
        )

    def _tiles(self, groups: DataFrame) -> DataFrame:
        """Slice each group that has a `fresh` member, and form a tile from each slice or slice pair.

        Dense cluster members get separate slices, which are paired only with unclustered slices.
        In another cluster's group, they are treated as unclustered.
        """
        in_cluster = (col("crowd") < 0) & (
            (col("hub") >= 0) | (col("hub") == col("crowd"))
        )
        slice_counts = (
            groups.groupBy("hub")
            .agg(
                ceil(count_if(~in_cluster) / self.tile).alias("open"),
                ceil(count_if(in_cluster) / self.tile).alias("crowded"),
                bool_or("fresh").alias("active"),
            )
            .where("active AND open > 0")
        )
        node_hash = xxhash64("hub", "node")
        own_slice = when(in_cluster, -1 - pmod(node_hash, "crowded")).otherwise(
            pmod(node_hash, "open")
        )
        other_slices = sequence(
            when(in_cluster, 0).otherwise(-col("crowded")), col("open") - 1
        )
        replicated = lookup_join(groups, slice_counts, ["hub"], "inner").withColumn(
            "other", explode(other_slices)
        )
        return replicated.select(
            xxhash64(
                "hub", least(own_slice, "other"), greatest(own_slice, "other")
            ).alias("tile"),
            signum(own_slice - col("other")).cast("byte").alias("side"),
            "node",
            "fresh",
        )

    def _improve(
        self, points: DataFrame, graph: DataFrame, tiles: DataFrame, all_links: bool
    ) -> DataFrame:
        kth_cosines = graph.select(
            "node", get("cosines", self.neighbours - 1).alias("floor")
        )
        node_states = points.join(kth_cosines, "node", "left")
        tile_rows = tiles.join(
            node_states.select("node", "vector", "crowd", self._floor()), "node"
        )
        candidates = map_small_groups(
            tile_rows, "tile", partial(self._compare, all_links), _CANDIDATES_SCHEMA
        )
        existing_lists = graph.select(*candidates.columns, lit(False).alias("fresh"))
        new_lists = candidates.withColumn("fresh", lit(True))
        return map_small_groups(
            existing_lists.union(new_lists), "node", self._merge, _GRAPH_SCHEMA
        )

    def _floor(self) -> Column:
        """Return the minimum cosine a candidate needs to enter a node's neighbour list."""
        return least(coalesce("floor", lit(-2.0)), lit(self.threshold)).alias("floor")

    def _compare(self, all_links: bool, tile_rows: pa.Table) -> pa.Table:
        """Run the local joins of many tiles, using one batched matrix product per tile shape."""
        starts, sizes = runs(tile_rows["tile"].to_numpy())
        shapes = (sizes << 32) | pc.list_value_length(tile_rows["vector"]).to_numpy()[
            starts
        ]
        index_batches = (
            starts[shapes == shape, None] + np.arange(shape >> 32)
            for shape in set(shapes)
        )
        tile_rows = tile_rows.combine_chunks()
        return pa.concat_tables(
            self._propose(tile_rows.take(indices.ravel()), indices.shape, all_links)
            for indices in index_batches
        )

    def _propose(
        self, tile_rows: pa.Table, shape: tuple[int, int], all_links: bool
    ) -> pa.Table:
        """Return each node's top-k candidates and links within its tile, for same-shape tiles.

        Unless `all_links` is set, the additional links are limited to the k farthest, which lead
        outside the node's own cluster if any do. A link is always emitted for both endpoints.
        """
        columns = ("node", "crowd", "side", "fresh", "floor")
        node, cluster, side, is_new, min_cosine = (
            tile_rows[c].to_numpy().reshape(*shape, 1) for c in columns
        )
        unit_vectors = to_unit_matrix(tile_rows["vector"]).reshape(*shape, -1)
        should_compare = (
            (is_new | is_new.mT) & (side * side.mT <= 0) & (cluster != cluster.mT)
        )
        cosines = np.where(should_compare, unit_vectors @ unit_vectors.mT, -np.inf)
        is_link = selected = cosines >= self.threshold
        if shape[1] > self.neighbours:
            kth_cosine = np.partition(cosines, -self.neighbours)[
                ..., [-self.neighbours]
            ]
            min_cosine = np.maximum(min_cosine, kth_cosine)
            if not all_links:
                farthest_first = np.partition(
                    np.where(is_link, cosines, 2), self.neighbours
                )
                selected = is_link & (cosines < farthest_first[..., [self.neighbours]])
        selected = selected | (cosines >= min_cosine)
        tile_idx, src_idx, dst_idx = np.nonzero(selected | (is_link & selected.mT))
        starts, counts = runs(tile_idx, src_idx)
        return pa.table(
            {
                "node": node[tile_idx[starts], src_idx[starts], 0],
                "neighbours": to_list_array(
                    node[tile_idx, dst_idx, 0], lengths_to_offsets(counts)
                ),
                "cosines": to_list_array(
                    cosines[tile_idx, src_idx, dst_idx], lengths_to_offsets(counts)
                ),
            }
        )

    def _merge(self, neighbour_lists: pa.Table) -> pa.Table:
        """Merge each node's existing and candidate neighbours, keeping the nearest distinct ones."""
        neighbour, offsets = flatten_lists(neighbour_lists["neighbours"])
        cosine, _ = flatten_lists(neighbour_lists["cosines"])
        node, is_new = (
            neighbour_lists[c].to_numpy().repeat(np.diff(offsets))
            for c in ("node", "fresh")
        )
        order = np.lexsort((is_new, neighbour, node))
        order = order[runs(node[order], neighbour[order])[0]]
        order = order[np.lexsort((-cosine[order], node[order]))]

        starts, n_candidates = runs(node[order])
        is_link = cosine[order] >= self.threshold
        n_links = np.add.reduceat(is_link, starts, dtype=np.int32)
        capacity = np.full(len(starts), self.neighbours)
        while (is_saturated := n_links >= capacity).any():
            capacity[is_saturated] *= 2
        lengths = np.minimum(n_candidates, capacity)
        top_indices, offsets = order[
            concat_ranges(starts, lengths)
        ], lengths_to_offsets(lengths)
        return pa.table(
            {
                "node": node[order[starts]],
                "neighbours": to_list_array(neighbour[top_indices], offsets),
                "cosines": to_list_array(cosine[top_indices], offsets),
                "fresh": to_list_array(is_new[top_indices], offsets),
                "links": n_links,
                "gained": np.logical_or.reduceat(is_link & is_new[order], starts),
            }
        )
