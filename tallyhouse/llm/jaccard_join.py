"""Group documents by the Jaccard similarity of their word shingles, with no false negatives."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    size,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.census import BLOCK_BYTES, FrequencyLookup, map_with_frequencies
from tallyhouse.llm.corpus import (
    digest,
    distinct_texts,
    filter_kept_documents,
    row_fingerprint,
    text_or_empty,
)
from tallyhouse.llm.partenum import Signatures, compute_shingle_sets
from tallyhouse.llm.runtime import prepare_session
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.linkage import find_connected_components
from tallyhouse.scratch import Workspace, materialize

# Sets are compared in slices of this many shingles. Each slice is replicated to every slice it has
# candidates in, so once a centre has _SMALL_SLICE_COUNT slices they grow in size rather than in
# number, by up to _MAX_GROWTH_FACTOR times.
SHINGLES_PER_SLICE = 20_000
_SMALL_SLICE_COUNT = 24
_MAX_GROWTH_FACTOR = 50


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length in `words` and the minimum Jaccard similarity in `percent` for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def holds[T: (Column, np.ndarray)](self, intersection_size: T, size_sum: T) -> T:
        """Return whether two sets meet the threshold, given their intersection and summed sizes."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
    slice_shingles: int = SHINGLES_PER_SLICE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `identity` for each input row.

    `component_id` is the smallest id in the row's connected component. A null text or one without
    words matches nothing, not even its exact duplicates. Shingles are compared by 64-bit hashes.

    Exact duplicates are collapsed first, and sets that share a PartEnum signature become
    candidates. Each set is compared with its most central candidate, which resolves a cluster of
    near duplicates in one comparison per member. Only candidates that are still disconnected are
    compared pairwise, in tiles of bounded size that emit just enough edges to connect them.
    """
    prepare_session(docs.sparkSession)
    with Workspace() as workspace:
        texts = workspace.keep(distinct_texts(docs))
        shingle_sets = _compute_signatures(texts, similarity, workspace, block_bytes)
        workspace.release(texts)
        candidates = shingle_sets.where("has_candidates")
        members = workspace.keep(_compare_with_centres(candidates, similarity))
        cross_edges = _find_cross_star_edges(
            members, similarity, slice_shingles, workspace
        )
        components = find_connected_components(
            members.select("serial", "star").union(cross_edges)
        )

        roots = shingle_sets.join(
            components.toDF("serial", "leader"), "serial", "left"
        ).select(
            "digest",
            "first_id",
            "n_shingles",
            coalesce("leader", "serial").alias("root"),
        )
        min_ids = roots.groupBy("root").agg(F.min("first_id").alias("smallest"))
        assignments = materialize(lookup_join(roots, min_ids, ["root"], "inner"))

    hashed_docs = docs.select(
        col("doc_id").cast("long"),
        digest(text_or_empty()).alias("digest"),
        row_fingerprint().alias("identity"),
    )
    component_id = when(col("n_shingles") > 0, col("smallest")).otherwise(col("doc_id"))
    return lookup_join(hashed_docs, assignments, ["digest"], "inner").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), "identity"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id from each group of similar documents, unchanged.

    Groups are identified by that id, so different texts that share an id may all be kept.
    """
    groups = find_similar_groups(docs, similarity)
    return filter_kept_documents(
        docs, groups.withColumn("kept", expr("doc_id <=> component_id"))
    )


def _compute_signatures(
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
    block_bytes: int,
) -> DataFrame:
    """Return each text's shingle count and, if it has candidates, its shingles and signatures.

    Only the signatures needed to find those candidates are included.
    """

    def extract_signatures(block: pa.Table) -> np.ndarray:
        shingle_sets = compute_shingle_sets(block["text"], similarity.words)
        return Signatures.of(*shingle_sets, similarity.percent).values.ravel()

    def build_signature_table(
        block: pa.Table, lookup_frequencies: FrequencyLookup
    ) -> pa.Table:
        shingles, offsets = compute_shingle_sets(block["text"], similarity.words)
        signatures = Signatures.of(shingles, offsets, similarity.percent)
        frequencies = lookup_frequencies(signatures.values)
        needed = signatures.needed(frequencies, len(block))
        n_needed = np.array([len(values) for values in needed])
        output_sizes = np.diff(offsets) * (n_needed > 0)
        return pa.table(
            {
                **{name: block[name] for name in ("serial", "first_id", "digest")},
                "n_shingles": np.diff(offsets),
                "has_candidates": n_needed > 0,
                "oddity": signatures.unshared_fraction(frequencies, len(block)),
                "signatures": _to_hash_lists(np.concatenate(needed), n_needed),
                "shingles": _to_hash_lists(
                    shingles[concat_ranges(offsets[:-1], output_sizes)], output_sizes
                ),
            }
        )

    schema = (
        "serial long, first_id long, digest binary, n_shingles long, has_candidates boolean, "
        "oddity double, signatures array<long>, shingles array<long>"
    )
    return map_with_frequencies(
        texts, extract_signatures, build_signature_table, schema, workspace, block_bytes
    )


def _to_hash_lists(hashes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return to_list_array(hashes.view(np.int64), lengths_to_offsets(lengths))


def _compare_with_centres(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each set with its `centre`, the candidate with the lowest unshared fraction.

    `star` is the set's provisional cluster id: the centre if they match, otherwise its own id.
    """
    postings = shingle_sets.select(
        "serial", "oddity", explode("signatures").alias("signature")
    )
    signature_centres = postings.groupBy("signature").agg(
        min_by("serial", "oddity").alias("centre"), F.min("oddity").alias("oddity")
    )
    assignments = (
        lookup_join(postings.drop("oddity"), signature_centres, ["signature"], "inner")
        .groupBy("serial")
        .agg(min_by("centre", "oddity").alias("centre"))
    )
    centres = shingle_sets.select(
        col("serial").alias("centre"), col("shingles").alias("theirs")
    )
    size_sum = col("n_shingles") + size("theirs")
    intersection_size = size(array_intersect("shingles", "theirs")).cast("long")
    star_id = when(
        similarity.holds(intersection_size, size_sum), col("centre")
    ).otherwise(col("serial"))
    return lookup_join(
        shingle_sets.join(assignments, "serial"), centres, ["centre"], "inner"
    ).select(
        "serial",
        "centre",
        star_id.alias("star"),
        "n_shingles",
        "signatures",
        "shingles",
    )


def _find_cross_star_edges(
    members: DataFrame,
    similarity: SimilarityConfig,
    slice_shingles: int,
    workspace: Workspace,
) -> DataFrame:
    """Find edges between different star clusters.

    The sets assigned to each centre are hash-partitioned into slices. Each tile compares one slice
    with slices that contain its candidates.
    """
    members = members.withColumn(
        "circle", xxhash64("centre", col("star") == col("centre"))
    )
    load = F.sum(col("n_shingles") + 100) / slice_shingles
    n_slices = ceil(
        greatest(least(load, lit(_SMALL_SLICE_COUNT)), load / _MAX_GROWTH_FACTOR)
    )
    group_stats = members.groupBy("circle").agg(
        n_slices.alias("slices"), (load / n_slices).alias("load")
    )
    slice_id = xxhash64("circle", pmod(xxhash64("serial"), "slices"))
    sliced = workspace.keep(
        lookup_join(members, group_stats, ["circle"], "inner").withColumn(
            "slice", slice_id
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    tiles = _tiles(workspace.keep(_find_candidate_slice_pairs(sliced)))
    tile_rows = tiles.join(
        sliced.select("slice", "serial", "star", "signatures", "shingles"), "slice"
    )
    return tile_rows.groupBy("tile").applyInArrow(
        find_tile_edges, "serial long, other long"
    )


def _find_candidate_slice_pairs(sliced: DataFrame) -> DataFrame:
    """Return the slice pairs in which different stars share a signature.

    The larger slice of each pair is the `host`, and the other is the `guest`.
    """
    # Signatures found in the same stars and slices yield the same pairs, so deduplicate them.
    postings_hash = bit_xor(xxhash64("slice", "lowest", "highest"))
    postings = (
        sliced.select("slice", "load", "star", explode("signatures").alias("signature"))
        .groupBy("signature", "slice", "load")
        .agg(F.min("star").alias("lowest"), F.max("star").alias("highest"))
        .withColumn("signature", postings_hash.over(Window.partitionBy("signature")))
        .distinct()
    )
    join_condition = expr(
        "a.signature = b.signature AND (a.load, a.slice) >= (b.load, b.slice) "
        "AND least(a.lowest, b.lowest) < greatest(a.highest, b.highest)"
    )
    pairs = postings.alias("a").join(postings.alias("b"), join_condition)
    columns = ("a.slice AS host", "a.load AS host_load", "b.slice AS guest", "b.load")
    return pairs.selectExpr(*columns).distinct()


def _tiles(slice_pairs: DataFrame) -> DataFrame:
    """Assign slices to tiles, batching small `guest` slices to limit replication of the `host`."""
    batch_counts = slice_pairs.groupBy("host").agg(
        ceil(F.sum("load") / greatest(F.max("host_load"), lit(1))).alias("parties")
    )
    batch_id = when(col("guest") != col("host"), pmod(xxhash64("guest"), "parties"))
    tile_slices = lookup_join(slice_pairs, batch_counts, ["host"], "inner").select(
        xxhash64("host", batch_id).alias("tile"),
        explode(array("host", "guest")).alias("slice"),
        "host",
    )
    return tile_slices.selectExpr("tile", "slice", "slice = host AS is_host").distinct()


class _TileSets:
    """The sets in a tile, with their elements dictionary-encoded as integers from 0."""

    def __init__(self, lists: pa.ChunkedArray) -> None:
        values, self._offsets = flatten_lists(lists)
        unique_values, self._elements = np.unique(values, return_inverse=True)
        self._universe = len(unique_values)
        self.sizes = np.diff(self._offsets)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the size of the probe set's intersection with each candidate set."""
        in_probe = np.zeros(self._universe, bool)
        in_probe[self._elements[self._offsets[probe] : self._offsets[probe + 1]]] = True
        hits = in_probe[
            self._elements[
                concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        return np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify the candidate pairs in a tile, skipping those that are already connected.

    The `host` slice is compared with the `guest` slices, or with itself if the tile has none.
    """
    signatures = _TileSets(tile["signatures"])
    shingles = _TileSets(tile["shingles"])
    set_ids = tile["serial"].to_numpy()
    is_probe = tile["is_host"].to_numpy()
    component_ids = tile["star"].to_numpy().copy()
    is_eligible = is_probe.copy() if is_probe.all() else ~is_probe

    edges = []
    for probe in np.flatnonzero(is_probe):
        is_eligible[probe] = False
        candidates = np.flatnonzero(
            is_eligible & (component_ids != component_ids[probe])
        )
        if not len(candidates):
            continue
        candidates = candidates[signatures.overlaps(probe, candidates) > 0]
        size_sums = shingles.sizes[probe] + shingles.sizes[candidates]
        matches = candidates[
            similarity.holds(shingles.overlaps(probe, candidates), size_sums)
        ]
        matched_components, first_indices = np.unique(
            component_ids[matches], return_index=True
        )
        edges += [
            (set_ids[probe], match_id) for match_id in set_ids[matches[first_indices]]
        ]
        component_ids[np.isin(component_ids, matched_components)] = component_ids[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["serial", "other"]
    )
