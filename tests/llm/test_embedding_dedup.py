"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tallyhouse.llm.embedding_dedup import RecallError, find_near_duplicate_vectors
from tallyhouse.llm.neighbour_graph import NNDescent
from tallyhouse.scratch import materialize
from tests.llm.support import to_sorted_tuples, with_conflicting_columns
from tests.support import make_df


def generate_clusters(sizes, noise, dimension=32):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(len(sizes), dimension)).repeat(sizes, axis=0)
    return rng.permutation(centres + noise * rng.normal(size=centres.shape))


def build_adjacency_matrix(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T >= 0.95


def embeddings(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return with_conflicting_columns(df.repartition(3))


@pytest.mark.parametrize("crowd_size", [30, 10_000])
def test_groups_match_brute_force_with_skewed_cluster_sizes(spark, crowd_size):
    angles = np.arange(12) * 0.2
    arc = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, 30))])
    points = np.vstack([generate_clusters([300, 40, *[2] * 60, *[1] * 400], 0.1), arc])
    points = np.vstack([points, points[:20], 3 * points[:5]])
    adjacency = build_adjacency_matrix(points)
    component_ids = np.arange(len(points))
    for _ in arc:
        component_ids = np.where(adjacency, component_ids, len(points)).min(axis=1)

    vectors_df = embeddings(spark, enumerate(points.tolist()))
    result = find_near_duplicate_vectors(
        vectors_df, NNDescent(tile=64), crowd_size=crowd_size
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    expected = [
        (i, n, c, i == c)
        for i, (n, c) in enumerate(zip(degrees, component_ids.tolist()))
    ]
    assert to_sorted_tuples(result.groups) == to_sorted_tuples(expected)
    assert result.recall == 1


@pytest.mark.parametrize("sizes", [(280, 20), (40, 40)])
def test_finds_edges_around_dense_cluster_and_between_clusters(spark, sizes):
    rng = np.random.default_rng(1)
    centres = np.eye(32)[0] + np.outer(np.repeat([0, 0.3], sizes), np.eye(32)[1])
    noise = np.where(np.arange(sum(sizes)) < sizes[0] - 200, 0.03, 0.012)[:, None]
    points = centres + noise * rng.normal(size=centres.shape)
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    result = find_near_duplicate_vectors(vectors_df, NNDescent(tile=32), crowd_size=50)
    degrees = build_adjacency_matrix(points).sum(axis=1) - 1
    assert len(set(degrees)) > 20
    assert to_sorted_tuples(result.groups, "vec_id", "n_links") == to_sorted_tuples(
        enumerate(degrees.tolist())
    )


def test_counts_edges_in_large_cluster_without_enumerating_pairs(spark):
    """Materializing this cluster's adjacency lists would produce 900 million entries."""
    vectors_df = spark.range(30_000).selectExpr(
        "id AS vec_id", "array(1D, id / 1e6D) AS embedding"
    )
    counts_df = (
        find_near_duplicate_vectors(vectors_df)
        .groups.groupBy("n_links", "component_id")
        .count()
    )
    assert to_sorted_tuples(counts_df) == [(29_999, 0, 30_000)]


def test_nn_descent_recovers_edges_missing_from_seed_graph(spark):
    vectors = generate_clusters([200, 60, 60, 30], 0.2)
    true_edge_count = build_adjacency_matrix(vectors).sum() - len(vectors)
    points_df = make_df(
        spark, "node long, vector array<double>", enumerate(vectors.tolist())
    )
    points_df = points_df.selectExpr("*", "node AS crowd")
    nn_descent = NNDescent(tile=16, seed_recall=0.7)

    graph_df = materialize(nn_descent.seed(points_df, len(vectors), None, draw=0))
    assert graph_df.groupBy().sum("links").head()[0] < 0.5 * true_edge_count
    for iteration in range(3):
        graph_df = materialize(nn_descent.refine(points_df, graph_df, iteration))
    assert (
        0.99 * true_edge_count
        < graph_df.groupBy().sum("links").head()[0]
        <= true_edge_count
    )
    assert (
        graph_df.selectExpr("max(size(neighbours))").head()[0]
        > 16 * nn_descent.neighbours
    )


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, None),
        (None, [1.0, 0.01]),
        (20, [1.0, 0.0]),
    ]
    rows += [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (22, [1e-300, -0.0]),
        (23, [-1.0, 0.0]),
    ]
    rows += [(24, [1.0, 0.0, 0.0]), (25, [2.0, 0.0, 0.0])]
    expected = [(i, 0, i, True) for i in (*range(8), 23, None)] + [
        (20, 4, 20, True)
    ] * 2
    expected += [(i, 4, 20, False) for i in (21, 22, None)]
    expected += [(24, 1, 24, True), (25, 1, 24, False)]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(embeddings(spark, rows)).groups
    ) == to_sorted_tuples(expected)


def test_audit_rejects_low_recall_graph_and_reseeding_recovers(spark):
    vectors_df = embeddings(
        spark, enumerate(generate_clusters([2] * 200, 0.17).tolist())
    )
    low_recall_descent = NNDescent(neighbours=2, tile=32, seed_recall=0.1)
    with pytest.raises(RecallError):
        find_near_duplicate_vectors(
            vectors_df, low_recall_descent, attempts=1, min_recall=0.9
        )
    assert (
        find_near_duplicate_vectors(
            vectors_df, low_recall_descent, min_recall=0.9
        ).recall
        >= 0.9
    )


def assert_groups_match_brute_force(groups_df, points):
    adjacency = build_adjacency_matrix(points)
    component_ids = np.arange(len(points))
    previous_ids = None
    while not np.array_equal(component_ids, previous_ids):
        component_ids, previous_ids = (
            np.where(adjacency, component_ids, len(points)).min(axis=1),
            component_ids,
        )
    actual = groups_df.orderBy("vec_id").toArrow()
    degrees = adjacency.sum(axis=1) - 1
    assert sum(actual["n_links"].to_pylist()) == degrees.sum()
    assert actual["n_links"].to_pylist() == degrees.tolist()
    assert actual["component_id"].to_pylist() == component_ids.tolist()


def make_bridged_clusters():
    """Build two dense clusters bridged by six disjoint edges, with one endpoint duplicated."""
    angles = np.repeat([0.1, 0.39, 0, 0.49], [6, 6, 520, 520])
    points = np.column_stack(
        [np.cos(angles), np.sin(angles), np.zeros((len(angles), 30))]
    )
    points[np.arange(12), 2 + np.arange(12) % 6] = 0.11
    points += 0.001 * np.random.default_rng(2).normal(size=points.shape)
    assert build_adjacency_matrix(points)[angles < 0.2][:, angles > 0.2].sum() == 6
    return np.vstack([points, points[:1]])


def test_preserves_edges_between_dense_clusters(spark):
    points = make_bridged_clusters()
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    assert_groups_match_brute_force(
        find_near_duplicate_vectors(vectors_df, NNDescent(tile=600)).groups, points
    )


def test_finds_edges_between_dense_clusters_in_oversized_bucket(spark):
    points = make_bridged_clusters()
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    assert_groups_match_brute_force(
        find_near_duplicate_vectors(vectors_df, NNDescent(tile=16)).groups, points
    )


def test_finds_near_duplicates_among_anisotropic_vectors(spark):
    points = generate_clusters([*[2] * 60, *[1] * 1400], 0.3, dimension=128)
    points[:, 0] = 28
    assert build_adjacency_matrix(points).sum() - len(points) == 120
    vectors_df = embeddings(spark, enumerate(points.tolist()))
    result = find_near_duplicate_vectors(
        vectors_df, NNDescent(neighbours=2, tile=16), attempts=1
    )
    assert_groups_match_brute_force(result.groups, points)


def test_audit_samples_probes_until_it_finds_edges(spark):
    class ZeroRecallDescent(NNDescent):
        def refine(self, points, graph, draw):
            return graph.where("links = 0")

    vectors_df = embeddings(
        spark, enumerate(generate_clusters([2, *[1] * 400], 0.01).tolist())
    )
    with pytest.raises(RecallError, match="0.000"):
        find_near_duplicate_vectors(
            vectors_df, ZeroRecallDescent(), audit_size=40, attempts=1
        )
