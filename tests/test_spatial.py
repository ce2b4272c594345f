"""Brute-force checks for neighbor search and clustering, with tiny blocks to cover all code paths."""

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.operators.spatial import blocks
from feedgauge.operators.spatial.blocks import (
    DEFAULT_SIZES,
    SizeLimits,
    partition_into_blocks,
)
from feedgauge.operators.spatial.dbscan import dbscan, assign_to_clusters
from feedgauge.operators.spatial.layout import compute_neighbor_embedding
from feedgauge.operators.spatial.metric import CATEGORY_CODE_STEP, DistanceMetric
from feedgauge.operators.spatial.neighbors import find_nearest_neighbors
from feedgauge.operators.spatial.projection import compute_pca_projection
from tests import brute_force
from tests.support import make_df, sort_rows, collect_rows, run_with_stage_metrics

SMALL_BLOCKS = SizeLimits(
    block_rows=16, region_rows=100, visit_rows=2, first_sample=8, sample_growth=8
)
NESTED_BOXES = SizeLimits(block_rows=16, region_rows=100, broadcast_boxes=8)
parametrize_layouts = pytest.mark.parametrize(
    "sizes",
    [DEFAULT_SIZES, SMALL_BLOCKS, NESTED_BOXES],
    ids=["one block", "small blocks", "nested"],
)


@pytest.fixture(scope="module")
def cloud():
    """Return Gaussian blobs, a long chain and uniform noise, with a third of all points identical."""
    rng = np.random.default_rng(5)
    blobs = [
        rng.normal(center, 0.5, (70, 3))
        for center in ([0, 0, 0], [2.4, 0, 0], [0, 6, 1])
    ]
    chain = np.column_stack([np.linspace(-9, 9, 120), np.full(120, -5), np.zeros(120)])
    parts = [*blobs, chain, rng.uniform(-7, 7, (70, 3)), np.full((200, 3), 4.0)]
    return rng.permutation(np.vstack(parts))


def make_points_df(spark, vectors):
    rows = [(index, [float(x) for x in vector]) for index, vector in enumerate(vectors)]
    return make_df(spark, rows, "id bigint, vector array<double>")


def compute_cluster_labels(spark, vectors, eps, min_samples, sizes=DEFAULT_SIZES):
    clustered_df = dbscan(make_points_df(spark, vectors), [eps], min_samples, sizes)
    return [cluster for _, cluster in collect_rows(clustered_df, "id", "cluster")]


def test_block_size_is_bounded_with_duplicate_points(spark, cloud):
    def get_block_size(block, block_id):
        return pa.table({"block": [block_id], "size": [len(block)]})

    schema = "block bigint, size bigint"
    blocks_df = partition_into_blocks(
        make_points_df(spark, cloud), len(cloud), get_block_size, schema, SMALL_BLOCKS
    )
    block_ids, block_sizes = zip(*collect_rows(blocks_df))
    assert max(block_sizes) <= SMALL_BLOCKS.block_rows
    assert [*block_ids, len(cloud)] == [0, *np.cumsum(block_sizes)]


@parametrize_layouts
def test_nearest_neighbors_are_exact(spark, as_on_a_cluster, cloud, sizes):
    ids, ranks, neighbors, distances = map(
        np.array,
        zip(
            *collect_rows(
                find_nearest_neighbors(make_points_df(spark, cloud), 4, sizes=sizes)
            )
        ),
    )
    pairwise = brute_force.pairwise_distances(cloud, cloud)
    assert ranks.tolist() == [1, 2, 3, 4] * len(cloud)
    assert (ids != neighbors).all() and len(set(zip(ids, neighbors))) == len(ids)
    np.testing.assert_allclose(distances, pairwise[ids, neighbors], rtol=1e-12)
    np.testing.assert_allclose(
        distances, np.sort(pairwise, axis=1)[:, 1:5].ravel(), rtol=1e-12
    )


def test_shuffle_read_per_task_is_bounded_for_large_k(spark):
    vectors = np.random.default_rng(9).normal(0, 1, (1200, 3))
    sizes = SizeLimits(64, task_rows=500)
    neighbors_df = find_nearest_neighbors(
        make_points_df(spark, vectors), 32, sizes=sizes
    )
    rows, stages = run_with_stage_metrics(spark, lambda: collect_rows(neighbors_df))
    expected = np.sort(brute_force.pairwise_distances(vectors, vectors), axis=1)[
        :, 1:33
    ].ravel()
    np.testing.assert_allclose([row[-1] for row in rows], expected, rtol=1e-12)
    records_per_task = [
        stage.shuffleReadRecords() / stage.numTasks() for stage in stages
    ]
    assert 0 < max(records_per_task) < 30 * sizes.task_rows


def test_neighbor_distances_are_numerically_stable_for_near_duplicates(spark):
    vectors = np.array(
        [[900.0, 1.0], *([1.0, i * 1e-11] for i in (0, 9, 4, 0, 30, 1, 17))]
    )
    distances = [
        row[-1]
        for row in collect_rows(
            find_nearest_neighbors(make_points_df(spark, vectors), 2)
        )
    ]
    expected = np.sort(brute_force.pairwise_distances(vectors, vectors), axis=1)[
        :, 1:3
    ].ravel()
    np.testing.assert_allclose(distances, expected, rtol=1e-12)


def test_slack_bounds_approximation_error(spark, cloud):
    neighbors_df = find_nearest_neighbors(
        make_points_df(spark, cloud), 4, slack=2.0, sizes=SMALL_BLOCKS
    )
    distances = np.array([row[-1] for row in collect_rows(neighbors_df)])
    exact_distances = np.sort(brute_force.pairwise_distances(cloud, cloud), axis=1)[
        :, 1:5
    ].ravel()
    assert (distances <= 2 * exact_distances + 1e-12).all()


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_pairs_when_k_exceeds_point_count(spark, count):
    neighbors_df = find_nearest_neighbors(
        make_points_df(spark, np.arange(count).reshape(count, 1)), 4
    )
    assert neighbors_df.count() == count * (count - 1)


@parametrize_layouts
def test_dbscan_is_exact_for_every_radius(spark, as_on_a_cluster, cloud, sizes):
    radii = [0.3, 0.65, 2.0]
    clustered_df = dbscan(make_points_df(spark, cloud), radii, 8, sizes)
    pairwise = brute_force.pairwise_distances(cloud, cloud)
    expected = [
        (eps, index, *labels)
        for eps in radii
        for index, labels in enumerate(zip(*brute_force.dbscan(pairwise, eps, 8)))
    ]
    assert collect_rows(clustered_df, "eps", "id", "is_core", "cluster") == sort_rows(
        expected
    )


def test_probes_per_point_are_bounded_in_dense_cluster(spark, monkeypatch):
    original_visit, probe_counts = blocks.visit, []

    def counting_visit(members, probes, *args):
        probe_counts.append(probes.count())
        return original_visit(members, probes, *args)

    monkeypatch.setattr(blocks, "visit", counting_visit)
    vectors = np.random.default_rng(9).uniform(0, 1, (20_000, 3))
    assert set(
        compute_cluster_labels(
            spark, vectors, 2.0, 8, SizeLimits(block_rows=64, first_sample=32)
        )
    ) == {0}
    assert sum(probe_counts) < 2 * len(vectors)


def test_eps_boundary_is_inclusive(spark):
    y_offsets = np.random.default_rng(8).uniform(-1e7, 1e7, 20)
    vectors = [[x, y] for y in y_offsets for x in (0, 4.5, 9.000001)]
    expected = [cluster for pair in range(20) for cluster in (pair, pair, -1)]
    assert compute_cluster_labels(spark, vectors, 4.5, 2) == expected


def test_border_point_takes_lowest_cluster_id_without_merging_clusters(spark):
    vectors = [
        [0.0],
        *([x] for x in (1.0, 1.5, 1.5, 1.5)),
        *([-x] for x in (1.0, 1.5, 1.5, 1.5)),
    ]
    assert (
        compute_cluster_labels(spark, vectors, 1.0, 4, SizeLimits(block_rows=2))
        == [0] * 5 + [1] * 4
    )


@pytest.mark.parametrize("count", [0, 5])
def test_all_points_are_noise_below_min_samples(spark, count):
    assert compute_cluster_labels(spark, np.zeros((count, 2)), 1.0, 6) == [-1] * count


@pytest.mark.parametrize(
    "sizes", [SMALL_BLOCKS, NESTED_BOXES], ids=["small blocks", "nested"]
)
def test_assigns_new_points_to_lowest_cluster_id_within_eps(spark, cloud, sizes):
    new_points = cloud + np.random.default_rng(6).normal(0, 0.4, cloud.shape)
    core_df = dbscan(
        make_points_df(spark, cloud), [0.5], 8, SizeLimits(block_rows=16)
    ).filter("is_core")
    assigned_df = assign_to_clusters(
        make_points_df(spark, new_points), core_df, 0.5, sizes
    )

    is_core, clusters = brute_force.dbscan(
        brute_force.pairwise_distances(cloud, cloud), 0.5, 8
    )
    core_within_eps = (
        brute_force.pairwise_distances(new_points, cloud) <= 0.5
    ) & is_core
    assert collect_rows(assigned_df) == list(
        enumerate(min(clusters[mask], default=-1) for mask in core_within_eps)
    )


def test_embedding_separates_blobs(spark):
    rng = np.random.default_rng(7)
    labels = np.repeat(np.arange(4), 100)
    vectors = np.vstack(
        [rng.normal(0, 0.3, (400, 6)) + 8 * np.eye(6)[labels], np.full((50, 6), 9.0)]
    )
    labels = np.append(labels, [4] * 50)
    coords = np.array(
        collect_rows(
            compute_neighbor_embedding(
                make_points_df(spark, vectors), SizeLimits(block_rows=16)
            )
        )
    )[:, 1:]
    assert len(coords) == len(vectors) and (np.hypot(*coords.T) <= 1).all()
    nearest = np.argsort(brute_force.pairwise_distances(coords, coords), axis=1)[:, 1]
    assert (labels[nearest] == labels).mean() > 0.97


def test_embedding_preserves_neighbors_across_blocks(spark):
    def get_block_members(block, block_id):
        return pa.table({"id": block["id"], "block": [block_id] * len(block)})

    angle, height = np.random.default_rng(3).uniform(0, 4, (2, 500))
    vectors = np.column_stack([np.cos(angle), np.sin(angle), height])
    sizes = SizeLimits(block_rows=16)
    points_df = make_points_df(spark, vectors)
    blocks_df = partition_into_blocks(
        points_df, len(vectors), get_block_members, "id bigint, block bigint", sizes
    )
    block_ids, coords = (
        np.array(collect_rows(df))[:, 1:]
        for df in (blocks_df, compute_neighbor_embedding(points_df, sizes))
    )

    nearest = np.argsort(brute_force.pairwise_distances(vectors, vectors), axis=1)[:, 1]
    embedding_ranks = (
        brute_force.pairwise_distances(coords, coords).argsort(axis=1).argsort(axis=1)
    )
    cross_block = np.flatnonzero(block_ids[nearest] != block_ids)
    assert (
        len(cross_block) > 50
        and (embedding_ranks[cross_block, nearest[cross_block]] <= 10).mean() > 0.9
    )


def test_embedding_uses_all_edges_without_shuffling_them(spark, as_on_a_cluster):
    vectors = np.random.default_rng(8).normal(0, [3, 2, 1], (600, 3))
    points_df = make_points_df(spark, vectors)
    sizes = SizeLimits(block_rows=16)

    def run_embedding(steps):
        rows, stages = run_with_stage_metrics(
            spark,
            lambda: collect_rows(
                compute_neighbor_embedding(points_df, sizes, steps=steps)
            ),
        )
        return np.array(rows)[:, 1:] * 25, sum(
            stage.shuffleWriteRecords() for stage in stages
        )

    (coords, baseline_shuffle_records), (actual, shuffle_records) = run_embedding(
        0
    ), run_embedding(5)
    ranks = (
        brute_force.pairwise_distances(vectors, vectors).argsort(axis=1).argsort(axis=1)
    )
    is_neighbor = (ranks > 0) & (ranks <= 10)
    velocities = 0
    edge_weights = np.where(
        is_neighbor & is_neighbor.T, 1, 0.03 * (is_neighbor | is_neighbor.T)
    )
    for step in range(5):
        deltas = coords[None] - coords[:, None]
        attraction = (
            edge_weights / ((10 * 0.9**step) ** 2 + (deltas**2).sum(axis=2))
        )[:, :, None]
        velocities = 0.5 * velocities + (attraction * deltas).sum(
            axis=1
        ) / attraction.sum(axis=1)
        coords = coords + velocities
    np.testing.assert_allclose(actual, coords, atol=1e-9)
    assert shuffle_records - baseline_shuffle_records < len(vectors)


def test_category_codes_are_equivalent_to_one_hot_encoding(spark):
    rng = np.random.default_rng(4)
    metric = DistanceMetric(categories=2)
    levels = np.column_stack([rng.zipf(1.3, 400) % 200, rng.integers(200, 203, 400)])
    scales = rng.uniform(0, 2, 203)[levels]
    numeric_features = rng.normal(0, 1, (400, 2))
    points_df = make_points_df(
        spark, np.hstack([levels * CATEGORY_CODE_STEP, scales, numeric_features])
    )
    one_hot_vectors = np.hstack(
        [(np.eye(203)[levels] * scales[:, :, None]).sum(axis=1), numeric_features]
    )
    pairwise = brute_force.pairwise_distances(one_hot_vectors, one_hot_vectors)

    distances = [
        row[-1]
        for row in collect_rows(
            find_nearest_neighbors(points_df, 3, 1.0, NESTED_BOXES, metric)
        )
    ]
    np.testing.assert_allclose(
        distances, np.sort(pairwise, axis=1)[:, 1:4].ravel(), rtol=1e-12
    )
    clusters = collect_rows(
        dbscan(points_df, [1.0], 5, SizeLimits(block_rows=16), metric), "id", "cluster"
    )
    assert clusters == list(enumerate(brute_force.dbscan(pairwise, 1.0, 5)[1]))
    projected = np.array(collect_rows(compute_pca_projection(points_df, metric)))[:, 1:]
    variances = np.linalg.eigvalsh(np.cov(one_hot_vectors.T))[[-1, -2]]
    np.testing.assert_allclose(np.cov(projected.T), np.diag(variances), atol=1e-9)
