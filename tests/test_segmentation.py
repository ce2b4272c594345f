"""Brute-force checks for segmentation queries whose results are non-unique or approximate."""

import numpy as np
import pytest

from feedgauge.plans import segmentation, transform
from feedgauge.plans.segment_model import assign_segments, run_segment_fit
from feedgauge.queries import segments, segments_sql
from feedgauge.queries.inputs_sql import (
    ANALYSED_THEME_PREDICATE,
    CAPPED_POSTS_CTE,
    DISTINCT_RAW_POSTS,
    CANONICAL_THEME_EXPR,
    add_features_sql,
)
from feedgauge.settings import DensityParams
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    post,
    make_raw_post,
    collect_rows,
    run_sql,
    settings,
)


class FeatureSpace:
    """Reference features for the sample posts, computed in SQL and ordered by id."""

    def __init__(self, data_dir):
        ids, names, values, z_scores = zip(
            *sorted(run_sql(data_dir, segments_sql.STANDARDIZE_FEATURES)[1])
        )
        self.ids = np.unique(ids)
        self.names = sorted(set(names))
        self.values = np.reshape(values, (len(self.ids), -1))
        self.vectors = np.reshape(z_scores, self.values.shape)
        self.pairwise = brute_force.pairwise_distances(self.vectors, self.vectors)
        self.ascending = np.sort(self.pairwise, axis=1)

    def between(self, ids, other_ids):
        return self.pairwise[
            np.searchsorted(self.ids, ids), np.searchsorted(self.ids, other_ids)
        ]

    def dbscan(self, eps):
        return brute_force.dbscan(self.pairwise, eps, 28)


@pytest.fixture(scope="module")
def space(sample_dir):
    return FeatureSpace(sample_dir)


def collect_column_arrays(df):
    return map(np.array, zip(*collect_rows(df)))


def test_nearest_neighbors(spark, sample_dir, space):
    ids, ranks, neighbors, distances = collect_column_arrays(
        segments.nearest_neighbors(spark, sample_dir)
    )
    assert ((ids == neighbors) == (ranks == 1)).all()
    np.testing.assert_allclose(distances, space.between(ids, neighbors), rtol=1e-7)
    np.testing.assert_allclose(distances, space.ascending[:, :5].ravel(), rtol=1e-7)


def test_approximate_neighbors_have_high_recall_and_are_deterministic(
    spark, sample_dir, space
):
    neighbors_df = segments.approx_neighbors(spark, sample_dir)
    ids, _, neighbors, distances = collect_column_arrays(neighbors_df)
    np.testing.assert_allclose(distances, space.between(ids, neighbors), rtol=1e-7)
    assert (distances.reshape(-1, 4) <= space.ascending[:, [4]] + 1e-9).mean() >= 0.9
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_rows(
            segments.approx_neighbors(spark, sample_dir)
        ) == collect_rows(neighbors_df)


def test_k_distance_curve(spark, sample_dir, space):
    positions, ids, distances = collect_column_arrays(
        segments.k_distance_curve(spark, sample_dir)
    )
    assert (
        positions.tolist() == list(range(len(space.ids)))
        and (np.diff(distances) >= 0).all()
    )
    np.testing.assert_allclose(
        distances[np.argsort(ids)], space.ascending[:, 4], rtol=1e-7
    )


def test_suggested_parameters_make_most_posts_core_points(spark, sample_dir, space):
    params = segments.choose_density_parameters(spark, sample_dir).first()
    assert params.min_samples == len(space.names) + 1
    is_core, _ = brute_force.dbscan(
        space.pairwise, params.eps + 1e-9, params.min_samples
    )
    assert params.core_share == pytest.approx(is_core.mean())
    assert 0.7 < params.core_share < 0.99


def test_density_sweep(spark, sample_dir, space):
    def compute_expected_counts(eps):
        is_core, clusters = space.dbscan(eps)
        is_noise = clusters < 0
        return (
            eps,
            is_core.sum(),
            (~is_core & ~is_noise).sum(),
            is_noise.sum(),
            clusters.max() + 1,
        )

    expected = [compute_expected_counts(eps) for eps in (3.0, 3.5, 4.0, 4.5, 5.0)]
    assert collect_rows(segments.density_sweep(spark, sample_dir)) == expected


def test_approximate_segments_are_bounded_by_exact_dbscan_at_lower_and_upper_eps(
    spark, sample_dir, space
):
    ids, labels = collect_column_arrays(segments.approx_segments(spark, sample_dir))
    (lower_core, lower_labels), (upper_core, upper_labels) = space.dbscan(
        4.05
    ), space.dbscan(4.95)
    assert (ids == space.ids).all()
    assert (labels[lower_labels >= 0] >= 0).all() and (
        labels[upper_labels < 0] < 0
    ).all()
    assert len(set(zip(lower_labels[lower_core], labels[lower_core]))) == len(
        set(lower_labels[lower_core])
    )
    clustered_core = upper_core & (labels >= 0)
    assert len(set(zip(labels[clustered_core], upper_labels[clustered_core]))) == len(
        set(labels[clustered_core])
    )
    for border_idx in np.flatnonzero(~upper_core & (labels >= 0)):
        assert (
            space.pairwise[border_idx, clustered_core & (labels == labels[border_idx])]
            <= 4.95
        ).any()


def test_projection_variance_matches_principal_components(spark, sample_dir, space):
    _, pc1, pc2, clusters = collect_column_arrays(
        segments.cluster_projection(spark, sample_dir)
    )
    variances = np.linalg.eigvalsh(np.cov(space.vectors.T, ddof=0))[[-1, -2]]
    np.testing.assert_allclose([pc1.mean(), pc2.mean()], 0, atol=1e-9)
    np.testing.assert_allclose(np.cov(pc1, pc2, ddof=0), np.diag(variances), atol=1e-9)
    assert (clusters == space.dbscan(4.5)[1]).all()


def test_neighbor_embedding_has_higher_recall_than_pca(spark, sample_dir, space):
    _, x, y, clusters = collect_column_arrays(
        segments.cluster_neighbor_map(spark, sample_dir)
    )
    projected = (
        space.vectors @ np.linalg.svd(space.vectors, full_matrices=False).Vh[:2].T
    )
    recall = brute_force.neighbor_recall(space.pairwise, np.column_stack([x, y]))
    assert recall > max(0.5, 3 * brute_force.neighbor_recall(space.pairwise, projected))
    assert (clusters == space.dbscan(4.5)[1]).all()


def test_assigns_new_posts_to_lowest_cluster_id_within_eps(spark, sample_dir, space):
    new_posts_sql = f"""(
        SELECT (batch, row_pos) AS id, * REPLACE ({CANONICAL_THEME_EXPR} AS theme)
        FROM {DISTINCT_RAW_POSTS} WHERE {ANALYSED_THEME_PREDICATE})"""
    columns, rows = run_sql(
        sample_dir,
        f"""{CAPPED_POSTS_CTE}
        SELECT *, shares >= min_shares AS is_viral,
               if(engagement_total >= min_engagement, 'Fort', 'Faible') AS engagement_category
        FROM {add_features_sql(new_posts_sql)}, thresholds""",
    )

    def encode_row(row):
        fields = dict(zip(columns, row))
        one_hot_names = {f"{column}_{value}" for column, value in fields.items()}
        return [fields.get(name, name in one_hot_names) for name in space.names]

    vectors = (
        np.array(list(map(encode_row, rows))) - space.values.mean(0)
    ) / space.values.std(0)
    is_core, clusters = space.dbscan(4.5)
    core_within_eps = (
        brute_force.pairwise_distances(vectors, space.vectors) <= 4.5
    ) & is_core
    expected = [
        (*row[0], min(clusters[mask], default=-1))
        for row, mask in zip(rows, core_within_eps)
    ]
    assert_same_rows(
        collect_rows(segments.assign_new_posts(spark, sample_dir)), expected
    )


def test_handles_high_cardinality_themes(spark):
    posts = [post(i, theme=f"theme {i % 5000}") for i in range(10_000)]
    feature_space = segmentation.FeatureSpace.of(
        transform.enrich_posts(make_df(spark, posts, "posts"))
    )
    assert len(feature_space.points().first().vector) == 15
    features_df = feature_space.encoder.cells(
        feature_space.inputs.filter("id = 7"), "id"
    )
    assert features_df.count() == feature_space.encoder.dimensions == 7 + 4999
    assert collect_rows(features_df.filter("z > 0"), "feature") == [("theme_theme 7",)]

    clustered_df = segmentation.segment(feature_space, DensityParams(1.0, 2))
    assert collect_rows(clustered_df, "id", "cluster") == [
        (i, i % 5000) for i in range(10_000)
    ]
    nearest_df = segmentation.build_neighborhoods(feature_space, others=1).filter(
        "rank = 2"
    )
    assert collect_rows(nearest_df, "id", "neighbor_id") == [
        (i, (i + 5000) % 10_000) for i in range(10_000)
    ]


def test_suggested_min_samples_scales_with_dimensions(spark):
    posts = [post(i, theme=f"theme {i % 150}", followers=i) for i in range(300)]
    feature_space = segmentation.FeatureSpace.of(
        transform.enrich_posts(make_df(spark, posts, "posts"))
    )
    assert (
        segmentation.suggest_density_parameters(feature_space).first().min_samples
        == 7 + 149 + 1
    )


def test_saved_model_uses_persisted_parameters(spark, tmp_path):
    posts = [post(i, theme="sport" if i < 5 else "IA") for i in range(10)]
    run_segment_fit(
        make_df(spark, posts, "posts"), str(tmp_path), density=DensityParams(0.5, 5)
    )
    themes = ["DataScience", "sport", "unseen", "hackathonsport", None]
    new_posts = [make_raw_post("b", i, theme=theme) for i, theme in enumerate(themes)]
    assigned_df = assign_segments(
        make_df(spark, new_posts * 2, "raw_posts"), str(tmp_path)
    )
    assert collect_rows(assigned_df) == [("b", 0, 1), ("b", 1, 0), ("b", 2, 1)]
