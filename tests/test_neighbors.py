"""Tests for nearest-neighbor search and SMOTE-ENN oversampling, using a brute-force reference."""

import numpy as np
import pytest

from tabrisk.functions import geometry
from tabrisk.operators import lookup, neighbors
from tabrisk.operators.neighbors import (
    to_points,
    nearest_neighbors,
    assign_projection_cells,
)
from tabrisk.operators.oversampling import with_enn_flags, generate_smote_samples
from tests.support import (
    assert_same_table,
    brute_force_neighbors,
    collect_column,
    collect_sorted_rows,
)

_generator = np.random.default_rng(6)
POINT_CLOUDS = {
    "unequal scales": _generator.normal(size=(700, 4)) * [1e6, 1e4, 10, 0.1],
    "a grid full of ties": _generator.integers(0, 8, (700, 3)).astype(float),
    "a third on one point": np.where(
        _generator.random((700, 1)) < 1 / 3, 5.0, _generator.normal(5, 1, (700, 3))
    ),
    "far outliers": np.vstack(
        [_generator.normal(size=(690, 2)), 1e12 + _generator.normal(size=(10, 2))]
    ),
}


@pytest.fixture
def points(table):
    """Return a factory that builds randomly ordered IDs and a points DataFrame from a matrix and optional labels."""

    def build_points(matrix, labels=None):
        ids = np.random.default_rng(0).permutation(len(matrix)) - 10
        records = zip(
            ids.tolist(),
            labels or [0] * len(matrix),
            np.asarray(matrix, float).tolist(),
        )
        return ids, table("id long, label long, point array<double>", records)

    return build_points


def collect_neighbor_matrix(ids, neighbors_df, column):
    return (
        neighbors_df.toPandas()
        .pivot(index="id", columns="neighbor_no", values=column)
        .loc[ids]
        .to_numpy()
    )


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_exact_search_matches_brute_force_across_cells(points, monkeypatch, cloud):
    monkeypatch.setattr(neighbors, "LEVELS_PER_PASS", 3)
    monkeypatch.setattr(neighbors, "VISITORS_PER_TASK", 16)
    monkeypatch.setattr(geometry, "MAX_WALKERS", 30)
    ids, df = points(POINT_CLOUDS[cloud])
    neighbors_df = nearest_neighbors(df, 5, cell_points=24).cache()
    indices, distances = brute_force_neighbors(ids, POINT_CLOUDS[cloud], 5)
    np.testing.assert_array_equal(
        collect_neighbor_matrix(ids, neighbors_df, "neighbor_id"), ids[indices]
    )
    np.testing.assert_allclose(
        collect_neighbor_matrix(ids, neighbors_df, "distance"), distances
    )


@pytest.mark.parametrize("cloud", ["unequal scales", "a third on one point"])
def test_cell_size_is_bounded_and_search_is_exact_beyond_stored_levels(
    points, monkeypatch, cloud
):
    monkeypatch.setattr(neighbors, "STORED_LEVELS", 2)
    ids, df = points(POINT_CLOUDS[cloud])
    cell_sizes = (
        assign_projection_cells(df, len(ids), 44)
        .groupBy("tree", "cell")
        .count()
        .toPandas()["count"]
    )
    assert (
        len(cell_sizes) == 16 * neighbors.NUM_PROJECTION_TREES
        and cell_sizes.max() < 2 * 44
    )
    indices, _ = brute_force_neighbors(ids, POINT_CLOUDS[cloud], 5)
    neighbors_df = nearest_neighbors(df, 5, cell_points=24)
    np.testing.assert_array_equal(
        collect_neighbor_matrix(ids, neighbors_df, "neighbor_id"), ids[indices]
    )


def test_approximate_search_has_high_recall_on_isotropic_data(points):
    cloud = np.random.default_rng(7).normal(size=(600, 12))
    ids, df = points(cloud)
    neighbors_df = nearest_neighbors(df, 3, approximate=True, cell_points=40).cache()
    distances, (_, true_distances) = collect_neighbor_matrix(
        ids, neighbors_df, "distance"
    ), brute_force_neighbors(ids, cloud, 3)
    neighbor_points = cloud[
        np.argsort(ids)[
            collect_neighbor_matrix(ids, neighbors_df, "neighbor_id") - ids.min()
        ]
    ]
    np.testing.assert_allclose(
        distances, np.linalg.norm(neighbor_points - cloud[:, None], axis=2)
    )
    assert (distances <= 2 * true_distances).all()
    assert (distances <= true_distances[:, -1:] * (1 + 1e-9)).mean() > 0.9


def test_approximate_search_comparisons_scale_linearly(points):
    comparisons_per_point = []
    for n_points in (1000, 10_000):
        _, df = points(np.random.default_rng(8).normal(size=(n_points, 70)))
        cell_sizes = (
            assign_projection_cells(df, n_points, 128)
            .groupBy("tree", "cell")
            .count()
            .toPandas()["count"]
        )
        assert cell_sizes.min() > 5
        comparisons_per_point.append((cell_sizes**2).sum() / n_points)
    assert (
        comparisons_per_point[1]
        < 1.2 * comparisons_per_point[0]
        < 1.3 * 128 * neighbors.NUM_PROJECTION_TREES
    )


def test_shuffle_replication_adapts_to_effective_dimensionality(points):
    cloud = np.random.default_rng(9).normal(size=(4000, 30))
    replication_factors = []
    for scales in (0.01 ** np.arange(30), 1):
        blocks_df, _ = neighbors.build_region_blocks(
            points(cloud * scales)[1], 4000, 500, 3
        )
        replication_factors.append(
            blocks_df.selectExpr("sum(size(ids))").first()[0] / 4000
        )
    assert (
        replication_factors[0] <= 2
        and replication_factors[1] == neighbors.NUM_PROJECTION_TREES
    )


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_shared_region_search_has_high_recall_regardless_of_partitioning(points, cloud):
    ids, df = points(POINT_CLOUDS[cloud], [0, 1] * 350)
    neighbors_df = nearest_neighbors(df, 3, approximate=True, cell_points=12).cache()
    distances, (_, true_distances) = collect_neighbor_matrix(
        ids, neighbors_df, "distance"
    ), brute_force_neighbors(ids, POINT_CLOUDS[cloud], 3)
    neighbor_indices = np.argsort(ids)[
        collect_neighbor_matrix(ids, neighbors_df, "neighbor_id") - ids.min()
    ]
    np.testing.assert_allclose(
        distances,
        np.linalg.norm(
            POINT_CLOUDS[cloud][neighbor_indices] - POINT_CLOUDS[cloud][:, None], axis=2
        ),
    )
    np.testing.assert_array_equal(
        collect_neighbor_matrix(ids, neighbors_df, "neighbor_label"),
        neighbor_indices % 2,
    )
    assert all(
        len({query_index, *row}) == 4
        for query_index, row in enumerate(neighbor_indices)
    )
    assert (distances <= true_distances[:, -1:] * (1 + 1e-9)).mean() > 0.9
    assert_same_table(
        nearest_neighbors(df.repartition(3), 3, approximate=True, cell_points=12),
        neighbors_df,
    )


def test_candidate_ranking_parallelism_scales_with_input_size(points, monkeypatch):
    monkeypatch.setattr(neighbors, "FINDS_PER_TASK", 40, raising=False)
    _, df = points(POINT_CLOUDS["unequal scales"])
    neighbors_df = nearest_neighbors(df, 3, approximate=True, cell_points=12)
    partition_sizes = (
        neighbors_df.selectExpr("spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == 3 * 700 and partition_sizes.max() <= 2 * 40


def test_only_large_duplicate_groups_are_shuffled_for_row_numbering(
    points, monkeypatch
):
    cloud = POINT_CLOUDS["a third on one point"]
    _, df = points(cloud)
    remaining_df, n_remaining, duplicates_df = neighbors._split_duplicate_points(df, 3)
    assert (
        duplicates_df.count()
        == (cloud == 5).all(axis=1).sum()
        == 700 - n_remaining
        == 700 - remaining_df.count()
    )
    neighbors_df = nearest_neighbors(df, 3, approximate=True)
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    assert_same_table(nearest_neighbors(df, 3, approximate=True), neighbors_df)


@pytest.mark.parametrize("approximate", [False, True])
@pytest.mark.parametrize(("n_points", "n_pairs"), [(0, 0), (1, 0), (3, 6)])
def test_search_returns_all_pairs_with_fewer_than_k_points(
    points, n_points, n_pairs, approximate
):
    _, df = points(np.arange(n_points).reshape(-1, 1))
    assert nearest_neighbors(df, 5, approximate).count() == n_pairs


def test_to_points_fills_missing_values_with_zero(table):
    df = table("key long, y long, a double, b long", [(1, 0, float("nan"), None)])
    assert collect_sorted_rows(to_points(df, "key", "y", ["a", "b"])) == [
        (1, 0, [0, 0])
    ]


def test_smote_interpolates_between_neighboring_positives(points, monkeypatch):
    cloud = np.random.default_rng(8).normal(size=(100, 2))
    ids, df = points(cloud, [1] * 10 + [0] * 90)
    synthetic_df = generate_smote_samples(df, 0.3).cache()
    assert collect_column(synthetic_df, "synthetic_no", by="synthetic_no") == list(
        range(1, 18)
    )
    neighbor_indices, _ = brute_force_neighbors(ids[:10], cloud[:10], 5)
    for row in synthetic_df.collect():
        base = ids.tolist().index(row.base_id)
        neighbor = ids.tolist().index(row.neighbor_id)
        assert neighbor in neighbor_indices[base] and 0 <= row.gap < 1
        np.testing.assert_allclose(
            row.point, cloud[base] + row.gap * (cloud[neighbor] - cloud[base])
        )

    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    flatten_exprs = ["* EXCEPT (point)", "point[0] AS x", "point[1] AS y"]
    assert_same_table(
        generate_smote_samples(df.repartition(3), 0.3).selectExpr(*flatten_exprs),
        synthetic_df.selectExpr(*flatten_exprs),
    )


@pytest.mark.parametrize("labels", [[1] + [0] * 19, [1] * 10 + [0] * 10])
def test_smote_returns_empty_with_single_positive_or_target_ratio_met(points, labels):
    _, df = points(np.arange(20).reshape(-1, 1), labels)
    assert generate_smote_samples(df, 0.3).isEmpty()


def test_enn_keeps_point_only_if_all_neighbors_share_its_label(points):
    _, df = points(
        [[0], [1], [2], [3], [50], [51], [52], [53]], [0, 0, 0, 0, 1, 1, 1, 0]
    )
    flagged_rows = collect_sorted_rows(
        with_enn_flags(df).select("point", "n_agreeing", "kept")
    )
    assert [row[1:] for row in flagged_rows] == [(3, True)] * 4 + [(2, False)] * 3 + [
        (0, False)
    ]
    assert collect_sorted_rows(
        with_enn_flags(df.limit(1)).select("n_agreeing", "kept")
    ) == [(0, True)]
