"""Test clusterings with no fixed expected centroids against brute force in NumPy."""

from collections import defaultdict

import numpy as np
import pytest
from blotter.plans import clustering
from tests.support import collect_dicts, read_rows, collect_sorted_tuples

DATA_DIR_FIXTURES = ["small_dir", "awkward_dir", "bare_dir"]


def places(rows):
    coords = np.array([(row["x"], row["y"]) for row in rows], float).reshape(-1, 2)
    return coords[np.isfinite(coords).all(axis=1)]


def group_rows(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def assert_valid_clusters(points, clusters, max_distance_ratio=1 / 3):
    """Check cluster sizes and compactness, and return squared point-to-centroid distances.

    Sizes must match nearest-centroid assignment. The median distance to the nearest centroid
    must be at most `max_distance_ratio` times the median distance to the overall median point.
    """
    clusters = sorted(clusters, key=lambda row: row["cluster_id"])
    centroids = np.array([(row["centre_x"], row["centre_y"]) for row in clusters])
    sq_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.bincount(sq_distances.argmin(axis=1)).tolist() == [
        row["n"] for row in clusters
    ]
    assert {row["n_points"] for row in clusters} == {len(points)}
    distances_to_median = np.linalg.norm(points - np.median(points, axis=0), axis=1)
    assert np.median(
        np.sqrt(sq_distances.min(axis=1))
    ) <= max_distance_ratio * np.median(distances_to_median)
    return sq_distances


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_kmeans_converges(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = places(read_rows(data_dir, "incidents"))
    clusters = collect_dicts(clustering.kmeans_fit(spark, data_dir))
    sq_distances = assert_valid_clusters(points, clusters)
    sse = sum(row["sse"] for row in clusters)
    nearest = sq_distances.argmin(axis=1)
    points_by_cluster = [points[nearest == index] for index in range(len(clusters))]
    assert sse == pytest.approx(sq_distances.min(axis=1).sum())
    assert (
        sum(
            np.square(members - members.mean(axis=0)).sum()
            for members in points_by_cluster
        )
        >= 0.99 * sse
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_incidents_are_assigned_to_nearest_centroid(spark, request, output, tables):
    data_dir = request.getfixturevalue(tables)
    incidents = read_rows(data_dir, "incidents")
    actual = collect_dicts(clustering.cluster_incidents(spark, data_dir, output))
    assert {row["incident_id"] for row in actual} == {
        row["incident_id"] for row in incidents
    }

    assigned = [row for row in actual if row["cluster_id"] is not None]
    assert len(assigned) == len(places(assigned)) == len(places(incidents))
    sizes = collect_dicts(
        spark.read.parquet(f"{output}/cluster_sizes").orderBy("cluster_id")
    )
    nearest = assert_valid_clusters(places(assigned), sizes).argmin(axis=1)
    assert [row["cluster_id"] for row in assigned] == [
        sizes[n]["cluster_id"] for n in nearest
    ]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    ("name", "setting", "values"),
    [
        ("sweep_kmeans_k", "k", [10, 20, 30]),
        ("sweep_kmeans_batch", "batch_size", [1, 2, 3, 4, 5]),
        ("sweep_kmeans_seed", "seed", [0, 1, 2, 3, 4]),
    ],
)
def test_parameter_sweeps_produce_valid_clusters(
    spark, request, tables, name, setting, values
):
    data_dir = request.getfixturevalue(tables)
    points = places(read_rows(data_dir, "incidents"))
    clusters_by_value = group_rows(
        collect_dicts(getattr(clustering, name)(spark, data_dir)), setting
    )
    assert sorted(clusters_by_value) == values
    for value, clusters in clusters_by_value.items():
        assert_valid_clusters(
            points, clusters, 2 / value**0.5 if setting == "k" else 1 / 3
        )
        assert max(row["cluster_id"] for row in clusters) < (
            value if setting == "k" else 39
        )


@pytest.mark.parametrize("name", ["kmeans_fit", "cluster_incidents", "sweep_kmeans_k"])
def test_empty_input_returns_no_clusters(spark, empty_dir, name):
    assert getattr(clustering, name)(spark, empty_dir).isEmpty()
