"""Test connected components, geometric medians, clusters and city names against brute force on synthetic locations."""

import random
import unicodedata

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.made_up import add_row_numbers, write_marketplace
from tidymart.definitions import with_shared_views
from tidymart.operators import clustering
from tidymart.operators.components import connected_components
from tidymart.operators.geometric_median import SHARD_SIZE, geometric_medians
from tidymart.plans.locations.cities import resolve_city_names, standardize_city_names
from tidymart.plans.locations.repairs import repair_coordinates
from tidymart.plans.locations.zip_prefixes import cluster_locations, zip_robust_centers


def test_connected_components_handles_long_chains_and_large_stars(frame):
    nodes = random.Random(1).sample(range(10_000), 1300)
    chain = nodes[:800]
    star = nodes[800:1298]
    pair = nodes[1298:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(star[0], node) for node in star],
        pair,
        pair[::-1],
        (-1, -1),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        frame("a bigint, b bigint", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, pair])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def mean_distance(points, center):
    return np.linalg.norm(points - center, axis=-1).mean(axis=-1)


def grid_search_min_mean_distance(points):
    """Find the minimum mean distance by coarse-to-fine grid search, which works because the objective is convex."""
    center = points.mean(axis=0)
    radius = np.ptp(points, axis=0).max()
    grid = np.stack(np.meshgrid(*[np.linspace(-1, 1, 9)] * 2), axis=-1).reshape(
        -1, 1, 2
    )
    for _ in range(40):
        candidates = center + radius * grid
        center = candidates[mean_distance(points, candidates).argmin(), 0]
        radius = radius * 0.6
    return mean_distance(points, center)


def assert_centers_near_optimal(centers, groups):
    assert {row[0] for row in centers} == set(groups) and len(centers) == len(groups)
    for group, n_points, x, y, distance in centers:
        points = np.array(groups[group])
        assert n_points == len(points)
        assert distance == pytest.approx(mean_distance(points, (x, y)))
        assert distance <= 1.01 * grid_search_min_mean_distance(points)


@pytest.mark.parametrize("shard_size", [SHARD_SIZE, 8])
def test_geometric_medians_handles_edge_cases(frame, shard_size):
    rng = np.random.default_rng(4)
    groups = {
        "single": [[1.5, -2.0]],
        "pair": [[0.0, 0.0], [3.0, 4.0]],
        "line": [[float(x), 0.0] for x in (0, 1, 2, 50, 900)],
        "blunt triangle": [[0.0, 0.0], [10.0, 1.0], [-10.0, 1.0]],
        "tiny": (1e-9 * rng.normal(size=(9, 2)) - 21).tolist(),
        "strays": [
            *(0.01 * rng.normal(size=(900, 2)) - 30).tolist(),
            *rng.normal(size=(90, 2)).tolist(),
        ],
        "two towns": [
            *rng.normal(size=(51, 2)).tolist(),
            *(rng.normal(size=(49, 2)) + 80).tolist(),
        ],
    }
    points_df = frame(
        "shape string, x double, y double",
        [(name, *point) for name in groups for point in groups[name]],
    )
    assert_centers_near_optimal(
        geometric_medians(points_df, "shape", shard_size=shard_size).collect(), groups
    )


def get_distinct_points(data_dir, key):
    statement = f"""SELECT {key}, list(DISTINCT [geolocation_lat, geolocation_lng]) FROM geolocation_n
                    WHERE {key} + geolocation_lat + geolocation_lng IS NOT NULL GROUP BY 1"""
    return dict(run_sql(with_shared_views(statement), data_dir)[1])


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_zip_prefix_centers_are_near_optimal(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = get_distinct_points(data_dir, "geolocation_zip_code_prefix")
    assert_centers_near_optimal(zip_robust_centers(spark, data_dir).collect(), groups)


def test_clusters_are_compact_and_converged_with_correct_metrics(spark, sample_dir):
    clusters = sorted(cluster_locations(spark, sample_dir).collect())
    points = np.array(get_distinct_points(sample_dir, "0")[0])
    centers = np.array([row[1:3] for row in clusters])
    assert [row.cluster_id for row in clusters] == list(
        range(20)
    ) and centers.tolist() == sorted(centers.tolist())

    squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    points_by_cluster = [
        points[squared_distances.argmin(axis=1) == cluster_id]
        for cluster_id in range(20)
    ]
    assert [row.n_points for row in clusters] == list(map(len, points_by_cluster))
    cost = sum(row.sum_squares for row in clusters)
    assert cost == pytest.approx(squared_distances.min(axis=1).sum())
    assert cost <= 0.15 * len(points) * points.var(axis=0).sum()
    assert (
        sum(len(members) * members.var(axis=0).sum() for members in points_by_cluster)
        >= 0.98 * cost
    )


def test_each_point_is_a_centroid_when_fewer_points_than_clusters(
    spark, empty_dir, tmp_path
):
    rows = add_row_numbers(
        [
            (1, 2.0, 1.0, "c", "s"),
            (2, 2.0, 1.0, "c", "s"),
            (None, -1e-7, 5.0, None, None),
        ]
    )
    clusters_df = cluster_locations(
        spark, write_marketplace(tmp_path, geolocation=rows)
    )
    assert_same_rows(clusters_df, [(0, -1e-7, 5.0, 1, 0.0), (1, 2.0, 1.0, 1, 0.0)])
    assert collect_rows(cluster_locations(spark, empty_dir)) == []


def test_kmeans_has_no_empty_clusters_when_distinct_points_barely_exceed_k(frame):
    points_df = frame(
        "x double", [(10.0**power,) for power in range(21)] + [(1.0,)] * 50
    )
    centers = clustering.fit_kmeans(points_df, ["x"], 20)
    assert (
        clustering.cluster_summary(points_df, ["x"], centers).count()
        == len(centers)
        == 20
    )


def test_resolves_variants_and_typos_without_merging_similar_cities(frame):
    decomposed = unicodedata.normalize("NFD", "são tomé")
    variants = [
        "SÃO TOMÉ",
        " sao  tome ",
        decomposed,
        "são tomé, aa",
        "sãotomé",
        "sã tomé",
    ]
    rows = [(1, "AA", "são tomé")] * 99 + [(1, "AA", city) for city in variants]
    rows += [(1, None, "SAO TOME"), (1, "ZZ", "sao tome"), (None, "AA", "são tomén")]
    other_cities = [(2, "AA", "são tomá")] * 3 + [
        (1, "AA", "vila nova"),
        (3, "BB", "sao tome"),
        (3, "BB", "ita"),
    ]
    addresses_df = frame(
        "zip_prefix int, state string, city string",
        [*rows, *other_cities, (1, "AA", "?"), (1, "AA", None)],
    )
    expected = {(state, city, "são tomé") for _, state, city in rows}
    expected |= {(state, city, city) for _, state, city in other_cities}
    assert_same_rows(standardize_city_names(addresses_df).drop("n_rows"), expected)


def letters(name):
    return "".join(filter(str.isalnum, unicodedata.normalize("NFD", name.lower())))


def test_resolve_city_names_preserves_rows_and_merges_variants_and_typos(
    spark, sample_dir, empty_dir
):
    resolved = resolve_city_names(spark, sample_dir).collect()
    cities_sql = (
        "SELECT table_name, row_no, text FROM cells WHERE column_name LIKE '%city'"
    )
    _, addresses = run_sql(with_shared_views(cities_sql), sample_dir)
    assert_same_rows(
        [(row.table_name, row.row_no, row.city) for row in resolved], addresses
    )
    assert all(
        bool(row.standard_city) == bool(letters(row.city or "")) for row in resolved
    )
    canonical_names = {row.standard_city for row in resolved} - {None}
    assert len(set(map(letters, canonical_names))) == len(canonical_names)
    zip_city_pairs = {
        (row.zip_prefix, letters(row.standard_city))
        for row in resolved
        if row.standard_city
    }
    assert not zip_city_pairs & {
        (prefix, name[:i] + name[i + 1 :])
        for prefix, name in zip_city_pairs
        for i in range(len(name))
    }
    assert sum(row.city == row.standard_city for row in resolved) > 0.8 * len(resolved)
    assert resolve_city_names(spark, empty_dir).isEmpty()


def test_invalid_coordinates_are_classified_and_repaired(spark, tmp_path):
    valid_points = [(-21.0 - i / 10, -48.0 + i / 10) for i in range(15)]
    invalid_points = [
        (21.5, -47.5),
        (-21.5, 47.5),
        (21.5, 47.5),
        (-47.5, -21.5),
        (0.0, 0.0),
        (60.0, 10.0),
        (None, 5.0),
    ]
    rows = add_row_numbers(
        [(1, *point, "c", "AA") for point in [*invalid_points, *valid_points]]
    )
    repaired_df = repair_coordinates(
        spark, write_marketplace(tmp_path, geolocation=rows)
    )
    expected_repairs = add_row_numbers(
        [
            (fault, -21.5, -47.5)
            for fault in ("lat_sign", "lng_sign", "both_signs", "swapped")
        ]
    )
    assert_same_rows(
        repaired_df.drop("lat", "lng"),
        [*expected_repairs, (5, "zero", None, None), (6, "unexplained", None, None)],
    )
