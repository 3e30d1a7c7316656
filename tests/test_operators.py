"""Tests for graph, market basket, spatial and regression operators against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from marketgauge.operators import nearest
from marketgauge.operators.components import component_roots
from marketgauge.operators.cooccurrence import frequent_pairs
from marketgauge.operators.geometric_median import compute_geometric_medians
from marketgauge.operators.least_squares import (
    fit_linear,
    fit_non_negative,
    compute_moments,
)
from marketgauge.operators.nearest import with_nearest_km
from tests.comparison import assert_rows
from tests.geometry import distances_km, search_min_mean_distance_km


def test_connected_components_handle_long_chains_stars_and_cycles(frame):
    rng = random.Random(1)
    nodes = rng.sample(range(1000), 200)
    chain = nodes[:120]
    star = nodes[120:190]
    cycle = nodes[190:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle),
    ]
    components = (chain, star, cycle)
    expected = [
        (node, min(comp)) for comp in components for node in comp if node != min(comp)
    ]
    assert_rows(component_roots(frame(edges, "a int, b int")), expected)


@pytest.mark.parametrize(("min_baskets", "large"), [(3, 4), (1, 4), (3, 1000)])
def test_frequent_pairs_match_brute_force(frame, min_baskets, large):
    rng = random.Random(2)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 12, *[1, 2, 5] * 15]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, support, item_counts[a], item_counts[b])
        for (a, b), support in pair_counts.items()
        if support >= min_baskets
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result_df = frequent_pairs(frame(rows, "basket int, item int"), min_baskets, large)
    assert_rows(result_df, expected)


def test_large_basket_is_counted_without_pair_explosion(spark, frame):
    large_df = spark.range(200_000).selectExpr("0 AS basket", "int(id) AS item")
    small_df = frame(
        [(1, 5), (1, 6), (2, 5), (2, 6), (3, 5), (3, 7)], "basket int, item int"
    )
    assert_rows(frequent_pairs(large_df.union(small_df), 3), [(5, 6, 3, 4, 3)])


def test_nearest_neighbor_distances_match_brute_force(frame):
    rng = random.Random(4)

    def make_points(group, count, spread):
        return [
            (group, rng.uniform(-spread, spread), rng.uniform(-2 * spread, 2 * spread))
            for _ in range(count)
        ]

    sites = (
        make_points("world", 300, 90)
        + make_points("world", 100, 2)
        + make_points("few", 2, 30) * 2
    )
    rows = (
        make_points("world", 60, 90)
        + make_points("world", 20, 2)
        + make_points("few", 5, 30)
        + sites[:3]
    )
    expected = [
        (
            *row,
            float(
                distances_km(row[1:], [s[1:] for s in sites if s[0] == row[0]]).min()
            ),
        )
        for row in rows
    ]
    schema = "g string, lat double, lng double"
    query_df = frame([*rows, ("no sites", 0.0, 0.0)], schema)
    assert_rows(
        with_nearest_km(query_df, frame(sites, schema), "g", leaf_size=8), expected
    )


def test_nearest_neighbor_falls_back_to_brute_force_at_finest_grid_level(
    frame, monkeypatch
):
    monkeypatch.setattr(nearest, "FINEST_LEVEL", 1)
    sites = [("g", 10 + n / 100, 20.0) for n in range(30)]
    schema = "g string, lat double, lng double"
    result_df = with_nearest_km(
        frame([sites[17]], schema), frame(sites, schema), "g", leaf_size=4
    )
    assert_rows(result_df, [(*sites[17], 0.0)])


def test_geometric_median_mean_distance_is_within_50m_of_optimum(frame):
    rng = random.Random(5)

    def make_cluster(lat, lng, count, stddev=0.05):
        return [(rng.gauss(lat, stddev), rng.gauss(lng, stddev)) for _ in range(count)]

    groups = [
        [(-23.5, -46.6)],
        [(0.0, 0.0), (0.0, 180.0)],
        [(-23.5, -46.6)] * 3 + [(23.5, -46.6), (0.0, 0.0)],
        make_cluster(-23.5, -46.6, 200)
        + [(23.5, -46.6), (-46.6, -23.5), (0.0, 0.0)] * 5,
        make_cluster(-10, -50, 51) + make_cluster(10, -50, 50),
        make_cluster(5, 179.7, 30) + make_cluster(5, -179.7, 31),
        [(89.5, float(lng)) for lng in range(-180, 180, 10)],
        [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(25)],
        make_cluster(-20, -45, 15_000) + make_cluster(-5, -60, 6_000, stddev=10),
    ]
    rows = [
        (group_id, *point) for group_id, points in enumerate(groups) for point in points
    ]
    result_df = compute_geometric_medians(
        frame(rows, "g bigint, lat double, lng double"), "g"
    )
    for center, points in zip(sorted(result_df.collect()), groups, strict=True):
        mean_km = distances_km((center.lat, center.lng), points).mean()
        assert center.points == len(points)
        assert center.mean_distance_km == pytest.approx(mean_km, abs=1e-3)
        assert mean_km <= search_min_mean_distance_km(points) + 0.05


def test_least_squares_matches_numpy_and_skips_rows_with_nulls(frame):
    rng = np.random.default_rng(6)
    features = rng.normal([0, 1e6], [1e-3, 1e4], (200, 2))
    target = 5 + features @ [700, -2e-4] + rng.normal(size=200)
    rows = [*np.column_stack([features, target]).tolist(), (None, 1.0, 1e9)]
    moments = compute_moments(
        frame(rows, "a double, b double, y double"), ["a", "b", "y"]
    )

    fit = fit_linear(moments, ["a", "b"], "y")
    coefficients, rss, _, _ = np.linalg.lstsq(
        np.column_stack([np.ones(200), features]), target
    )
    assert fit.unique
    assert [fit.intercept, *fit.slopes.values()] == pytest.approx(coefficients)
    assert fit.r_squared == pytest.approx(1 - rss[0] / 200 / target.var())
    assert list(fit_non_negative(moments, ["a", "b"], "y").slopes) == ["a"]
    assert fit_non_negative(moments, ["b"], "y") is None


def test_collinear_features_give_correct_predictions_but_non_unique_fit(frame):
    df = frame(
        [(n / 10, n * 0.3, 0.1, 1 + n / 5) for n in range(9)],
        "a double, triple double, constant double, y double",
    )
    fit = fit_linear(compute_moments(df, df.columns), ["a", "triple", "constant"], "y")
    assert not fit.unique
    assert_rows(df.select(fit.prediction()), df.select("y").collect())
