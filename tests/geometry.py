"""Brute-force reference geometry that uses a different distance formula from the library."""

from collections.abc import Sequence

import numpy as np

from marketgauge.functions.geo import EARTH_RADIUS_KM

LatLng = tuple[float, float]


def distances_km(origin: LatLng, destinations: Sequence[LatLng]) -> np.ndarray:
    """Return the great-circle distance from ``origin`` to each destination."""
    return _pairwise_distances_km(
        _to_unit_vectors([origin]), _to_unit_vectors(destinations)
    )[0]


def search_min_mean_distance_km(coordinates: Sequence[LatLng]) -> float:
    """Estimate the minimum mean distance by random search with a decreasing step size."""
    rng = np.random.default_rng(0)
    points = _to_unit_vectors(coordinates)
    candidates = points[:: 1 + len(points) // 250]
    for step in np.geomspace(1, 1e-8, 80):
        mean_distances = _pairwise_distances_km(candidates, points).mean(axis=1)
        best = candidates[mean_distances.argmin()]
        trials = best + rng.normal(scale=step, size=(100, 3))
        candidates = np.vstack(
            [best, trials / np.linalg.norm(trials, axis=1, keepdims=True)]
        )
    return float(mean_distances.min())


def _to_unit_vectors(coordinates: Sequence[LatLng]) -> np.ndarray:
    lat, lng = np.radians(coordinates).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )


def _pairwise_distances_km(origins: np.ndarray, destinations: np.ndarray) -> np.ndarray:
    sine = np.linalg.norm(np.cross(origins[:, None], destinations), axis=2)
    return EARTH_RADIUS_KM * np.arctan2(sine, origins @ destinations.T)
