"""Tests for geodesic distances against Vincenty's iterative method (1975), which has sub-millimetre accuracy."""

import math
import random
from math import atan, atan2, cos, hypot, radians, sin, tan

import pytest

from latecast.operators.geodesy import with_distance_km, with_unit_vector
from tests.support import frame

RADIUS, FLATTENING = 6378.137, 1 / 298.257223563
HALF_MERIDIAN_KM = 20003.931458


def vincenty_km(lat1: float, lng1: float, lat2: float, lng2: float) -> float | None:
    """Return the distance in km, or None if the iteration does not converge (only for nearly antipodal points)."""
    f = FLATTENING
    u1, u2 = (atan((1 - f) * tan(radians(latitude))) for latitude in (lat1, lat2))
    lam = delta_lng = radians(lng2 - lng1)
    for _ in range(500):
        sin_sigma = hypot(
            cos(u2) * sin(lam), cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam)
        )
        cos_sigma = sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam)
        sigma = atan2(sin_sigma, cos_sigma)
        sin_alpha = cos(u1) * cos(u2) * sin(lam) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sm = cos_sigma - 2 * sin(u1) * sin(u2) / cos_sq_alpha
        c = f / 16 * cos_sq_alpha * (4 + f * (4 - 3 * cos_sq_alpha))
        prev_lam = lam
        lam = delta_lng + (1 - c) * f * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (2 * cos_2sm**2 - 1))
        )
        if abs(lam - prev_lam) < 1e-14:
            break
    else:
        return None
    sqrt_term = math.sqrt(1 + cos_sq_alpha * (1 / (1 - f) ** 2 - 1))
    k = (sqrt_term - 1) / (sqrt_term + 1)
    a = (1 + k**2 / 4) / (1 - k)
    b = k * (1 - 3 * k**2 / 8)
    inner_term = cos_sigma * (2 * cos_2sm**2 - 1) - b / 6 * cos_2sm * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sm**2 - 3)
    return (
        RADIUS * (1 - f) * a * (sigma - b * sin_sigma * (cos_2sm + b / 4 * inner_term))
    )


def compute_distances(spark, pairs) -> list[float | None]:
    df = frame(spark, "lat1 double, lng1 double, lat2 double, lng2 double", pairs)
    vectors_df = with_unit_vector(
        with_unit_vector(df, "lat1", "lng1", "a"), "lat2", "lng2", "b"
    )
    return [row.km for row in with_distance_km(vectors_df, "a", "b", "km").collect()]


def test_distance_matches_vincenty_from_nearby_to_antipodal_points(spark):
    rng, pairs = random.Random(1), []
    for _ in range(1500):
        lat = rng.uniform(-79, 79)
        lng = rng.uniform(-180, 180)
        max_offset = 10 ** rng.uniform(-5, 1)
        lat_offset = rng.uniform(-max_offset, max_offset)
        lng_offset = rng.uniform(-max_offset, max_offset)
        pairs.append((lat, lng, lat + lat_offset, lng + lng_offset))
        pairs.append((lat, lng, lat_offset - lat, lng + 180 + lng_offset))
        pairs.append((lat, lng, rng.uniform(-90, 90), rng.uniform(-180, 180)))
    converged_count = 0
    for pair, actual in zip(pairs, compute_distances(spark, pairs)):
        expected = vincenty_km(*pair)
        if expected is None:
            assert 0.994 * HALF_MERIDIAN_KM < actual < 1.002 * HALF_MERIDIAN_KM, pair
        else:
            assert actual == pytest.approx(
                expected, rel=1e-6 if expected <= 15_000 else 2e-3
            ), pair
            converged_count += 1
    assert converged_count > 3000


def test_known_distances_and_symmetry(spark):
    origin, dest = (-23, -46), (3, 60)
    pairs = [
        origin + origin,
        origin + dest,
        dest + origin,
        (-23, 314, *dest),
        (90, 0, -90, 0),
        (0, 0, 0, 1),
    ]
    same_point, forward, reverse, wrapped, pole_to_pole, equator_degree = (
        compute_distances(spark, pairs)
    )
    assert same_point == 0
    assert forward == reverse == pytest.approx(wrapped)
    assert pole_to_pole == pytest.approx(HALF_MERIDIAN_KM, rel=1e-5)
    assert equator_degree == pytest.approx(RADIUS * math.pi / 180)


def test_invalid_coordinates_return_null(spark):
    invalid_points = [(None, 0), (0, None), (90.1, 0), (math.nan, 0), (0, math.inf)]
    pairs = [(*point, 1, 1) for point in invalid_points] + [
        (*point, *point) for point in invalid_points
    ]
    assert compute_distances(spark, pairs) == [None] * len(pairs)
