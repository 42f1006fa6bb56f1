"""The column-expression geodesic against a scalar implementation of the same method."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from wakelog.functions.geodesy import WGS84_A, WGS84_B, WGS84_F, with_geodesic_nm


def vincenty_nm(lat1, lon1, lat2, lon2, iterations=200):
    """Vincenty's inverse method iterated to convergence, in plain Python."""
    f = WGS84_F
    big_l = math.radians((lon2 - lon1 + 180.0) % 360.0 - 180.0)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    lam = big_l
    for _ in range(iterations):
        sin_s = math.hypot(math.cos(u2) * math.sin(lam),
                           math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * math.cos(lam))
        if sin_s == 0:
            return 0.0
        cos_s = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(lam)
        sig = math.atan2(sin_s, cos_s)
        sin_a = math.cos(u1) * math.cos(u2) * math.sin(lam) / sin_s
        cos2a = 1 - sin_a ** 2
        c2m = cos_s - 2 * math.sin(u1) * math.sin(u2) / cos2a if cos2a else 0.0
        c = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        prev, lam = lam, big_l + (1 - c) * f * sin_a * (sig + c * sin_s * (c2m + c * cos_s * (-1 + 2 * c2m ** 2)))
        if abs(lam - prev) < 1e-14:
            break
    u_sq = cos2a * (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = b * sin_s * (c2m + b / 4 * (cos_s * (-1 + 2 * c2m ** 2)
                                     - b / 6 * c2m * (-3 + 4 * sin_s ** 2) * (-3 + 4 * c2m ** 2)))
    return WGS84_B * a * (sig - ds) / 1852.0


# Pairs up to 40 degrees apart: far from the nearly antipodal case, where the fixpoint
# needs many more iterations than any track leg.
points = st.tuples(st.floats(-75, 75), st.floats(-180, 180), st.floats(-40, 40), st.floats(-40, 40))


@settings(max_examples=3, deadline=None, derandomize=True)
@given(st.lists(points, min_size=40, max_size=40))
def test_matches_scalar_vincenty(spark, offsets):
    # Made-up positions: random pairs plus a short leg across the antimeridian and a
    # zero-length leg.
    pairs = [(lat, lon, max(-89.0, min(89.0, lat + dlat)), (lon + dlon + 180.0) % 360.0 - 180.0)
             for lat, lon, dlat, dlon in offsets]
    pairs = pairs + [(60.0, 179.9999, 60.0001, -179.9999), (10.0, 20.0, 10.0, 20.0)]
    df = spark.createDataFrame(pairs, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = with_geodesic_nm(df, "lat1", "lon1", "lat2", "lon2", "d").collect()
    for r in got:
        want = vincenty_nm(r["lat1"], r["lon1"], r["lat2"], r["lon2"])
        assert math.isclose(r["d"], want, rel_tol=1e-9, abs_tol=1e-9), (tuple(r), want)


def test_short_legs_with_three_iterations(spark):
    # Made-up short legs near 60 N, like consecutive fixes of a boat.
    legs = [(60.0, 22.0, 60.0 + k * 1e-4, 22.0 + k * 2e-4) for k in range(1, 20)]
    df = spark.createDataFrame(legs, "lat1 double, lon1 double, lat2 double, lon2 double")
    for r in with_geodesic_nm(df, "lat1", "lon1", "lat2", "lon2", "d", iterations=3).collect():
        assert abs(r["d"] - vincenty_nm(r["lat1"], r["lon1"], r["lat2"], r["lon2"])) < 1e-10
