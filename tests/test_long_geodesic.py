"""Distances of any length: known values, and agreement with the iterated method where it settles."""

from __future__ import annotations

import math

import numpy as np
import pytest

from test_geodesy import vincenty_nm
from wakelog.functions.long_geodesic import geodesic_metres, geodesic_nm

KNOWN = [
    ((0, 0, 0.5, 179.5), 10764.734654), ((0, 0, 0.5, 179.7), 10768.967290), ((0, 0, 0, 90), 5409.694477),
    ((0, 0, 0, 180), 10801.258887), ((90, 12, -90, -50), 10801.258887), ((85, 0, 85, 180), 603.083789),
    ((60, 0, 60, 1), 30.129304), ((45, 180, 45, -180), 0.0), ((90, 3, 90, 100), 0.0), ((10, 20, 10, 20), 0.0),
]


def test_known_lengths(spark):
    rows = [tuple(map(float, ends)) for ends, _ in KNOWN] + [
        (None, 0.0, 0.0, 0.0), (0.0, math.nan, 0.0, 0.0), (90.1, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 180.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").coalesce(1)
    got = [r.nm for r in df.select(geodesic_nm("a", "b", "c", "d").alias("nm")).collect()]
    assert got[:len(KNOWN)] == pytest.approx([nm for _, nm in KNOWN], abs=6e-7)
    assert got[len(KNOWN):] == [None] * 4


@pytest.mark.parametrize("degrees", [1e-6, 1e-3, 1.0, 40.0])
def test_agrees_with_the_iterated_method(degrees):
    rng = np.random.default_rng(3)
    lat1, lon1 = rng.uniform(-89, 89, 500), rng.uniform(-180, 180, 500)
    lat1[:50] *= 1e-6  # along the equator
    lat2 = np.clip(lat1 + rng.uniform(-degrees, degrees, 500), -90, 90)
    lat2[50:100] = lat1[50:100]  # along a parallel
    lon2 = (lon1 + rng.uniform(-degrees, degrees, 500) + 180) % 360 - 180
    got = geodesic_metres(lat1, lon1, lat2, lon2)
    want = [1852 * vincenty_nm(*ends) for ends in zip(lat1, lon1, lat2, lon2)]
    assert got == pytest.approx(want, rel=1e-10, abs=1e-4)
    assert (geodesic_metres(lat2, lon2, lat1, lon1) == got).all()
