"""Tracks without false fixes: hand-made days, and every possible choice on short ones."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from wakelog.functions.long_geodesic import geodesic_metres
from wakelog.operators.tracks import DEFAULT, _Day, judged_fixes, track_days
from wakelog.plans.voyage_jobs import clean_track
from wakelog.sources.tables import read_table

MINUTE_NM = 1 / 60  # degrees of latitude
NOON = dt.datetime(2024, 5, 1, 12)


def days(spark, rows):
    """rows: vessel, seq, seconds after noon, latitude, longitude."""
    df = spark.createDataFrame([(v, q, NOON + dt.timedelta(seconds=s), float(lat), float(lon), True)
                                for v, q, s, lat, lon in rows],
                               "vessel_id long, seq long, ts timestamp_ntz, gps_lat double, gps_lon double, "
                               "valid_gps boolean")
    return judged_fixes(df)


def test_false_fixes_cost_no_distance(spark):
    # Made up: six knots due east along 50 degrees north, one fix a minute, three of them false.
    steady = [(1, k, 60 * k, 50.0, 5 + k * 0.0025) for k in range(60)]
    spoiled = [(2, q, s, lat + (0.5 if q in (7, 30, 31) else 0), lon) for _, q, s, lat, lon in steady]
    alone = [(3, 1, 0, 50.0, 5.0), (3, 1, 0, 50.0, 5.0)]
    # Four hours without a fix, then 40 nm on: far, yet slow enough.
    gap = [(4, 0, 0, 50.0, 5.0), (4, 1, 4 * 3600, 50 + 40 * MINUTE_NM, 5.0)]
    got = {r.vessel_id: r for r in track_days(days(spark, steady + spoiled + alone + gap)).collect()}
    assert [(got[v].fixes, got[v].false_fixes) for v in (1, 2, 3, 4)] == [(60, 0), (60, 3), (1, 0), (2, 0)]
    length = geodesic_metres([50.0] * 59, [5 + k * 0.0025 for k in range(59)], [50.0] * 59,
                             [5 + k * 0.0025 for k in range(1, 60)]).sum() / 1852
    assert got[1].distance_nm == pytest.approx(length, rel=1e-9)
    assert got[2].distance_nm == pytest.approx(length, rel=1e-5)
    assert got[3].distance_nm == 0
    assert got[4].distance_nm == pytest.approx(40.05, abs=0.05)


def best_of_all(seconds, lat, lon):
    n = len(seconds)
    i, j = np.meshgrid(range(n), range(n), indexing="ij")
    far = geodesic_metres(lat[i].ravel(), lon[i].ravel(), lat[j].ravel(), lon[j].ravel()).reshape(n, n)
    limit = np.maximum(12 * 1852 / 3600 * (seconds[j] - seconds[i]), 18.52)
    for size in range(n, 0, -1):
        fits = [(round(sum(far[a, b] for a, b in zip(c, c[1:])), 3), c) for c in combinations(range(n), size)
                if all(far[a, b] <= limit[a, b] for a, b in zip(c, c[1:]))]
        if fits:
            return list(min(fits)[1])


def test_equals_the_best_of_all_choices():
    rng = np.random.default_rng(5)
    for trial in range(150):
        n = int(rng.integers(1, 10))
        seconds = np.sort(rng.integers(0, 900, n)).astype(float)
        spread = (0.0003, 0.01, 0.05)[trial % 3]
        lat, lon = 60 + rng.normal(0, spread, n), 179.99 + rng.normal(0, spread, n)
        lon = (lon + 180) % 360 - 180
        assert _Day(seconds, lat, lon, DEFAULT).best_track().tolist() == best_of_all(seconds, lat, lon), trial


def test_every_day_with_a_valid_fix_has_one_row(spark, odd, scratch):
    got = clean_track(spark, odd, scratch).collect()
    fixes = (read_table(spark, odd, "telemetry").where("gps_lat between -90 and 90 and gps_lon between -180 and 180 "
                                                       "and gps_lat != 0 and gps_lon != 0")
             .selectExpr("vessel_id", "seq", "to_date(ts) as log_date").distinct()
             .groupBy("vessel_id", "log_date").count().collect())
    assert sorted((r.vessel_id, r.log_date, r.fixes) for r in got) == sorted(map(tuple, fixes))
    kept = spark.read.parquet(f"{scratch}/track")
    assert kept.count() == sum(r.fixes - r.false_fixes for r in got)
    assert kept.agg({"distance_nm": "sum"}).first()[0] == pytest.approx(sum(r.distance_nm for r in got))
