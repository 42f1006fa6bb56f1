"""The annotated profile on made-up rows at the edges of its bounds, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from wakelog.operators import annotated as A
from wakelog.sources.tables import TELEMETRY_SCHEMA

START = dt.datetime(2025, 6, 1, 23, 59, 0)
KNOT = 1 / 1.94384  # metres per second


def _telemetry(spark, rows):
    """Rows of one boat: seconds from START, voltage, current, knots, latitude."""
    return spark.createDataFrame(
        [(1, n, START + dt.timedelta(seconds=s), 80.0, volts, amps, lat, 10.0, None if knots is None else knots * KNOT,
          "f.csv") for n, (s, volts, amps, knots, lat) in enumerate(rows)], TELEMETRY_SCHEMA)


@pytest.mark.parametrize(("volts", "amps", "flags", "watts", "idling"), [
    (45.0, -10.0, (True, True), 450.0, False),
    (44.999, -10.0, (False, True), 0.0, False),
    (70.0, -10.0, (True, True), 700.0, False),
    (70.001, -10.0, (False, True), 0.0, False),
    (50.0, -0.5, (True, True), 25.0, True),
    (50.0, -0.501, (True, True), 25.05, False),
    (50.0, 0.0, (True, True), 0.0, False),
    (50.0, -220.0, (True, True), 11000.0, False),   # the highest plausible draw
    (50.0, -220.001, (True, True), 0.0, False),
    (45.0, -300.0, (True, True), 0.0, False),       # a valid current, but over the highest draw
    (45.0, -300.001, (True, False), 0.0, False),
    (50.0, 300.0, (True, True), 0.0, False),
    (50.0, 300.001, (True, False), 0.0, False),
    (None, None, (False, False), 0.0, False),
])
def test_readings_at_their_bounds(spark, volts, amps, flags, watts, idling):
    row = A.row_metrics(_telemetry(spark, [(0, volts, amps, 2.0, 54.0)])).first()
    assert (row.valid_voltage, row.valid_current) == flags
    assert row.engine_watts == pytest.approx(watts)
    assert row.engine_idling == idling
    driving = watts > 0 and not idling
    assert row.engine_efficiency == (pytest.approx(watts / 2.0) if driving else None)


def test_speed_bins_and_top_speed(spark):
    speeds = [1.0 - 1e-9, 1.0 + 1e-9, 12.0 - 1e-9, 12.0 + 1e-9, 0.0, None]
    rows = A.row_metrics(_telemetry(spark, [(n, 50.0, -10.0, v, 54.0) for n, v in enumerate(speeds)]))
    known = [r.speed_knots for r in rows.orderBy("seq").collect()]
    assert known == [pytest.approx(v) for v in speeds[:3]] + [None] * 3
    curve = A.efficiency_curve(rows, A.AnnotatedProfile(min_bin_rows=1)).orderBy("speed_bin").collect()
    assert [(r.speed_bin, r.speed_range, r.rows) for r in curve] == [
        (0, "0.0-1.0", 1), (1, "1.0-2.0", 1), (11, "11.0-12.0", 1)]


def test_meters_over_gaps_breaks_and_midnight(spark):
    rows = _telemetry(spark, [
        (0, 50.0, -10.0, 2.0, 54.0),
        (61, 50.0, -10.0, 2.0, 54.001),          # 61 s count, over midnight; 0.06 nm
        (122.000001, 50.0, -0.4, 2.0, 54.003),   # 61.000001 s don't; 0.12 nm are a jump
        (132.000001, 50.0, -0.4, 2.0, 54.003),   # both idle: 10 s on both meters
        (132.000001, 50.0, -0.4, 2.0, 54.003),   # no time passes
        (142.000001, 50.0, 5.0, 2.0, 0.0),       # the engine is off, and there is no fix
        (152.000001, 50.0, -10.0, 2.0, 54.004)])  # the row before was off; leg from the last fix
    got = A.annotate(rows).orderBy("seq").collect()
    leg = 0.0600999  # 0.001 degrees of latitude at 54 degrees north: 111.305 m
    assert [r.distance_nm for r in got] == pytest.approx([0, leg, 0, 0, 0, 0, leg], abs=1e-6)
    assert got[-1].cumulative_distance_nm == pytest.approx(2 * leg, abs=1e-6)
    assert [r.engine_seconds for r in got] == [0, 61, 61, 71, 71, 71, 71]
    assert [r.engine_idling_seconds for r in got] == [0, 0, 0, 10, 10, 10, 10]
    summary = A.summary_stats(A.with_increments(A.row_metrics(rows))).first()
    assert summary.total_engine_hours == pytest.approx(71 / 3600)
    assert (summary.data_points, summary.valid_gps_points, summary.efficiency_data_points) == (7, 6, 3)
    assert (summary.avg_engine_power, summary.max_engine_power) == (pytest.approx((3 * 500 + 3 * 20) / 6), 500.0)
