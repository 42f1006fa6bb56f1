"""The motoring profile on two short sample logs of one boat, from raw lines to figures.

The lines are a 24 V outing with two charging rows and a 12 V log sampled every 300 s
with idle rows; the expected figures were worked out by hand for these 24 rows (15 of
them survive the cleaning stages).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wakelog.operators import motoring as M
from wakelog.plans.report import reports
from wakelog.plans.log_jobs import motoring_rows_from_logs
from wakelog.sources.tables import LOG_LINES_SCHEMA

OUTING = """timestamp,soc,voltage,current,gps_lat,gps_lon,gps_speed
2025-07-21T09:06:05.865571,94.5,24.2,-15.5,59.96729278564453,21.69947052001953,1.5
2025-07-21T09:06:06.867371,94.5,24.1,-18.2,59.96727752685547,21.699527740478516,2.1
2025-07-21T09:06:08.870526,94.4,23.9,-22.1,59.96727752685547,21.699527740478516,2.8
2025-07-21T09:06:09.872068,94.4,23.8,-28.3,59.96724319458008,21.699609756469727,3.4
2025-07-21T09:06:10.873585,94.3,23.7,-35.2,59.96724319458008,21.699609756469727,4.1
2025-07-21T09:06:11.875134,94.3,23.6,-42.1,59.967220306396484,21.699663162231445,4.8
2025-07-21T09:06:12.876845,94.2,23.5,-52.2,59.967195434570312,21.699718475341797,5.2
2025-07-21T09:06:13.878456,94.2,23.4,-63.3,59.967170715332031,21.699775695800781,5.8
2025-07-21T09:06:14.880123,94.1,23.3,-78.4,59.967147827148438,21.699832916259766,6.2
2025-07-21T09:06:15.881789,94.1,23.2,-95.5,59.967124938964844,21.699890136718750,6.8
2025-07-21T09:06:16.883456,94.2,24.8,12.3,59.967124938964844,21.699890136718750,0.0
2025-07-21T09:06:17.885123,94.3,24.8,8.7,59.967124938964844,21.699890136718750,0.0"""

IDLE = """timestamp,soc,voltage,current,gps_lat,gps_lon,gps_speed
2024-01-01 10:00:00,95,12.8,-0.5,55.6,12.5,0.0
2024-01-01 10:05:00,94,12.7,-0.4,55.6,12.5,0.0
2024-01-01 10:10:00,93,12.6,-0.3,55.6,12.5,0.0
2024-01-01 10:15:00,92,12.5,-2.5,55.6001,12.5001,1.2
2024-01-01 10:20:00,90,12.4,-3.2,55.6003,12.5002,2.1
2024-01-01 10:25:00,88,12.3,-4.1,55.6006,12.5003,3.5
2024-01-01 10:30:00,86,12.2,-5.2,55.6010,12.5005,4.2
2024-01-01 10:35:00,84,12.1,-0.4,55.6010,12.5005,0.0
2024-01-01 10:40:00,84,12.0,-0.4,55.6010,12.5005,0.0
2024-01-01 10:45:00,83,12.0,-0.5,55.6010,12.5005,0.0
2024-01-01 10:50:00,82,12.1,-3.8,55.6015,12.5008,3.1
2024-01-01 10:55:00,80,12.0,-4.5,55.6020,12.5012,4.8"""


@pytest.fixture(scope="module")
def rows(spark):
    lines = []
    for name, text in (("outing.csv", OUTING), ("idle.csv", IDLE)):
        for i, line in enumerate(text.splitlines(), start=1):
            lines.append((1, name, i, line))
    return motoring_rows_from_logs(spark.createDataFrame(lines, LOG_LINES_SCHEMA)).cache()


def test_report_figures(rows):
    f = M.report_figures(rows).first()
    assert f["rows"] == 15
    assert f["first_ts"] == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert f["last_ts"] == dt.datetime(2025, 7, 21, 9, 6, 10, 873585)
    assert f["total_distance_nm"] == pytest.approx(394.734026, abs=1e-5)
    assert f["mean_power_w"] == pytest.approx(203.195333, abs=1e-5)
    assert f["max_power_w"] == pytest.approx(834.24, abs=1e-9)
    assert f["mean_speed_knots"] == pytest.approx(5.140377, abs=1e-5)
    assert f["max_speed_knots"] == pytest.approx(7.969744, abs=1e-5)
    assert f["mean_efficiency"] == pytest.approx(64.209876, abs=1e-5)
    assert (f["idle_rows"], f["moving_rows"]) == (6, 9)
    assert f["mean_idle_power_w"] == pytest.approx(5.15, abs=1e-9)
    assert f["engine_hours"] * 3600 == pytest.approx(2405.008014, abs=1e-6)
    assert f["large_gaps"] == 2
    assert f["energy_kwh"] == pytest.approx(0.1357, abs=5e-5)


def test_speed_bands(rows):
    bands = {r["band"]: r for r in M.speed_bands(rows).collect()}
    assert set(bands) == {"slow", "medium", "fast"}
    assert bands["slow"]["mean_efficiency"] == pytest.approx(71.021363, abs=1e-5)
    assert bands["slow"]["mean_power_w"] == pytest.approx(203.175, abs=1e-9)
    assert bands["slow"]["rows"] == 2
    assert bands["medium"]["mean_efficiency"] == pytest.approx(71.405258, abs=1e-5)
    assert bands["medium"]["rows"] == 3
    assert bands["fast"]["mean_efficiency"] == pytest.approx(55.407595, abs=1e-5)
    assert bands["fast"]["mean_power_w"] == pytest.approx(401.0475, abs=1e-9)
    assert bands["fast"]["rows"] == 4


def test_distance_with_legacy_scale(spark, rows):
    scaled = M.MotoringProfile(distance_scale=0.539957)
    total = rows.agg(F.sum(F.col("distance_nm") * scaled.distance_scale)).first()[0]
    assert total == pytest.approx(213.139400, abs=1e-4)


def test_report_card(rows):
    card = reports(rows).first()["report"]
    lines = [line.split() for line in card.splitlines()]
    assert lines == [
        ["vessel", "1", "2024-01-01", "10:00:00", "to", "2025-07-21", "09:06:10.873585"], [],
        ["motor", "readings", "mean", "W", "peak", "W"],
        ["driving", "9", "335"], ["idling", "6", "5"], ["both", "15", "203", "834"], [],
        ["knots", "readings", "mean", "W", "W", "per", "knot"],
        ["2-4", "2", "203", "71.0"], ["4-6", "3", "335", "71.4"], ["6-8", "4", "401", "55.4"], [],
        ["log", "hours", "nm", "knots", "kWh"],
        ["counted", "0.67", "0.07", "0.1", "0.14"],
        ["gaps", "2", "gaps", "394.66"]]
