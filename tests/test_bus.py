"""Bus traffic to snapshots: every job against its SQL statement, and a worked trace."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same
from wakelog.config import CaptureConfig
from wakelog.operators import bus as B
from wakelog.plans import bus_jobs as J
from wakelog.plans import bus_sql as S
from wakelog.sources.tables import MESSAGES_SCHEMA, SENSOR_MAP_SCHEMA

JOBS = ["read_messages", "decode_values", "flatten_messages", "filter_services", "scan_snapshot",
        "service_lifetimes", "resolve_sender", "route_signals", "watch_path", "value_as_of",
        "active_services", "paths_seen", "seed_values", "suppress_unchanged", "carry_forward",
        "throttle_snapshots", "heartbeat_fill", "capture_logs"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(J, name)(spark, sf001), sf001, getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["read_messages", "decode_values", "filter_services",
                                  "suppress_unchanged", "heartbeat_fill", "value_as_of"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(J, name)(spark, odd), odd, getattr(S, name.upper() + "_SQL"))


def _trace(spark):
    """A small bus recording made up for the test: battery A is followed, B is ignored."""
    t0 = dt.datetime(2025, 5, 1, 10, 0, 0)

    def at(s):
        return t0 + dt.timedelta(seconds=s)

    a, b = "net.fleetbus.battery.ttyUSB1", "net.fleetbus.battery.ttyUSB0"
    rows = [
        (1, 0, at(0), at(0), "connect", ":1.1", a, None,
         '{"/Soc": {"Value": 90, "Text": "90%"}, "/Dc/0/Voltage": {"Value": 52.0, "Text": "52V"},'
         ' "/DeviceInstance": {"Value": 1, "Text": "1"}}'),
        (1, 1, at(0), at(0), "connect", ":1.2", b, None, '{"/Soc": {"Value": 10}, "/DeviceInstance": {"Value": 0}}'),
        (1, 2, at(0.2), at(0.2), "change", ":1.1", None, "/Soc", '{"Value": 90, "Text": "90%"}'),
        (1, 3, at(2.2), at(2.2), "change", ":1.1", None, "/Dc/0/Current", '{"Value": -5, "Text": "-5A"}'),
        (1, 4, at(2.7), at(2.7), "batch", ":1.1", None, None,
         '{"/Dc/0/Current": {"Value": -6}, "/Dc/0/Voltage": {"Value": 51.5}, "/Unknown": {"Value": 1}}'),
        (1, 5, at(4.1), at(4.1), "change", ":1.2", None, "/Soc", '{"Value": 10}'),
        (1, 6, at(4.5), at(4.5), "change", ":1.1", None, "/Dc/0/Voltage", '{"Value": [], "Text": "---"}'),
        (1, 7, at(6), at(6), "disconnect", None, a, None, None),
        (1, 8, at(7), at(7), "change", ":1.1", None, "/Soc", '{"Value": 89}'),
        (1, 9, at(130), at(130), "change", ":9.9", None, "/Soc", '{"Value": 1}'),
    ]
    msgs = spark.createDataFrame(rows, MESSAGES_SCHEMA)
    smap = spark.createDataFrame([
        ("net.fleetbus.battery", "/Soc", "soc"), ("net.fleetbus.battery", "/Dc/0/Voltage", "voltage"),
        ("net.fleetbus.battery", "/Dc/0/Current", "current"), ("net.fleetbus.gps", "/Position/Latitude", "gps_lat"),
        ("net.fleetbus.gps", "/Position/Longitude", "gps_lon"), ("net.fleetbus.gps", "/Speed", "gps_speed"),
        ("net.fleetbus.battery", "/Dc/0/Temperature", None)], SENSOR_MAP_SCHEMA)
    return at, msgs, smap


def test_worked_trace(spark):
    at, msgs, smap = _trace(spark)
    rows = J.snapshots(B.read_messages(msgs), smap, CaptureConfig()).orderBy("ts").collect()
    got = [(r["ts"], r["soc"], r["voltage"], r["current"], r["heartbeat"]) for r in rows]
    want = [(at(0), 90.0, 52.0, None, False), (at(3), 90.0, 51.5, -6.0, False),
            (at(5), 90.0, None, -6.0, False), (at(65), 90.0, None, -6.0, True),
            (at(125), 90.0, None, -6.0, True)]
    assert got == want


def test_intervals_are_validated():
    with pytest.raises(ValueError):
        CaptureConfig(min_interval_s=0.1)
    with pytest.raises(ValueError):
        CaptureConfig(min_interval_s=5, max_interval_s=601)


def test_messages_are_sorted_only_once_dealt_out(spark, sf0001, capsys):
    """Sorting whole input splits, payloads included, would take memory that grows with the files."""
    J.read_messages(spark, sf0001).explain()
    plan = capsys.readouterr().out  # from the result down to the scan
    assert "Aggregate" in plan and plan.rindex("Aggregate") < plan.rindex("Exchange")


def test_heartbeats_are_not_stored(spark, sf0001, scratch, monkeypatch):
    """They are most of the rows and repeat a snapshot, so only snapshots are kept beside the logs; nor are texts,
    which no later step reads."""
    kept, materialize = [], J.materialize
    monkeypatch.setattr(J, "materialize", lambda df, name: kept.append(df.columns) or materialize(df, name))
    assert J.capture_logs(spark, sf0001, f"{scratch}/logs").where("heartbeat").count() > 0
    assert kept and not any({"heartbeat", "text"} & set(columns) for columns in kept)
