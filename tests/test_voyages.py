"""Voyages, batteries, devices and routes: each job against its SQL, and worked examples."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from wakelog.operators import annotated as A
from wakelog.operators import history
from wakelog.operators import voyages as V
from wakelog.plans import bus_jobs, voyage_jobs
from wakelog.plans import voyage_sql as S
from wakelog.sources.tables import ROUTE_LEGS_SCHEMA, TELEMETRY_SCHEMA, VESSELS_SCHEMA

JOBS = {
    "battery_ledger": voyage_jobs.battery_ledger, "power_curve": voyage_jobs.power_curve,
    "voyage_logbook": voyage_jobs.voyage_logbook, "device_health": bus_jobs.device_health,
    "traffic_run": bus_jobs.traffic_run,
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, name):
    assert_same(JOBS[name](spark, sf001), sf001, getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, getattr(S, name.upper() + "_SQL"))


MIDNIGHT = dt.datetime(2025, 6, 2)


def _telemetry(spark, rows):
    """Made-up rows of one boat: seconds from midnight, current, speed in m/s, latitude."""
    return spark.createDataFrame(
        [(1, n, MIDNIGHT + dt.timedelta(seconds=s), 80.0 - n, 50.0, amps, lat, 10.0, speed, "f.csv")
         for n, (s, amps, speed, lat) in enumerate(rows)], TELEMETRY_SCHEMA)


def test_battery_ledger_charges_the_day_that_closes_an_interval(spark):
    telemetry = _telemetry(spark, [
        (-36, -100.0, 0.0, 54.0),   # held for 36 s, closed after midnight
        (0, 50.0, 0.0, 54.0),       # 61 s still count
        (61, -400.0, 0.0, 54.0),    # not a plausible current
        (71, -10.0, 0.0, 54.0),     # 61.000001 s are too long
        (132.000001, -10.0, 0.0, 54.0)])
    vessels = spark.createDataFrame([(1, "a", "h", None, 48, 10.0, MIDNIGHT)], VESSELS_SCHEMA)
    first, second = V.battery_ledger(telemetry, vessels).orderBy("log_date").collect()
    assert tuple(first)[2:] == (0.0, 0.0, 0.0, 80.0, 0.0)
    assert tuple(second)[2:] == pytest.approx((1.0, 50 * 61 / 3600, 97 / 3600, 76.0, 0.1))


def test_voyage_spans_midnight_and_short_pauses(spark):
    telemetry = _telemetry(spark, [
        (-400, -0.1, 0.0, 54.0),
        (-60, -2.0, 0.0, 54.0001),     # the engine alone makes the boat under way
        (-30, -0.1, 0.0, 54.0002),     # a pause over midnight, within the voyage
        (30, -0.1, 0.1, 54.0003),
        (240, -0.1, 1.0, 54.0004),     # exactly 300 s after the last under-way row
        (541, -0.1, 1.0, 54.0005),     # 301 s later: the next voyage, a single row
        (600, -0.1, 0.0, 54.0006)])
    rows = V.voyage_rows(A.with_increments(A.row_metrics(telemetry)))
    first, second = V.logbook(rows).orderBy("voyage_no").collect()
    assert (first.voyage_no, first.started_at, first.ended_at) == (
        1, MIDNIGHT - dt.timedelta(seconds=60), MIDNIGHT + dt.timedelta(seconds=240))
    assert (first.start_lat, first.end_lat, first.max_speed_knots) == (54.0001, 54.0004, 1.94384)
    # Three legs of 0.0001 degrees; the leg into the first row lies before the voyage.
    assert first.distance_nm == pytest.approx(3 * 0.0060097, rel=1e-3)
    assert first.engine_hours == pytest.approx((30 + 60) / 3600)
    assert (second.voyage_no, second.distance_nm, second.engine_hours) == (2, 0.0, 0.0)


def test_passage_plan_takes_the_fastest_speed_that_reaches(spark):
    one_degree = 60.0  # about 60 nm along a meridian
    legs = spark.createDataFrame([
        (1, 1, 7, 1, 10.0, 0.0, 11.0, 0.0), (2, 1, 7, 2, 11.0, 0.0, 12.0, 0.0),
        (3, 2, 7, 1, 10.0, 0.0, 20.0, 0.0), (4, 3, 7, 1, None, 0.0, 20.0, 0.0),
        (5, 4, 8, 1, 10.0, 0.0, 11.0, 0.0)], ROUTE_LEGS_SCHEMA)
    ranges = spark.createDataFrame(
        [(7, 2, "2.0-3.0", 2.5, 200.0), (7, 4, "4.0-5.0", 4.5, 130.0), (7, 6, "6.0-7.0", 6.5, 90.0)],
        "vessel_id long, speed_bin int, speed_range string, bin_center double, range_nm double")
    plan = {r.route_id: r for r in V.passage_plan(V.leg_distances(legs), ranges).collect()}
    assert (plan[1].legs, plan[1].reachable, plan[1].speed_range, plan[1].range_nm) == (2, True, "4.0-5.0", 130.0)
    assert plan[1].hours == pytest.approx(2 * one_degree / 4.5, rel=0.01)
    assert (plan[2].reachable, plan[2].speed_range, plan[2].hours) == (False, None, None)
    assert (plan[3].distance_nm, plan[3].reachable) == (None, None)
    assert (plan[4].reachable, plan[4].range_nm) == (None, None)


def test_passage_plan_covers_every_route(spark, sf001):
    plan = voyage_jobs.passage_plan(spark, sf001)
    routes = spark.read.parquet(f"{sf001}/route_legs.parquet").select("vessel_id", "route_id").distinct()
    assert plan.count() == routes.count() == plan.join(routes, ["vessel_id", "route_id"]).count()
    assert plan.where("reachable").count() > 0


def test_tasks_follow_the_rows(spark):
    """Every vessel-day stays in one task, and more rows get more tasks."""
    rows = spark.range(1000).selectExpr("id % 40 as vessel_id", "date_add(date'2025-05-01', cast(id % 7 as int)) as log_date")
    spread = history.spread_chunks(rows, ["vessel_id"], 100 * history.ROWS_PER_TASK)
    assert spread.rdd.getNumPartitions() == 100
    placed = spread.withColumn("task", F.spark_partition_id())
    tasks = placed.groupBy("vessel_id", "log_date").agg(F.count_distinct("task").alias("tasks"))
    assert tasks.where("tasks > 1").count() == 0


def test_voyages_are_the_same_however_rows_are_spread(spark, sf0001, monkeypatch):
    before = voyage_jobs.voyage_logbook(spark, sf0001).toPandas()
    monkeypatch.setattr(history, "ROWS_PER_TASK", 100)
    after = voyage_jobs.voyage_logbook(spark, sf0001).toPandas()
    keys = ["vessel_id", "voyage_no"]
    pd.testing.assert_frame_equal(before.sort_values(keys, ignore_index=True), after.sort_values(keys, ignore_index=True))


def test_annotated_traffic_takes_little_space(spark, sf0001, scratch):
    """Most captured rows repeat the one before, so files of them are small and still hold every row."""
    summary = bus_jobs.traffic_run(spark, sf0001, scratch)
    points = summary.agg(F.sum("data_points")).first()[0]
    files = glob.glob(f"{scratch}/annotated/*.csv.gz")
    assert spark.read.option("header", True).csv(f"{scratch}/annotated").count() == points
    text = sum(len(gzip.open(f).read()) for f in files)
    assert 0 < 2 * sum(os.path.getsize(f) for f in files) < text
