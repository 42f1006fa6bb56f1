"""Daily figures follow files that are loaded again; all log lines are made up."""

from __future__ import annotations

import pytest

from wakelog.operators import annotated as A
from wakelog.plans.daily_refresh import DailyFigures
from wakelog.plans.log_jobs import annotated_rows
from wakelog.sources.tables import LOG_LINES_SCHEMA

HEADER = "timestamp,soc,voltage,current,gps_lat,gps_lon,gps_speed"


def row(day, clock, lat="60.0", soc="50"):
    return f"2025-06-{day:02d}T{clock},{soc},48,-20,{lat},20.0,2"


def lines(spark, **files):
    return spark.createDataFrame([(1, f"{name}.csv", k, line) for name, rows in files.items()
                                  for k, line in enumerate([HEADER, *rows], 1)], LOG_LINES_SCHEMA)


def same(daily, spark, files):
    got, want = ({r.log_date.day: r.asDict() for r in df.drop("vessel_id").collect()}
                 for df in (daily.figures(), A.daily_summary(annotated_rows(lines(spark, **files)))))
    assert got.keys() == want.keys()
    for day, figures in want.items():
        assert got[day].pop("log_date") == figures.pop("log_date")
        assert got[day] == pytest.approx(figures, rel=1e-12)
    return got


def renewed(daily, spark, number):
    return {r.log_date.day for r in spark.read.parquet(f"{daily.path}/figures/batch_id={number}").collect()}


def test_reloaded_files_renew_their_days_and_the_next_ones_only(spark, scratch):
    files = {
        "a": [row(1, "23:59:50"), row(1, "23:59:55", "60.0001")],
        "b": [row(2, "00:00:00", lat=""), row(2, "00:00:05", lat="")],  # no fix: distance looks past this day
        "c": [row(3, "10:00:00", "60.0005"), row(3, "10:00:05", "60.0006")],
        "d": [row(4, "10:00:00", "60.0007")], "e": [row(5, "10:00:00", "60.0008")],
    }
    daily = DailyFigures(spark, f"{scratch}/daily")
    daily.load(lines(spark, **(files | {"a": files["a"][:1]})))
    before = same(daily, spark, files | {"a": files["a"][:1]})
    # The longer file moves the last fix before day 3 and the last row before day 2.
    daily.load(lines(spark, a=files["a"]))
    after = same(daily, spark, files)
    assert renewed(daily, spark, 2) == {1, 2, 3}
    assert after[3]["distance_nm"] < before[3]["distance_nm"] and after[2]["engine_hours"] < before[2]["engine_hours"]
    # Rejected now: its day is gone, and the next one looks further back.
    files["d"] = [row(4, "10:00:00", soc="ERR")]
    daily.load(lines(spark, d=files["d"]))
    assert 4 not in same(daily, spark, files)
    assert renewed(daily, spark, 3) == {4, 5}
    # Nothing new to take in changes nothing.
    daily.refresh()
    same(daily, spark, files)
    assert renewed(daily, spark, 4) == set()
