"""Raw log files and the current profiler against their SQL statements, plus the runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from wakelog.plans import log_jobs as J
from wakelog.plans import log_sql as S
from wakelog.plans import report_jobs
from wakelog.sources.log_store import LogStore

JOBS = ["scan_logs", "admit_files", "parse_timestamps", "file_lineage", "ingest_logs",
        "union_logs", "current_profile", "engine_share", "first_files", "profiler_run"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(J, name)(spark, sf001), sf001, getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["scan_logs", "admit_files", "parse_timestamps", "ingest_logs"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(J, name)(spark, odd), odd, getattr(S, name.upper() + "_SQL"))


def test_annotated_run_writes_outputs(spark, sf001, scratch):
    out = f"{scratch}/annotated"
    summary = J.annotated_run(spark, sf001, out_dir=out)
    ingested = J.ingest_logs(spark, sf001).groupBy("vessel_id").count()
    got = {r["vessel_id"]: r["data_points"] for r in summary.collect()}
    want = {r["vessel_id"]: r["count"] for r in ingested.collect()}
    assert got == want
    export = spark.read.option("header", True).csv(f"{out}/export")
    assert export.count() == sum(want.values())
    assert export.columns[1:] == ["timestamp", "soc", "voltage", "current", "gps_lat", "gps_lon",
                                  "gps_speed", "source_file", "distance_nm", "cumulative_distance_nm",
                                  "speed_knots", "engine_watts", "engine_current", "engine_idling",
                                  "engine_seconds", "engine_hours", "engine_idling_seconds",
                                  "engine_idling_hours", "engine_efficiency"]
    assert spark.read.parquet(f"{out}/quality_counts").count() == len(want)


def test_motoring_run_writes_reports(spark, sf001, scratch):
    out = f"{scratch}/motoring"
    figures = J.motoring_run(spark, sf001, out_dir=out)
    n = figures.count()
    reports = spark.read.text(f"{out}/reports")
    assert reports.where(F.col("value").startswith("vessel ")).count() == n
    funnel = spark.read.parquet(f"{out}/cleaning_funnel")
    kept = funnel.where("stage = 'kept'").agg(F.sum("rows")).first()[0]
    assert kept == figures.agg(F.sum("rows")).first()[0]


def test_summary_report_sections(spark, sf001):
    rows = report_jobs.summary_report(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r["report"].startswith(f"vessel {r['vessel_id']} ")
        assert "null" not in r["report"]


HEADER = "timestamp,soc,voltage,current,gps_lat,gps_lon,gps_speed"


def _file(spark, name, *lines, header=HEADER):
    from wakelog.sources.tables import LOG_LINES_SCHEMA
    return spark.createDataFrame([(1, name, k, line) for k, line in enumerate([header, *lines], 1)], LOG_LINES_SCHEMA)


def _row(day, soc="50"):
    return f"2025-06-{day:02d}T10:00:00,{soc},48,-5,60,20,2"


def test_loading_a_file_again_replaces_it(spark, scratch):
    store = LogStore(spark, f"{scratch}/store")
    store.load(_file(spark, "a.csv", _row(1), _row(2), "soon,50,48,-5,60,20,2"))
    store.load(_file(spark, "b.csv", _row(3)))

    def stored():
        return {(r.source_file, r.line_no, r.ts.day) for r in store.rows().collect()}

    assert stored() == {("a.csv", 2, 1), ("a.csv", 3, 2), ("b.csv", 2, 3)}
    assert [tuple(r) for r in store.unreadable_lines().collect()] == [(1, "a.csv", 4)]
    assert {(r.source_file, r.unreadable_lines) for r in store.files().collect()} == {("a.csv", 1), ("b.csv", 0)}
    # Fewer rows, and on another day.
    store.load(_file(spark, "a.csv", _row(9)))
    assert stored() == {("a.csv", 2, 9), ("b.csv", 2, 3)}
    assert store.unreadable_lines().count() == 0
    # Now rejected, twice: no old rows, one entry.
    for _ in range(2):
        store.load(_file(spark, "a.csv", _row(9, soc="ERR")))
    assert stored() == {("b.csv", 2, 3)}
    assert [(r.source_file, r.reason) for r in store.rejected_files().collect()] == [("a.csv", "non_numeric")]


def test_side_tables_of_files_and_timestamps(spark, sf001, scratch):
    files = J.admit_files(spark, sf001, f"{scratch}/files")
    rejected = spark.read.parquet(f"{scratch}/files/rejected_files")
    assert rejected.count() == files.where("not admitted").count() > 0
    without = {r[0] for r in spark.read.parquet(f"{scratch}/files/vessels_without_usable_files").collect()}
    assert without == {r[0] for r in files.groupBy("vessel_id").agg(F.max("admitted").alias("any"))
                       .where("not any").collect()}
    parsed = J.parse_timestamps(spark, sf001, f"{scratch}/times")
    counted = spark.read.parquet(f"{scratch}/times/unreadable_timestamps").agg(F.sum("unreadable_timestamps")).first()[0]
    assert counted == parsed.where("not ts_ok").count() > 0
