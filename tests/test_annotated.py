"""Annotated profile: every job against its SQL statement, plus properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from wakelog.plans import annotated_jobs as J
from wakelog.plans import annotated_sql as S

JOBS = [
    "flag_validity", "speed_knots", "engine_power", "engine_idling", "engine_efficiency",
    "track_legs", "odometer", "engine_hour_meter", "idle_hour_meter", "order_by_time",
    "export_processed", "quality_counts", "summary_stats", "efficiency_stats",
    "efficiency_curve", "theoretical_range", "fleet_efficiency_curve", "daily_vessel_summary",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(J, name)(spark, sf001), sf001, getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["summary_stats", "quality_counts", "export_processed"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(J, name)(spark, odd), odd, getattr(S, name.upper() + "_SQL"))


def test_meters_never_decrease_and_idle_within_engine(spark, sf0001):
    df = J.export_frame(spark, sf0001)
    from pyspark.sql import Window
    w = Window.partitionBy("vessel_id").orderBy("ts", "seq")
    checked = df.select(
        (F.col("cumulative_distance_nm") - F.lag("cumulative_distance_nm").over(w)).alias("dd"),
        (F.col("engine_seconds") - F.lag("engine_seconds").over(w)).alias("de"),
        (F.col("engine_idling_seconds") <= F.col("engine_seconds") + 1e-9).alias("idle_ok"))
    bad = checked.where((F.col("dd") < -1e-9) | (F.col("de") < -1e-9) | ~F.col("idle_ok")).count()
    assert bad == 0


def test_daily_sums_equal_summary(spark, sf001):
    daily = J.daily_vessel_summary(spark, sf001).groupBy("vessel_id").agg(
        F.sum("distance_nm").alias("d"), F.sum("engine_hours").alias("h"), F.sum("rows").alias("n"))
    summary = J.summary_stats(spark, sf001)
    rows = daily.join(summary, "vessel_id").collect()
    assert rows
    for r in rows:
        assert abs(r["d"] - r["total_distance_nm"]) < 1e-9
        assert abs(r["h"] - r["total_engine_hours"]) < 1e-9
        assert r["n"] == r["data_points"]


def test_export_csv_round_trip(spark, sf0001, scratch):
    out = f"{scratch}/export"
    J.export_processed(spark, sf0001, out)
    text = spark.read.text(out)
    headers = text.where(F.col("value").startswith("vessel_id,seq,ts,soc,")).count()
    files = text.select(F.input_file_name()).distinct().count()
    assert headers == files
    back = spark.read.option("header", True).option("inferSchema", False).csv(out)
    assert back.count() == spark.read.parquet(f"{sf0001}/telemetry.parquet").count()
    assert back.where(F.col("engine_efficiency").isNull()).count() > 0
    assert back.where(F.col("engine_efficiency") == "").count() == 0
    per_file = {}
    for r in back.select(F.input_file_name().alias("f"), "vessel_id", "ts").collect():
        per_file.setdefault(r["f"], []).append((r["vessel_id"], r["ts"]))
    last = {}
    for name in sorted(per_file):
        for vessel, ts in per_file[name]:
            assert last.get(vessel, "") <= ts
            last[vessel] = ts
