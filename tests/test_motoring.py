"""Motoring profile: every job against its SQL statement, plus funnel properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from test_long_geodesic import KNOWN
from wakelog.operators.motoring import with_legs_and_gaps
from wakelog.plans import motoring_jobs as J
from wakelog.plans import motoring_sql as S

JOBS = [
    "filter_gps_fix", "filter_electrical", "filter_speed", "filter_engine_draw", "motoring_power",
    "classify_motion", "motoring_efficiency", "motoring_legs", "sampling_gaps", "cleaning_funnel",
    "motoring_overview", "power_stats", "moving_stats", "speed_bands", "operation_breakdown",
    "engine_usage", "energy_estimate", "efficiency_histogram", "chart_series",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(J, name)(spark, sf001), sf001, getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["cleaning_funnel", "engine_usage", "efficiency_histogram"])
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(J, name)(spark, odd), odd, getattr(S, name.upper() + "_SQL"))


def test_funnel_adds_up(spark, sf001):
    funnel = J.cleaning_funnel(spark, sf001).groupBy("vessel_id").agg(
        F.sum("rows").alias("n"), F.sum(F.when(F.col("stage") == "kept", F.col("rows"))).alias("kept"))
    tel = spark.read.parquet(f"{sf001}/telemetry.parquet").groupBy("vessel_id").count()
    mot = J.motoring_power(spark, sf001).groupBy("vessel_id").count().withColumnRenamed("count", "m")
    rows = funnel.join(tel, "vessel_id").join(mot, "vessel_id", "left").collect()
    for r in rows:
        assert r["n"] == r["count"]
        assert r["kept"] == (r["m"] or 0)


def test_legs_are_exact_at_any_length(spark):
    rows = [(k, n, ts, float(lat), float(lon)) for k, (ends, _) in enumerate(KNOWN)
            for n, (ts, lat, lon) in enumerate((("2024-01-01 10:00:00", *ends[:2]), ("2024-01-03 10:00:00", *ends[2:])))]
    df = spark.createDataFrame(rows, "vessel_id long, seq long, ts string, gps_lat double, gps_lon double")
    legs = with_legs_and_gaps(df.withColumn("ts", F.col("ts").cast("timestamp_ntz")).withColumn("moving", F.lit(True)))
    got = {(r.vessel_id, r.seq): r.distance_nm for r in legs.collect()}
    assert [got[k, 0] for k in range(len(KNOWN))] == [0.0] * len(KNOWN)
    assert [got[k, 1] for k in range(len(KNOWN))] == pytest.approx([nm for _, nm in KNOWN], abs=6e-6)
