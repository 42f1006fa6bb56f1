"""Streams equal their batch forms across micro-batch splits and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duckdb_frame
from wakelog.plans import annotated_jobs as AJ
from wakelog.plans import annotated_sql as AS
from wakelog.sources.tables import TELEMETRY_SCHEMA
from wakelog.streaming import telemetry_streams as T


def _split_files(spark, tables_dir, folder, parts):
    """Write the telemetry table shuffled into ``parts`` files, returned in write order."""
    df = spark.read.schema(TELEMETRY_SCHEMA).parquet(f"{tables_dir}/telemetry.parquet")
    staged = f"{folder}/staged"
    df.withColumn("_part", (F.rand(7) * parts).cast("int")).repartition(parts, "_part") \
        .drop("_part").write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _run_in_two_goes(spark, files, folder, start):
    """Feed half the files, stop, add the rest and restart from the same checkpoint."""
    src = f"{folder}/src"
    os.makedirs(src)
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        os.link(f, f"{src}/part-{i:03d}.parquet")
    start(T.telemetry_stream(spark, src, max_files_per_trigger=1)).awaitTermination()
    for i, f in enumerate(files[half:], start=half):
        os.link(f, f"{src}/part-{i:03d}.parquet")
    start(T.telemetry_stream(spark, src, max_files_per_trigger=1)).awaitTermination()


def _as_dict(rows, key):
    return {r[key]: r.asDict() for r in rows}


def test_stream_quality_counts_equal_batch(spark, sf001, scratch):
    files = _split_files(spark, sf001, scratch, 6)
    out = f"{scratch}/out"
    _run_in_two_goes(spark, files, scratch, lambda s: T.quality_counts_query(s, out))
    got = _as_dict(T.read_quality_counts(spark, out).collect(), "vessel_id")
    want = _as_dict(AJ.quality_counts(spark, sf001).collect(), "vessel_id")
    assert got == want


def test_stream_engine_hours_equal_batch(spark, sf001, scratch):
    files = _split_files(spark, sf001, scratch, 5)
    out = f"{scratch}/out"
    _run_in_two_goes(spark, files, scratch, lambda s: T.engine_hours_query(s, out))
    got = _as_dict(T.read_engine_hours(spark, out).collect(), "vessel_id")
    want = duckdb_frame(sf001, f"""
        SELECT vessel_id, max(engine_seconds) AS e, max(engine_idling_seconds) AS i
        FROM ({AS.ANNOTATED}) a GROUP BY vessel_id""")
    assert_same(T.read_daily_engine_hours(spark, out), sf001, AS.DAILY_ENGINE_HOURS_SQL, abs_tol=1e-6)
    assert set(got) == set(want["vessel_id"])
    for r in want.itertuples():
        assert got[r.vessel_id]["engine_seconds"] == pytest.approx(r.e, abs=1e-6)
        assert got[r.vessel_id]["engine_idling_seconds"] == pytest.approx(r.i, abs=1e-6)
