"""Results do not depend on partitioning, input order or the other vessels in the table."""

from __future__ import annotations

import math
import os
import shutil

from pyspark.sql import functions as F

from wakelog.plans import annotated_jobs as AJ
from wakelog.plans import motoring_jobs as MJ
from wakelog.sources.tables import TELEMETRY_SCHEMA


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _same(rows_a, rows_b, key):
    a = {tuple(r[k] for k in key): r.asDict() for r in rows_a}
    b = {tuple(r[k] for k in key): r.asDict() for r in rows_b}
    assert a.keys() == b.keys()
    for k in a:
        for col in a[k]:
            assert _close(a[k][col], b[k][col]), (k, col, a[k][col], b[k][col])


def _tables_with(folder, telemetry_df, source_dir):
    """A table folder holding ``telemetry_df`` as telemetry."""
    os.makedirs(folder, exist_ok=True)
    telemetry_df.write.parquet(f"{folder}/telemetry.parquet")
    for name in ("vessels", "sensor_map"):
        src, dst = f"{source_dir}/{name}.parquet", f"{folder}/{name}.parquet"
        if os.path.isdir(src):
            shutil.copytree(src, dst)
        else:
            shutil.copy(src, dst)
    return folder


def test_independent_of_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = AJ.summary_stats(spark, sf001).collect()
        m_a = MJ.report_figures(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = AJ.summary_stats(spark, sf001).collect()
        m_b = MJ.report_figures(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    _same(a, b, ["vessel_id"])
    _same(m_a, m_b, ["vessel_id"])


def test_independent_of_input_order(spark, sf001, scratch):
    shuffled = (spark.read.schema(TELEMETRY_SCHEMA).parquet(f"{sf001}/telemetry.parquet")
                .orderBy(F.rand(3)).repartition(7))
    folder = _tables_with(f"{scratch}/shuffled", shuffled, sf001)
    _same(AJ.export_processed(spark, sf001).collect(), AJ.export_processed(spark, folder).collect(),
          ["vessel_id", "seq", "ts", "cumulative_distance_nm"])


def test_one_vessel_alone_equals_its_fleet_row(spark, sf001, scratch):
    tel = spark.read.schema(TELEMETRY_SCHEMA).parquet(f"{sf001}/telemetry.parquet")
    vessel = tel.groupBy("vessel_id").count().orderBy(F.desc("count")).first()["vessel_id"]
    folder = _tables_with(f"{scratch}/one", tel.where(F.col("vessel_id") == vessel), sf001)
    fleet = AJ.summary_stats(spark, sf001).where(F.col("vessel_id") == vessel).collect()
    alone = AJ.summary_stats(spark, folder).collect()
    _same(fleet, alone, ["vessel_id"])
    _same(MJ.report_figures(spark, sf001).where(F.col("vessel_id") == vessel).collect(),
          MJ.report_figures(spark, folder).collect(), ["vessel_id"])
