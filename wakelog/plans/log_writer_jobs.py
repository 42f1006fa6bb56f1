"""Daily CSV logs of snapshot rows and their retention.

The logs are written partitioned by vessel and day; retention writes a manifest of which days
are past the window, by which readers leave them out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.config import SENSOR_CODES, CaptureConfig
from wakelog.session import shared_dir
from wakelog.sources import sinks
from wakelog.sources.tables import read_telemetry


def write_daily_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the telemetry rows as daily CSV logs per vessel; returns one row per file."""
    out = out_dir or shared_dir(spark, "daily_logs")
    rows = read_telemetry(spark, tables_dir).select("vessel_id", "ts", *SENSOR_CODES)
    return sinks.write_daily_logs(rows, out)


def newest_time(df: DataFrame) -> dt.datetime | None:
    """The greatest ``ts`` of a table: one scalar from a global aggregate."""
    return df.agg(F.max("ts")).first()[0]


def apply_retention(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                    cfg: CaptureConfig | None = None, manifest_dir: str | None = None) -> DataFrame:
    """Expire the daily logs past the retention window as of ``as_of`` (default: the newest
    row in the table).

    The manifest of all days goes to ``manifest_dir`` (default: a fresh folder under the shared
    checkpoint folder) and is returned. ``sinks.live_logs`` reads the logs by it, without the
    expired days.
    """
    return expire_days(read_telemetry(spark, tables_dir).select("vessel_id", "ts"),
                       manifest_dir or shared_dir(spark, "retention"), as_of, cfg)


def expire_days(logs: DataFrame, manifest_dir: str, as_of: dt.datetime | None = None,
                cfg: CaptureConfig | None = None) -> DataFrame:
    """Write and return the manifest of ``logs`` (vessel_id, ts): each day and whether it expired."""
    cfg = cfg or CaptureConfig()
    manifest = sinks.retention(logs, as_of or newest_time(logs), cfg.retention_days)
    manifest.write.mode("overwrite").parquet(manifest_dir)
    return logs.sparkSession.read.parquet(manifest_dir).select("vessel_id", "log_date", "newest_ts", "expired")
