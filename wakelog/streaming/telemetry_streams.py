"""Streaming forms of the per-vessel telemetry totals.

Telemetry arrives as files in any order and any split into micro-batches. Both jobs keep
their progress in the query's checkpoint and write results through
``wakelog.streaming.store``, so a stop and restart resumes where it left off.

* Quality counts are order-independent sums: a streaming aggregation keyed by vessel whose
  state lives in the checkpoint; each micro-batch upserts the changed vessels' totals.
* Engine and idle hours depend on each row's predecessor, which may arrive later. The state of
  a vessel-day holds its rows' times and engine flags (18 bytes a row), so a late row corrects
  its day without reading telemetry again. Only days that receive rows are touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wakelog.config import MS_TO_KNOTS, AnnotatedProfile
from wakelog.operators import annotated as A
from wakelog.operators.history import CHUNK
from wakelog.sources.tables import TELEMETRY_SCHEMA, clean_readings
from wakelog.streaming import store

US_PER_S = 1_000_000


def telemetry_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Telemetry files under ``source`` (a folder or a glob) read as a stream."""
    reader = spark.readStream.schema(TELEMETRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return clean_readings(reader.parquet(source))


def quality_counts_query(stream: DataFrame, out_dir: str, p: AnnotatedProfile = A.DEFAULT,
                         trigger_available_now: bool = True):
    """Start the streaming quality counts; results go to ``out_dir/counts``."""
    knots = F.col("gps_speed") * F.lit(MS_TO_KNOTS)
    counts = A.row_metrics(stream, p).groupBy("vessel_id").agg(*A.quality_count_columns(p, knots))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, f"{out_dir}/counts", batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_quality_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_latest(spark, f"{out_dir}/counts", ["vessel_id"]).select(
        "vessel_id", "rows", "invalid_voltage", "invalid_current", "invalid_gps", "over_speed",
        "over_power")


# One telemetry row as the engine-hour state keeps it; times in microseconds since 1970.
STATE_ROW = np.dtype([("ts", "<i8"), ("seq", "<i8"), ("on", "?"), ("idle", "?")])
DAY_COUNTS = ("vessel_id long, log_date date, first_ts long, first_on boolean, first_idle boolean, last_ts long, "
              "last_on boolean, last_idle boolean, engine_us long, idle_us long")


def _count_day(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState, max_gap_us: int) -> Iterator[pd.DataFrame]:
    """Merge new rows into a vessel-day's state and count the intervals inside the day."""
    rows = [np.frombuffer(state.get[0], STATE_ROW)] if state.exists else []
    for part in parts:
        new = np.empty(len(part), STATE_ROW)
        for name in STATE_ROW.names:
            new[name] = part[name]
        rows.append(new)
    rows = np.concatenate(rows)
    rows = rows[np.lexsort((rows["seq"], rows["ts"]))]
    copy = (rows["ts"][1:] == rows["ts"][:-1]) & (rows["seq"][1:] == rows["seq"][:-1])
    rows = rows[np.concatenate([[True], ~copy])]
    state.update((rows.tobytes(),))

    gaps = np.diff(rows["ts"])
    counted = (gaps > 0) & (gaps <= max_gap_us)
    lasting = {name: int(gaps[counted & rows[name][1:] & rows[name][:-1]].sum()) for name in ("on", "idle")}
    first, last = rows[0], rows[-1]
    yield pd.DataFrame({
        "vessel_id": [key[0]], "log_date": [dt.date(1970, 1, 1) + dt.timedelta(days=int(key[1]))],
        "first_ts": [first["ts"]], "first_on": [first["on"]], "first_idle": [first["idle"]],
        "last_ts": [last["ts"]], "last_on": [last["on"]], "last_idle": [last["idle"]],
        "engine_us": [lasting["on"]], "idle_us": [lasting["idle"]]})


def engine_hours_query(stream: DataFrame, out_dir: str, p: AnnotatedProfile = A.DEFAULT,
                       trigger_available_now: bool = True):
    """Start the streaming engine and idle hour counts; results go to ``out_dir/days``.

    The state has no timeout: a row may be late by any length of time.
    """
    rows = A.row_metrics(stream, p).select(
        "vessel_id", F.unix_date(F.to_date("ts")).alias("day"),
        F.timestamp_diff("MICROSECOND", _epoch(), F.col("ts")).alias("ts"), "seq",
        F.col("engine_on").alias("on"), F.col("engine_idling").alias("idle"))
    days = rows.groupBy("vessel_id", "day").applyInPandasWithState(
        partial(_count_day, max_gap_us=int(p.max_interval_s * US_PER_S)),
        DAY_COUNTS, "rows binary", "update", GroupStateTimeout.NoTimeout)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, f"{out_dir}/days", batch_id)

    writer = (days.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def read_daily_engine_hours(spark: SparkSession, out_dir: str, p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Engine and idle seconds of each vessel-day, and the vessel's totals after it.

    The interval from a vessel's day to its next one is counted here, from the two rows at its
    ends, and belongs to the later day.
    """
    days = store.read_latest(spark, f"{out_dir}/days", ["vessel_id", CHUNK])
    in_order = Window.partitionBy("vessel_id").orderBy(CHUNK)
    gap = F.col("first_ts") - F.lag("last_ts").over(in_order)
    counted = (gap > 0) & (gap <= int(p.max_interval_s * US_PER_S))

    def seconds(inside: str, kind: str) -> Column:
        across = F.when(counted & F.lag(f"last_{kind}").over(in_order) & F.col(f"first_{kind}"), gap).otherwise(0)
        return (F.col(inside) + across) / F.lit(float(US_PER_S))

    since_epoch = F.make_dt_interval(secs=(F.col("last_ts") / F.lit(US_PER_S).cast("decimal(7,0)")).cast("decimal(18,6)"))
    return (days.select("vessel_id", CHUNK, (_epoch() + since_epoch).alias("last_ts"),
                        seconds("engine_us", "on").alias("engine_seconds"),
                        seconds("idle_us", "idle").alias("idling_seconds"))
            .withColumn("total_engine_seconds", F.sum("engine_seconds").over(in_order))
            .withColumn("total_idling_seconds", F.sum("idling_seconds").over(in_order)))


def read_engine_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Engine and idle totals per vessel."""
    return (read_daily_engine_hours(spark, out_dir).groupBy("vessel_id")
            .agg(F.sum("engine_seconds").alias("engine_seconds"),
                 F.sum("idling_seconds").alias("engine_idling_seconds"))
            .select("vessel_id", "engine_seconds", (F.col("engine_seconds") / 3600.0).alias("engine_hours"),
                    "engine_idling_seconds", (F.col("engine_idling_seconds") / 3600.0).alias("idling_hours")))
