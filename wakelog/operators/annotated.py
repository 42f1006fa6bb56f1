"""The annotated analysis profile.

Every telemetry row is kept. Bad readings are flagged rather than dropped, and each row
gains speed in knots, engine power, an idling flag and watts per knot. Over each vessel's
history in ``(ts, seq)`` order the profile adds track legs between valid GPS fixes, an
odometer, and engine and idle hour meters.

Row-level columns are plain projections. The sequential columns come from one window pass
per vessel-day (see ``wakelog.operators.history``); running totals add a second window
over the same partitioning. Per-vessel aggregates sum the per-row increments instead of
reading the last running total, so they never need the running totals at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelog.config import MS_TO_KNOTS, AnnotatedProfile
from wakelog.functions.geodesy import with_geodesic_nm
from wakelog.operators.history import (CHUNK, carry_over, chunk_ends, chunk_window, previous_value,
                                      running_sums, spread_chunks, with_chunk)

DEFAULT = AnnotatedProfile()
ORDER = ("ts", "seq")
KEY = ("vessel_id",)
US_PER_S = 1_000_000
# Vincenty iterations for track legs. Legs over max_leg_nm count as 0, and on a leg of
# 0.1 nm the longitude fixpoint starts within about 1e-7 rad and gains a factor of about
# the flattening (1/298) per iteration: three leave micrometres, and longer legs are still
# far beyond the cap.
SHORT_LEG_ITERATIONS = 3
# Position of a row inside its vessel-day, fixed by the pass that computes the increments so
# that later passes order copies of a row exactly as that pass did.
POSITION = "_position"


def with_validity(df: DataFrame, p: AnnotatedProfile = DEFAULT) -> DataFrame:
    """Add ``valid_voltage``, ``valid_current`` and ``valid_gps``; never null.

    Bounds are inclusive. A fix is valid when both coordinates are present, neither is 0,
    and both lie on the globe. Readings must already have NaN turned into null.
    """
    lat, lon = F.col("gps_lat"), F.col("gps_lon")
    return (df
            .withColumn("valid_voltage",
                        F.coalesce(F.col("voltage").between(p.min_voltage, p.max_voltage), F.lit(False)))
            .withColumn("valid_current",
                        F.coalesce(F.col("current").between(p.min_current, p.max_current), F.lit(False)))
            .withColumn("valid_gps",
                        F.coalesce((lat != 0) & (lon != 0) & lat.between(-90.0, 90.0)
                                   & lon.between(-180.0, 180.0), F.lit(False))))


def with_speed_knots(df: DataFrame, p: AnnotatedProfile = DEFAULT) -> DataFrame:
    """Speed in knots when moving forward and plausible, else null."""
    knots = F.col("gps_speed") * F.lit(MS_TO_KNOTS)
    return df.withColumn(
        "speed_knots",
        F.when((F.col("gps_speed") > 0) & (knots <= p.max_speed_knots), knots))


def with_engine(df: DataFrame, p: AnnotatedProfile = DEFAULT) -> DataFrame:
    """Add ``engine_on``, ``engine_watts``, ``engine_current``, ``engine_idling`` and
    ``engine_efficiency``; needs the validity flags and ``speed_knots``.

    An implausible draw (over ``max_power_w``) keeps ``engine_on`` but zeroes the power.
    """
    current = F.col("current")
    on = F.col("valid_voltage") & F.col("valid_current") & (current < 0)
    watts = F.abs(F.col("voltage") * current)
    plausible = on & (watts <= p.max_power_w)
    df = (df
          .withColumn("engine_on", on)
          .withColumn("over_power", on & (watts > p.max_power_w))
          .withColumn("engine_watts", F.when(plausible, watts).otherwise(F.lit(0.0)))
          .withColumn("engine_current", F.when(plausible, -current).otherwise(F.lit(0.0)))
          .withColumn("engine_idling", F.col("engine_on") & (current >= p.idle_current_a)))
    driving = ((F.col("engine_watts") > 0) & ~F.col("engine_idling")
               & F.coalesce(F.col("speed_knots") > 0, F.lit(False)))
    return df.withColumn("engine_efficiency",
                         F.when(driving, F.col("engine_watts") / F.col("speed_knots")))


def row_metrics(df: DataFrame, p: AnnotatedProfile = DEFAULT) -> DataFrame:
    """All row-level columns of the profile."""
    return with_engine(with_speed_knots(with_validity(df, p), p), p)


def _previous_row() -> Column:
    return F.struct(F.col("ts").alias("ts"), F.col("engine_on").alias("on"), F.col("engine_idling").alias("idle"))


def _fix() -> Column:
    return F.struct(F.col("gps_lat").alias("lat"), F.col("gps_lon").alias("lon"))


CARRIED = ("_carried_row", "_carried_fix")


def day_ends(rows: DataFrame, order: Sequence[str] = ORDER) -> DataFrame:
    """What later days need to know of each vessel-day: its last row and its last valid fix."""
    return chunk_ends(with_chunk(rows), KEY, list(order), {
        "_carried_row": (_previous_row(), None), "_carried_fix": (_fix(), F.col("valid_gps"))})


def with_increments(rows: DataFrame, p: AnnotatedProfile = DEFAULT,
                    order: Sequence[str] = ORDER, ends: DataFrame | None = None,
                    row_count: int | None = None) -> DataFrame:
    """Add the per-row increments of the sequential meters.

    ``distance_nm``: geodesic leg from the vessel's previous valid fix, 0 on rows without a
    valid fix, on the first fix and when the leg exceeds ``max_leg_nm``.
    ``engine_us`` / ``idle_us``: microseconds from the row directly before, when both rows
    are on (and idling) and ``0 < dt <= max_interval_s``; otherwise 0.
    Needs ``row_metrics``; adds the chunk column ``log_date`` and the in-day position.
    ``rows`` may be only some days of a history, if ``ends`` gives the ``day_ends`` of all.
    With ``row_count``, about how many rows there are, no task gets more of them as a fleet grows.
    """
    order = list(order)
    rows = with_chunk(rows)
    prev_row, fix = _previous_row(), _fix()
    carried = carry_over(day_ends(rows, order) if ends is None else ends, KEY, CARRIED)
    if row_count is not None:
        rows = spread_chunks(rows, KEY, row_count)
    rows = rows.join(carried, [*KEY, CHUNK], "left")
    rows = (rows
            .withColumn(POSITION, F.row_number().over(chunk_window(KEY, order)))
            .withColumn("_prev", previous_value(prev_row, "_carried_row", KEY, order))
            .withColumn("_pfix", previous_value(fix, "_carried_fix", KEY, order,
                                                cond=F.col("valid_gps")))
            .withColumn("_plat", F.col("_pfix.lat"))
            .withColumn("_plon", F.col("_pfix.lon")))
    rows = with_geodesic_nm(rows, "_plat", "_plon", "gps_lat", "gps_lon", "_leg",
                            iterations=SHORT_LEG_ITERATIONS)
    dt_us = F.timestamp_diff("MICROSECOND", F.col("_prev.ts"), F.col("ts"))
    in_gap = (dt_us > 0) & (dt_us <= int(p.max_interval_s * US_PER_S))
    both_on = F.col("engine_on") & F.coalesce(F.col("_prev.on"), F.lit(False))
    both_idle = (both_on & F.col("engine_idling")
                 & F.coalesce(F.col("_prev.idle"), F.lit(False)))
    rows = (rows
            .withColumn("distance_nm",
                        F.when(F.col("valid_gps") & F.col("_leg").isNotNull()
                               & (F.col("_leg") <= p.max_leg_nm), F.col("_leg"))
                         .otherwise(F.lit(0.0)))
            .withColumn("engine_us", F.when(both_on & in_gap, dt_us).otherwise(F.lit(0).cast("long")))
            .withColumn("idle_us", F.when(both_idle & in_gap, dt_us).otherwise(F.lit(0).cast("long"))))
    return rows.drop("_carried_row", "_carried_fix", "_prev", "_pfix", "_plat", "_plon", "_leg")


def with_meters(incr: DataFrame) -> DataFrame:
    """Add the running odometer and hour meters over each vessel's whole history.

    Runs in the order ``with_increments`` fixed, so repeated rows get their increments in
    the same order they were computed.
    """
    df = running_sums(incr, KEY, [POSITION], {
        "cumulative_distance_nm": "distance_nm",
        "_engine_us_total": "engine_us",
        "_idle_us_total": "idle_us",
    })
    return (df
            .withColumn("engine_seconds", F.col("_engine_us_total") / F.lit(float(US_PER_S)))
            .withColumn("engine_hours", F.col("engine_seconds") / F.lit(3600.0))
            .withColumn("engine_idling_seconds", F.col("_idle_us_total") / F.lit(float(US_PER_S)))
            .withColumn("engine_idling_hours", F.col("engine_idling_seconds") / F.lit(3600.0))
            .drop("_engine_us_total", "_idle_us_total"))


EXPORT_COLUMNS = (
    "vessel_id", "seq", "ts", "soc", "voltage", "current", "gps_lat", "gps_lon", "gps_speed",
    "source_file", "distance_nm", "cumulative_distance_nm", "speed_knots", "engine_watts",
    "engine_current", "engine_idling", "engine_seconds", "engine_hours",
    "engine_idling_seconds", "engine_idling_hours", "engine_efficiency",
)


def annotate(telemetry: DataFrame, p: AnnotatedProfile = DEFAULT,
             order: Sequence[str] = ORDER) -> DataFrame:
    """The full annotated table: row metrics, legs, odometer and hour meters."""
    return with_meters(with_increments(row_metrics(telemetry, p), p, order))


def quality_counts(rows: DataFrame, p: AnnotatedProfile = DEFAULT) -> DataFrame:
    """Per vessel: rows and independent counts of each kind of bad reading.

    ``rows`` needs ``row_metrics``. Pure aggregation with map-side combine.
    """
    knots = F.col("gps_speed") * F.lit(MS_TO_KNOTS)
    return rows.groupBy("vessel_id").agg(*quality_count_columns(p, knots))


def quality_count_columns(p: AnnotatedProfile, knots):
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("valid_voltage")).alias("invalid_voltage"),
        F.count_if(~F.col("valid_current")).alias("invalid_current"),
        F.count_if(~F.col("valid_gps")).alias("invalid_gps"),
        F.count_if((F.col("gps_speed") > 0) & (knots > p.max_speed_knots)).alias("over_speed"),
        F.count_if(F.col("over_power")).alias("over_power"),
    ]


def summary_stats(incr: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One summary row per vessel from rows carrying increments (``with_increments``)."""
    positive = F.when(F.col("engine_watts") > 0, F.col("engine_watts"))
    return incr.groupBy("vessel_id", *extra_keys).agg(
        F.sum("distance_nm").alias("total_distance_nm"),
        (F.sum("engine_us") / F.lit(US_PER_S * 3600.0)).alias("total_engine_hours"),
        (F.sum("idle_us") / F.lit(US_PER_S * 3600.0)).alias("total_idling_hours"),
        F.avg("engine_efficiency").alias("avg_engine_efficiency"),
        F.max("speed_knots").alias("max_speed_knots"),
        F.avg(positive).alias("avg_engine_power"),
        F.max(positive).alias("max_engine_power"),
        F.count(F.lit(1)).alias("data_points"),
        F.count_if(F.col("valid_gps")).alias("valid_gps_points"),
        F.count("engine_efficiency").alias("efficiency_data_points"),
    )


def daily_summary(incr: DataFrame) -> DataFrame:
    """Per vessel and calendar day; legs and meter increments belong to their end row."""
    positive = F.when(F.col("engine_watts") > 0, F.col("engine_watts"))
    return incr.groupBy("vessel_id", CHUNK).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("distance_nm").alias("distance_nm"),
        (F.sum("engine_us") / F.lit(US_PER_S * 3600.0)).alias("engine_hours"),
        (F.sum("idle_us") / F.lit(US_PER_S * 3600.0)).alias("idling_hours"),
        F.max("speed_knots").alias("max_speed_knots"),
        F.avg(positive).alias("avg_engine_power"),
    )


def efficiency_stats(rows: DataFrame) -> DataFrame:
    """Count, mean, min and max of engine efficiency per vessel."""
    return rows.groupBy("vessel_id").agg(
        F.count("engine_efficiency").alias("efficiency_rows"),
        F.avg("engine_efficiency").alias("efficiency_mean"),
        F.min("engine_efficiency").alias("efficiency_min"),
        F.max("engine_efficiency").alias("efficiency_max"),
    )


def _speed_bin(rows: DataFrame) -> DataFrame:
    """Rows with an efficiency, binned by one knot: bin b holds speeds in (b, b+1]."""
    return (rows.where(F.col("engine_efficiency").isNotNull())
            .withColumn("speed_bin", (F.ceil("speed_knots") - 1).cast("int")))


def _range_label(b):
    return F.concat(b.cast("double").cast("string"), F.lit("-"),
                    (b + 1).cast("double").cast("string"))


def _range_nm(p: AnnotatedProfile):
    return (F.lit(p.battery_ah) * F.col("voltage_mean") / F.col("power_mean")
            * (F.col("speed_bin") + F.lit(0.5)))


def efficiency_curve(rows: DataFrame, p: AnnotatedProfile = DEFAULT) -> DataFrame:
    """Per vessel and speed bin with at least ``min_bin_rows`` rows."""
    return (_speed_bin(rows)
            .groupBy("vessel_id", "speed_bin")
            .agg(F.avg("engine_efficiency").alias("efficiency_mean"),
                 F.stddev_samp("engine_efficiency").alias("efficiency_std"),
                 F.count(F.lit(1)).alias("rows"),
                 F.avg("engine_watts").alias("power_mean"),
                 F.avg("voltage").alias("voltage_mean"))
            .where(F.col("rows") >= p.min_bin_rows)
            .select("vessel_id", "speed_bin", _range_label(F.col("speed_bin")).alias("speed_range"),
                    "efficiency_mean", "efficiency_std", "rows", "power_mean", "voltage_mean"))


def theoretical_range(curve: DataFrame, p: AnnotatedProfile = DEFAULT) -> DataFrame:
    """Range on a full battery at each bin's centre speed, from ``efficiency_curve``."""
    return curve.select("vessel_id", "speed_bin", "speed_range",
                        (F.col("speed_bin") + F.lit(0.5)).alias("bin_center"),
                        _range_nm(p).alias("range_nm"))


def fleet_efficiency_curve(rows: DataFrame, p: AnnotatedProfile = DEFAULT) -> DataFrame:
    """The curve pooled over all vessels' rows, with the number of contributing vessels."""
    return (_speed_bin(rows)
            .groupBy("speed_bin")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("vessel_id").alias("vessels"),
                 F.avg("engine_efficiency").alias("efficiency_mean"),
                 F.stddev_samp("engine_efficiency").alias("efficiency_std"),
                 F.avg("engine_watts").alias("power_mean"),
                 F.avg("voltage").alias("voltage_mean"))
            .where(F.col("rows") >= p.min_bin_rows)
            .select("speed_bin", _range_label(F.col("speed_bin")).alias("speed_range"), "rows",
                    "vessels", "efficiency_mean", "efficiency_std", "power_mean",
                    "voltage_mean", _range_nm(p).alias("range_nm")))
