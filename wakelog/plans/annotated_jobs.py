"""Annotated-profile jobs over the telemetry table.

Each job takes a session and the folder holding the fleet tables and returns a lazy
DataFrame; nothing is collected. See ``wakelog.operators.annotated`` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.config import AnnotatedProfile
from wakelog.operators import annotated as A
from wakelog.session import materialize, shared_dir
from wakelog.sources.sinks import write_ordered_csv
from wakelog.sources.tables import read_table, read_telemetry

ROW_KEY = ("vessel_id", "seq", "ts")


def _rows(spark: SparkSession, tables_dir: str, p: AnnotatedProfile) -> DataFrame:
    return A.row_metrics(read_telemetry(spark, tables_dir), p)


def flag_validity(spark: SparkSession, tables_dir: str,
                  p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Voltage, current and GPS validity flags for every telemetry row."""
    return (A.with_validity(read_telemetry(spark, tables_dir), p)
            .select(*ROW_KEY, "valid_voltage", "valid_current", "valid_gps"))


def speed_knots(spark: SparkSession, tables_dir: str,
                p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Speed in knots, null when stopped, backwards or implausibly fast."""
    return A.with_speed_knots(read_telemetry(spark, tables_dir), p).select(*ROW_KEY, "speed_knots")


def engine_power(spark: SparkSession, tables_dir: str,
                 p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Engine on flag, watts and amps per row."""
    return _rows(spark, tables_dir, p).select(*ROW_KEY, "engine_on", "engine_watts", "engine_current")


def engine_idling(spark: SparkSession, tables_dir: str,
                  p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Engine on but drawing only idle current."""
    return _rows(spark, tables_dir, p).select(*ROW_KEY, "engine_idling")


def engine_efficiency(spark: SparkSession, tables_dir: str,
                      p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Watts per knot while the engine drives the boat forward."""
    return _rows(spark, tables_dir, p).select(*ROW_KEY, "engine_efficiency")


def _increments(spark: SparkSession, tables_dir: str, p: AnnotatedProfile) -> DataFrame:
    return A.with_increments(_rows(spark, tables_dir, p), p)


def track_legs(spark: SparkSession, tables_dir: str,
               p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Distance into each valid fix from the vessel's previous valid fix."""
    return _increments(spark, tables_dir, p).select(*ROW_KEY, "distance_nm")


def _annotated(spark: SparkSession, tables_dir: str, p: AnnotatedProfile) -> DataFrame:
    return A.annotate(read_telemetry(spark, tables_dir), p)


def odometer(spark: SparkSession, tables_dir: str,
             p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Running distance per vessel."""
    return _annotated(spark, tables_dir, p).select(*ROW_KEY, "distance_nm", "cumulative_distance_nm")


def engine_hour_meter(spark: SparkSession, tables_dir: str,
                      p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Running engine seconds and hours per vessel."""
    return _annotated(spark, tables_dir, p).select(*ROW_KEY, "engine_seconds", "engine_hours")


def idle_hour_meter(spark: SparkSession, tables_dir: str,
                    p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Running idle seconds and hours per vessel."""
    return _annotated(spark, tables_dir, p).select(
        *ROW_KEY, "engine_idling_seconds", "engine_idling_hours")


def order_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based position of each row among its vessel's rows in (ts, seq) order.

    The position is the rank inside the vessel-day plus the row count of the vessel's
    earlier days, so no task ever holds more than one vessel-day.
    """
    from wakelog.operators.history import running_sums, with_chunk
    rows = with_chunk(read_table(spark, tables_dir, "telemetry").select(*ROW_KEY))
    rows = rows.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sums(rows, ["vessel_id"], ["ts", "seq"], {"_position": "_one"})
    return ranked.select(*ROW_KEY, (F.col("_position") - 1).alias("row_index"))


def export_frame(spark: SparkSession, tables_dir: str,
                 p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """The 21-column annotated table (19 analysis columns plus vessel_id and seq)."""
    return _annotated(spark, tables_dir, p).select(*A.EXPORT_COLUMNS)


def quality_counts(spark: SparkSession, tables_dir: str,
                   p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Per-vessel counts of invalid readings, over-speed and over-power rows."""
    return A.quality_counts(_rows(spark, tables_dir, p), p)


def summary_stats(spark: SparkSession, tables_dir: str,
                  p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """One summary row per vessel of the annotated table."""
    return A.summary_stats(_increments(spark, tables_dir, p))


def efficiency_stats(spark: SparkSession, tables_dir: str,
                     p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Count, mean, min and max of engine efficiency per vessel."""
    return A.efficiency_stats(_rows(spark, tables_dir, p))


def efficiency_curve(spark: SparkSession, tables_dir: str,
                     p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Efficiency, power and voltage per vessel and one-knot speed bin."""
    return A.efficiency_curve(_rows(spark, tables_dir, p), p)


def theoretical_range(spark: SparkSession, tables_dir: str,
                      p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Range on a full battery per vessel and speed bin."""
    return A.theoretical_range(A.efficiency_curve(_rows(spark, tables_dir, p), p), p)


def fleet_efficiency_curve(spark: SparkSession, tables_dir: str,
                           p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """The speed/efficiency/range curve pooled over the fleet."""
    return A.fleet_efficiency_curve(_rows(spark, tables_dir, p), p)


def daily_vessel_summary(spark: SparkSession, tables_dir: str,
                         p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Per vessel and day: distance, hours, rows, top speed and mean power."""
    return A.daily_summary(_increments(spark, tables_dir, p))


def export_processed(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Write the annotated table as CSV with a header, and return it.

    The files go to ``out_dir`` (default: a fresh folder under the shared checkpoint folder),
    each vessel's rows in (ts, seq) order and missing values as empty fields.
    """
    rows = materialize(_annotated(spark, tables_dir, p).select(*A.EXPORT_COLUMNS, A.POSITION), "annotated")
    write_ordered_csv(rows, out_dir or shared_dir(spark, "export_processed"), A.EXPORT_COLUMNS, (A.POSITION,))
    return rows.drop(A.POSITION)


def fleet_summary(spark: SparkSession, tables_dir: str,
                  p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Registry details of every vessel with its annotated distance, hours and points."""
    from wakelog.operators.fleet import fleet_summary as build
    return build(read_table(spark, tables_dir, "vessels"), summary_stats(spark, tables_dir, p))


def port_summary(spark: SparkSession, tables_dir: str,
                 p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Fleet totals per home port."""
    from wakelog.operators.fleet import port_summary as build
    return build(fleet_summary(spark, tables_dir, p))
