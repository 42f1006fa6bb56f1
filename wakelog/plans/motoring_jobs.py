"""Motoring-profile jobs over the telemetry table.

Each job takes a session and the folder holding the fleet tables and returns a lazy
DataFrame. See ``wakelog.operators.motoring`` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakelog.config import MotoringProfile
from wakelog.operators import motoring as M
from wakelog.sources.tables import read_telemetry

TELEMETRY_COLUMNS = ("vessel_id", "seq", "ts", "soc", "voltage", "current", "gps_lat", "gps_lon",
                     "gps_speed", "source_file")


def _tel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_telemetry(spark, tables_dir)


def filter_gps_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a complete GPS fix that is not at (0, 0)."""
    return M.filter_gps_fix(_tel(spark, tables_dir)).select(*TELEMETRY_COLUMNS)


def filter_electrical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the rows with a fix, those with voltage and current."""
    return M.filter_electrical(M.filter_gps_fix(_tel(spark, tables_dir))).select(*TELEMETRY_COLUMNS)


def _speed(spark, tables_dir, p):
    return M.filter_speed(M.filter_electrical(M.filter_gps_fix(_tel(spark, tables_dir))), p)


def filter_speed(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Rows at or under the motoring speed cap, with speed in knots."""
    return _speed(spark, tables_dir, p).select(
        "vessel_id", "seq", "ts", "voltage", "current", "gps_lat", "gps_lon", "gps_speed", "speed_knots")


def filter_engine_draw(spark: SparkSession, tables_dir: str,
                       p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Rows drawing at least the engine's minimum current."""
    return M.filter_engine_draw(_speed(spark, tables_dir, p), p).select(
        "vessel_id", "seq", "ts", "voltage", "current", "gps_lat", "gps_lon", "speed_knots",
        "current_consumption")


def _motoring(spark, tables_dir, p):
    return M.motoring_rows(_tel(spark, tables_dir), p)


def motoring_power(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """The motoring rows: every cleaning stage passed, power computed."""
    return _motoring(spark, tables_dir, p).select(
        "vessel_id", "seq", "ts", "voltage", "current", "gps_lat", "gps_lon", "speed_knots",
        "current_consumption", "power_watts")


def classify_motion(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Motoring rows split into moving and idle."""
    return M.with_motion(_motoring(spark, tables_dir, p), p).select(
        "vessel_id", "seq", "ts", "speed_knots", "moving")


def motoring_efficiency(spark: SparkSession, tables_dir: str,
                        p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Watts per knot on moving rows and membership of the efficiency subset."""
    return M.with_motion(_motoring(spark, tables_dir, p), p).select(
        "vessel_id", "seq", "ts", "power_watts", "speed_knots", "efficiency", "in_subset")


def _enriched(spark, tables_dir, p):
    return M.enriched(_tel(spark, tables_dir), p)


def motoring_legs(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Geodesic distance from the previous motoring row."""
    return _enriched(spark, tables_dir, p).select("vessel_id", "seq", "ts", "distance_nm")


def sampling_gaps(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Time since the previous motoring row, counted or a large gap."""
    return _enriched(spark, tables_dir, p).select(
        "vessel_id", "seq", "ts", "dt_seconds", "counted", "large_gap")


def cleaning_funnel(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Rows removed by each cleaning stage per vessel, and rows kept."""
    return M.cleaning_funnel(_tel(spark, tables_dir), p)


def motoring_overview(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Motoring rows, period and distance per vessel."""
    return M.motoring_overview(_enriched(spark, tables_dir, p))


def power_stats(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Mean and peak motoring power per vessel."""
    return M.power_stats(_motoring(spark, tables_dir, p))


def moving_stats(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Speed and efficiency over the efficiency subset per vessel."""
    return M.moving_stats(M.with_motion(_motoring(spark, tables_dir, p), p))


def speed_bands(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Efficiency and power in two-knot bands per vessel."""
    return M.speed_bands(M.with_motion(_motoring(spark, tables_dir, p), p), p)


def operation_breakdown(spark: SparkSession, tables_dir: str,
                        p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Idle and moving motoring rows and idle power per vessel."""
    return M.operation_breakdown(M.with_motion(_motoring(spark, tables_dir, p), p), p)


def engine_usage(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Engine time from counted sampling intervals per vessel."""
    return M.engine_usage(_enriched(spark, tables_dir, p))


def energy_estimate(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Energy used and average engine speed per vessel."""
    return M.energy_estimate(_enriched(spark, tables_dir, p), p)


def efficiency_histogram(spark: SparkSession, tables_dir: str,
                         p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """A 50-bin histogram of watts per knot per vessel."""
    return M.efficiency_histogram(M.with_motion(_motoring(spark, tables_dir, p), p), p)


def chart_series(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Points behind the motoring charts."""
    return M.chart_series(M.with_motion(_motoring(spark, tables_dir, p), p))


def efficiency_chart(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """The chart of efficiency over time, at its printed width."""
    return M.efficiency_chart(M.with_motion(_motoring(spark, tables_dir, p), p))


def report_figures(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """All per-vessel motoring report figures in one row."""
    return M.report_figures(_enriched(spark, tables_dir, p), p)
