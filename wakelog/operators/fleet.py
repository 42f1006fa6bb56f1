"""Fleet registry joined with the annotated per-vessel summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fleet_summary(vessels: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per registered vessel with its distance, hours and point count (0 when it
    has no telemetry). Telemetry of unregistered vessels is left out."""
    s = summary.select("vessel_id", "total_distance_nm", "total_engine_hours", "total_idling_hours",
                       "data_points")
    name = F.regexp_replace(F.col("vessel_name"), r"(?U)^\s+|\s+$", "")
    return (vessels.join(s, "vessel_id", "left")
            .select("vessel_id", name.alias("vessel_name"), "home_port", "system_voltage",
                    F.coalesce("total_distance_nm", F.lit(0.0)).alias("total_distance_nm"),
                    F.coalesce("total_engine_hours", F.lit(0.0)).alias("total_engine_hours"),
                    F.coalesce("total_idling_hours", F.lit(0.0)).alias("total_idling_hours"),
                    F.coalesce("data_points", F.lit(0).cast("long")).alias("data_points")))


def port_summary(fleet: DataFrame) -> DataFrame:
    """Totals per home port (null ports form one group)."""
    return fleet.groupBy("home_port").agg(
        F.count(F.lit(1)).alias("vessels"),
        F.count_if(F.col("data_points") > 0).alias("active_vessels"),
        F.sum("total_distance_nm").alias("total_distance_nm"),
        F.sum("total_engine_hours").alias("total_engine_hours"))
