"""Jobs about voyages, batteries and planned routes over the fleet tables.

Each takes a session and the folder holding the tables and returns a DataFrame. See
``wakelog.operators.voyages`` for the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakelog.operators import annotated as A
from wakelog.operators import tracks as T
from wakelog.operators import voyages as V
from wakelog.plans import annotated_jobs
from wakelog.session import materialize, shared_dir
from wakelog.sources.tables import read_table, read_telemetry


def battery_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge drawn and returned, lowest level and full cycles per vessel and day."""
    return V.battery_ledger(read_telemetry(spark, tables_dir), read_table(spark, tables_dir, "vessels"))


def power_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's engine watts as a power of its speed."""
    return V.power_curve(A.row_metrics(read_telemetry(spark, tables_dir)))


def voyage_logbook(spark: SparkSession, tables_dir: str, rules: V.VoyageRules = V.DEFAULT) -> DataFrame:
    """Every voyage of every vessel: when, from where to where, how far, engine hours."""
    telemetry = read_telemetry(spark, tables_dir)
    rows = V.voyage_rows(A.with_increments(A.row_metrics(telemetry), row_count=telemetry.count()), rules)
    # Numbering the voyages uses these rows twice.
    return V.logbook(materialize(rows, "voyage_rows"))


def geodesic_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every planned leg, oceans, poles and far sides of the globe included."""
    return V.leg_distances(read_table(spark, tables_dir, "route_legs")).select("leg_id", "distance_nm")


def passage_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which planned routes a full battery covers, and the highest speed that still does."""
    return V.passage_plan(V.leg_distances(read_table(spark, tables_dir, "route_legs")),
                          annotated_jobs.theoretical_range(spark, tables_dir))


def clean_track(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                rules: T.TrackRules = T.DEFAULT) -> DataFrame:
    """Fixes, false fixes and distance of every vessel and day, false fixes left out.

    Writes the cleaned track, one row per kept fix, under ``out_dir`` (default: a fresh folder
    under the shared checkpoint folder).
    """
    out_dir = out_dir or shared_dir(spark, "clean_track")
    judged = materialize(T.judged_fixes(A.with_validity(read_telemetry(spark, tables_dir)), rules), "judged_fixes")
    (judged.where("kept").drop("kept").repartitionByRange("vessel_id", "ts").sortWithinPartitions("vessel_id", "ts", "seq")
     .write.mode("overwrite").parquet(f"{out_dir}/track"))
    return T.track_days(judged)
