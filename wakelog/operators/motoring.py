"""The motoring analysis profile.

Rows that are not engine operation are dropped by five cleaning stages, in this order: no
GPS fix, no electrical reading, over the speed cap, not drawing engine current, over the
power cap. What survives are the vessel's *motoring rows*; every figure of the motoring
report is computed over them. Legs and sampling intervals are taken between consecutive
motoring rows, so they span the dropped rows.

The stages are narrow filters and projections that Catalyst pushes into the scan where it
can. Legs and intervals come from one window pass per vessel-day
(``wakelog.operators.history``); the report figures are single aggregates per vessel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakelog.config import MS_TO_KNOTS, SPEED_BANDS, MotoringProfile
from wakelog.functions.geodesy import with_geodesic_nm
from wakelog.functions.long_geodesic import geodesic_nm
from wakelog.operators.history import CHUNK, carry_in, previous_value, with_chunk

DEFAULT = MotoringProfile()
ORDER = ("ts", "seq")
KEY = ("vessel_id",)
US_PER_S = 1_000_000
# Beyond this length the column expressions' fixed number of iterations may not settle.
FAR_LEG_NM = 3000.0

STAGES = ("gps", "electrical", "speed", "charging", "low_draw", "power", "kept")


def has_gps_fix():
    """A complete fix (position and speed) that is not the (0, 0) placeholder."""
    lat, lon = F.col("gps_lat"), F.col("gps_lon")
    return (lat.isNotNull() & lon.isNotNull() & F.col("gps_speed").isNotNull()
            & ~((lat == 0) & (lon == 0)))


def filter_gps_fix(df: DataFrame) -> DataFrame:
    return df.where(has_gps_fix())


def filter_electrical(df: DataFrame) -> DataFrame:
    return df.where(F.col("voltage").isNotNull() & F.col("current").isNotNull())


def filter_speed(df: DataFrame, p: MotoringProfile = DEFAULT) -> DataFrame:
    return (df.withColumn("speed_knots", F.col("gps_speed") * F.lit(MS_TO_KNOTS))
            .where(F.col("speed_knots") <= p.max_speed_knots))


def filter_engine_draw(df: DataFrame, p: MotoringProfile = DEFAULT) -> DataFrame:
    return (df.where(F.col("current") <= -p.min_draw_a)
            .withColumn("current_consumption", -F.col("current")))


def motoring_power(df: DataFrame, p: MotoringProfile = DEFAULT) -> DataFrame:
    return (df.withColumn("power_watts", F.col("voltage") * F.col("current_consumption"))
            .where(F.col("power_watts") <= p.max_power_w))


def motoring_rows(telemetry: DataFrame, p: MotoringProfile = DEFAULT) -> DataFrame:
    """All five cleaning stages; ``telemetry`` must have NaN readings as null."""
    return motoring_power(filter_engine_draw(filter_speed(
        filter_electrical(filter_gps_fix(telemetry)), p), p), p)


def with_motion(rows: DataFrame, p: MotoringProfile = DEFAULT) -> DataFrame:
    """Add ``moving``, ``efficiency`` (W/kn on moving rows) and ``in_subset``."""
    moving = F.col("speed_knots") >= p.moving_knots
    return (rows.withColumn("moving", moving)
            .withColumn("efficiency", F.when(moving, F.col("power_watts") / F.col("speed_knots")))
            .withColumn("in_subset", moving & F.coalesce(
                F.col("efficiency") <= p.max_efficiency, F.lit(False))))


def with_legs_and_gaps(rows: DataFrame, p: MotoringProfile = DEFAULT,
                       order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``distance_nm``, ``dt_seconds``, ``counted`` and ``large_gap``.

    Both look back to the vessel's previous motoring row, whichever day it is on.
    """
    order = list(order)
    rows = with_chunk(rows)
    prev = F.struct(F.col("ts").alias("ts"), F.col("gps_lat").alias("lat"),
                    F.col("gps_lon").alias("lon"))
    carried = carry_in(rows, KEY, order, {"_carried": (prev, None)})
    rows = (rows.join(carried, [*KEY, CHUNK], "left")
            .withColumn("_prev", previous_value(prev, "_carried", KEY, order))
            .withColumn("_plat", F.col("_prev.lat"))
            .withColumn("_plon", F.col("_prev.lon")))
    rows = with_geodesic_nm(rows, "_plat", "_plon", "gps_lat", "gps_lon", "_near_leg")
    # Only far legs carry positions to the exact method, so the others cost it nothing.
    far = F.col("_near_leg") > FAR_LEG_NM
    ends = [F.when(far, F.col(c)) for c in ("_plat", "_plon", "gps_lat", "gps_lon")]
    rows = rows.withColumn("_leg", F.coalesce(geodesic_nm(*ends), "_near_leg")).drop("_near_leg")
    dt_us = F.timestamp_diff("MICROSECOND", F.col("_prev.ts"), F.col("ts"))
    max_gap_us = int(p.max_gap_s * US_PER_S)
    return (rows
            .withColumn("distance_nm", F.coalesce(F.col("_leg") * F.lit(p.distance_scale), F.lit(0.0)))
            .withColumn("dt_seconds", dt_us / F.lit(float(US_PER_S)))
            .withColumn("counted", F.coalesce(dt_us <= max_gap_us, F.lit(False)))
            .withColumn("large_gap", F.coalesce(dt_us > max_gap_us, F.lit(False)))
            .drop("_carried", "_prev", "_plat", "_plon", "_leg"))


def enriched(telemetry: DataFrame, p: MotoringProfile = DEFAULT,
             order: Sequence[str] = ORDER) -> DataFrame:
    """Motoring rows with motion, efficiency, legs and sampling intervals."""
    return with_legs_and_gaps(with_motion(motoring_rows(telemetry, p), p), p, order)


def stage_of(p: MotoringProfile = DEFAULT):
    """The first cleaning stage a telemetry row fails, or ``kept``."""
    knots = F.col("gps_speed") * F.lit(MS_TO_KNOTS)
    cur = F.col("current")
    return (F.when(~has_gps_fix(), F.lit("gps"))
            .when(F.col("voltage").isNull() | cur.isNull(), F.lit("electrical"))
            .when(~(knots <= p.max_speed_knots), F.lit("speed"))
            .when(cur >= 0, F.lit("charging"))
            .when(cur > -p.min_draw_a, F.lit("low_draw"))
            .when(~(F.col("voltage") * -cur <= p.max_power_w), F.lit("power"))
            .otherwise(F.lit("kept")))


def cleaning_funnel(telemetry: DataFrame, p: MotoringProfile = DEFAULT) -> DataFrame:
    """Per vessel and stage, rows removed (or kept), with zero counts present.

    One aggregate per vessel with a conditional count per stage, then an unpivot to one
    row per stage, so every stage appears even when no row reached it.
    """
    staged = telemetry.select("vessel_id", stage_of(p).alias("stage"))
    wide = staged.groupBy("vessel_id").agg(
        *[F.count_if(F.col("stage") == s).alias(s) for s in STAGES])
    long = wide.unpivot("vessel_id", list(STAGES), "stage", "rows")
    order = F.create_map(*[x for i, s in enumerate(STAGES) for x in (F.lit(s), F.lit(i + 1))])
    return long.select("vessel_id", "stage", order[F.col("stage")].cast("int").alias("stage_order"),
                       "rows")


def motoring_overview(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vessel_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("distance_nm").alias("total_distance_nm"))


def power_stats(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("vessel_id")
            .agg(F.avg("power_watts").alias("mean_power_w"), F.max("power_watts").alias("max_power_w"))
            .withColumn("mean_power_kw", F.col("mean_power_w") / 1000.0)
            .withColumn("max_power_kw", F.col("max_power_w") / 1000.0))


def moving_stats(rows: DataFrame) -> DataFrame:
    sub = F.col("in_subset")
    return rows.groupBy("vessel_id").agg(
        F.count_if(sub).alias("subset_rows"),
        F.avg(F.when(sub, F.col("speed_knots"))).alias("mean_speed_knots"),
        F.max(F.when(sub, F.col("speed_knots"))).alias("max_speed_knots"),
        F.avg(F.when(sub, F.col("efficiency"))).alias("mean_efficiency"))


def speed_bands(rows: DataFrame, p: MotoringProfile = DEFAULT) -> DataFrame:
    band_order = F.floor(F.col("speed_knots") / F.lit(p.band_width_knots)).cast("int")
    name = F.lit(None).cast("string")
    for order, label, _lo, _hi in reversed(SPEED_BANDS):
        name = F.when(F.col("band_order") == order, F.lit(label)).otherwise(name)
    return (rows.where(F.col("in_subset"))
            .withColumn("band_order", band_order)
            .where(F.col("band_order").between(0, len(SPEED_BANDS) - 1))
            .groupBy("vessel_id", "band_order")
            .agg(F.avg("efficiency").alias("mean_efficiency"),
                 F.avg("power_watts").alias("mean_power_w"),
                 F.count(F.lit(1)).alias("rows"))
            .select("vessel_id", name.alias("band"), "band_order", "mean_efficiency",
                    "mean_power_w", "rows"))


def operation_breakdown(rows: DataFrame, p: MotoringProfile = DEFAULT) -> DataFrame:
    idle = ~F.col("moving")
    return (rows.groupBy("vessel_id")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(idle).alias("idle_rows"),
                 F.count_if(F.col("moving")).alias("moving_rows"),
                 F.avg(F.when(idle, F.col("power_watts"))).alias("mean_idle_power_w"))
            .withColumn("idle_amps", F.col("mean_idle_power_w") / F.lit(p.nominal_voltage)))


def engine_usage(rows: DataFrame) -> DataFrame:
    counted = F.col("counted")
    return (rows.groupBy("vessel_id")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.coalesce(F.sum(F.when(counted, F.col("dt_seconds"))), F.lit(0.0)).alias("engine_seconds"),
                 F.count_if(F.col("large_gap")).alias("large_gaps"),
                 F.avg(F.when(counted, F.col("dt_seconds"))).alias("mean_interval_s"),
                 F.coalesce(F.sum(F.when(counted, F.col("distance_nm"))), F.lit(0.0))
                  .alias("counted_distance_nm"))
            .where(F.col("_n") >= 2)
            .select("vessel_id", "engine_seconds", (F.col("engine_seconds") / 3600.0).alias("engine_hours"),
                    "large_gaps", "mean_interval_s", "counted_distance_nm"))


def report_figures(rows: DataFrame, p: MotoringProfile = DEFAULT) -> DataFrame:
    """Every per-vessel figure of the motoring report in one aggregate.

    ``engine_hours`` and ``large_gaps`` (and what depends on them) are null for vessels
    with fewer than two motoring rows.
    """
    sub, moving, counted = F.col("in_subset"), F.col("moving"), F.col("counted")
    agg = rows.groupBy("vessel_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("distance_nm").alias("total_distance_nm"),
        F.avg("power_watts").alias("mean_power_w"),
        F.max("power_watts").alias("max_power_w"),
        F.count_if(sub).alias("subset_rows"),
        F.avg(F.when(sub, F.col("speed_knots"))).alias("mean_speed_knots"),
        F.max(F.when(sub, F.col("speed_knots"))).alias("max_speed_knots"),
        F.avg(F.when(sub, F.col("efficiency"))).alias("mean_efficiency"),
        F.count_if(~moving).alias("idle_rows"),
        F.count_if(moving).alias("moving_rows"),
        F.avg(F.when(~moving, F.col("power_watts"))).alias("mean_idle_power_w"),
        F.coalesce(F.sum(F.when(counted, F.col("dt_seconds"))), F.lit(0.0)).alias("_engine_s"),
        F.count_if(F.col("large_gap")).alias("_large_gaps"),
        F.avg(F.when(counted, F.col("dt_seconds"))).alias("mean_interval_s"),
        F.coalesce(F.sum(F.when(counted, F.col("distance_nm"))), F.lit(0.0)).alias("counted_distance_nm"),
    )
    two = F.col("rows") >= 2
    hours = F.when(two, F.col("_engine_s") / 3600.0)
    return (agg
            .withColumn("engine_hours", hours)
            .withColumn("large_gaps", F.when(two, F.col("_large_gaps")))
            .withColumn("energy_kwh", F.when(F.col("engine_hours") > 0,
                                             F.col("mean_power_w") * F.col("engine_hours") / 1000.0))
            .withColumn("engine_speed_knots",
                        F.when((F.col("engine_hours") > 0) & (F.col("total_distance_nm") > 0),
                               F.col("total_distance_nm") / F.col("engine_hours")))
            .withColumn("idle_amps", F.col("mean_idle_power_w") / F.lit(p.nominal_voltage))
            .drop("_engine_s", "_large_gaps"))


MOTORING_RUN_COLUMNS = (
    "vessel_id", "rows", "first_ts", "last_ts", "total_distance_nm", "mean_power_w", "max_power_w",
    "subset_rows", "mean_speed_knots", "max_speed_knots", "mean_efficiency", "idle_rows",
    "moving_rows", "mean_idle_power_w", "engine_hours", "large_gaps", "energy_kwh",
)


def energy_estimate(rows: DataFrame, p: MotoringProfile = DEFAULT) -> DataFrame:
    figures = report_figures(rows, p)
    return (figures.where(F.col("rows") >= 2)
            .select("vessel_id", "energy_kwh", "engine_speed_knots"))


def efficiency_histogram(rows: DataFrame, p: MotoringProfile = DEFAULT) -> DataFrame:
    """Per vessel, ``histogram_bins`` equal-width bins of efficiency over the subset.

    The per-vessel range is a small aggregate; every vessel's bins are generated from it
    with ``sequence`` (a fixed number per vessel), and counts are joined on.
    """
    n = p.histogram_bins
    sub = rows.where(F.col("in_subset")).select("vessel_id", "efficiency")
    rng = (sub.groupBy("vessel_id")
           .agg(F.min("efficiency").alias("_mn"), F.max("efficiency").alias("_mx"))
           .select("vessel_id",
                   F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
                   F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi")))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(n))
    binned = (sub.join(rng, "vessel_id")
              .select("vessel_id",
                      F.least(F.floor((F.col("efficiency") - F.col("lo")) / width).cast("int") + 1,
                              F.lit(n)).alias("bin"))
              .groupBy("vessel_id", "bin").agg(F.count(F.lit(1)).alias("rows")))
    bins = rng.select("vessel_id", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("bin"))
    return (bins.join(binned, ["vessel_id", "bin"], "left")
            .select("vessel_id", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * width).alias("bin_high"),
                    F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows")))


def chart_series(rows: DataFrame) -> DataFrame:
    """Points of the three motoring charts as ``(series, ts, x, y)`` rows."""
    sub = rows.where(F.col("in_subset"))
    by_time = sub.select("vessel_id", F.lit("efficiency_by_time").alias("series"), "ts",
                         F.lit(None).cast("double").alias("x"), F.col("efficiency").alias("y"))
    by_speed = sub.select("vessel_id", F.lit("efficiency_by_speed").alias("series"), "ts",
                          F.col("speed_knots").alias("x"), F.col("efficiency").alias("y"))
    power = rows.select("vessel_id", F.lit("power_by_speed").alias("series"), "ts",
                        F.col("speed_knots").alias("x"), F.col("power_watts").alias("y"))
    return by_time.unionByName(by_speed).unionByName(power)


# Two charts side by side on 15 inches, at 300 dots an inch.
CHART_WIDTH = 2250


def efficiency_chart(rows: DataFrame, width: int = CHART_WIDTH) -> DataFrame:
    """Per vessel, the line of efficiency over time, reduced to ``width`` pixel columns.

    A column keeps its first, last, least and greatest point, which is all that a line drawn
    through its points can show there. The result is bounded however long the history.
    """
    points = rows.where(F.col("in_subset")).select("vessel_id", "ts", "seq", "efficiency")
    span = points.groupBy("vessel_id").agg(F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    since = F.timestamp_diff("MICROSECOND", F.col("t0"), F.col("ts"))
    whole = F.timestamp_diff("MICROSECOND", F.col("t0"), F.col("t1"))
    placed = points.join(span, "vessel_id").select("*", (since * width).alias("along"), whole.alias("whole"))
    # Whole numbers, since a double can't tell neighbouring microseconds after a few months.
    pixel = F.when(F.col("whole") > 0, F.least(F.expr("along div whole"), F.lit(width - 1)))
    at = F.struct("ts", "seq")
    return (placed.groupBy("vessel_id", F.coalesce(pixel, F.lit(0)).cast("int").alias("pixel"))
            .agg(F.count(F.lit(1)).alias("points"), F.min("ts").alias("first_ts"), F.min_by("efficiency", at).alias("first_value"),
                 F.max("ts").alias("last_ts"), F.max_by("efficiency", at).alias("last_value"),
                 F.min("efficiency").alias("min_value"), F.max("efficiency").alias("max_value")))
