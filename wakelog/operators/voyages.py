"""What the owner of a boat asks: past voyages, battery wear, consumption and passages ahead.

Sequential work follows ``wakelog.operators.history``: windows over one vessel-day, with the
little that a day needs from its neighbours taken from a small table of days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakelog.config import AnnotatedProfile
from wakelog.functions.long_geodesic import geodesic_nm
from wakelog.operators import annotated as A
from wakelog.operators.history import (CHUNK, carry_in, chunk_window, previous_value, running_sums,
                                      with_chunk)


@dataclass(frozen=True)
class VoyageRules:
    """A boat is under way at ``min_knots``, or when it draws ``min_draw_a`` or more; a pause
    of more than ``max_pause_s`` ends the voyage."""

    min_knots: float = 0.5
    min_draw_a: float = 2.0
    max_pause_s: float = 300.0


DEFAULT = VoyageRules()


def _microseconds(earlier: Column, later: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later)


def battery_ledger(telemetry: DataFrame, vessels: DataFrame, p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """Per vessel and day: charge drawn and returned, lowest charge level, wear in full cycles.

    A reading holds until the next row, so an interval carries the current of the row that
    opens it and belongs to the day of the row that closes it. Intervals that are too long,
    or whose current is not plausible, count for nothing.
    """
    rows = with_chunk(A.with_validity(telemetry, p))
    held = F.struct("ts", F.when(F.col("valid_current"), F.col("current")).alias("current"))
    rows = (rows.join(carry_in(rows, A.KEY, A.ORDER, {"_carried": (held, None)}), [*A.KEY, CHUNK])
            .withColumn("_held", previous_value(held, "_carried", A.KEY, A.ORDER)))
    current, length = F.col("_held.current"), _microseconds(F.col("_held.ts"), F.col("ts"))
    counted = current.isNotNull() & (length > 0) & (length <= int(p.max_interval_s * A.US_PER_S))

    def hours(amount: Column, condition: Column) -> Column:
        total = F.sum(F.when(counted & condition, amount * length))
        return F.coalesce(total / F.lit(A.US_PER_S * 3600.0), F.lit(0.0))

    days = rows.groupBy(*A.KEY, CHUNK).agg(
        hours(-current, current < 0).alias("discharged_ah"),
        hours(current, current > 0).alias("charged_ah"),
        hours(F.lit(1), F.lit(True)).alias("counted_hours"),
        F.min("soc").alias("min_soc"))
    capacity = vessels.where("battery_ah > 0 and not isnan(battery_ah)").select("vessel_id", "battery_ah")
    return (days.join(capacity, "vessel_id", "left")
            .withColumn("full_cycles", F.col("discharged_ah") / F.col("battery_ah")).drop("battery_ah"))


def power_curve(rows: DataFrame, min_knots: float = DEFAULT.min_knots) -> DataFrame:
    """Per vessel, the curve watts = coefficient * knots ^ exponent that fits its driving rows.

    A straight line through the logarithms by least squares, in one aggregation. ``rows``
    needs the row metrics. Vessels with fewer than 3 rows or a single speed have no curve.
    """
    x, y = F.ln("speed_knots"), F.ln("engine_watts")
    return (rows.where(F.col("engine_efficiency").isNotNull() & (F.col("speed_knots") >= min_knots))
            .groupBy("vessel_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.regr_intercept(y, x).alias("_intercept"),
                 F.regr_slope(y, x).alias("exponent"), F.regr_r2(y, x).alias("_r2"),
                 (F.min("speed_knots") < F.max("speed_knots")).alias("_speeds_differ"),
                 (F.min("engine_watts") < F.max("engine_watts")).alias("_watts_differ"))
            .where("rows >= 3 and _speeds_differ")
            .select("vessel_id", "rows", F.exp("_intercept").alias("coefficient"), "exponent",
                    F.when(F.col("_watts_differ"), F.least("_r2", F.lit(1.0))).alias("r_squared")))


def voyage_rows(increments: DataFrame, rules: VoyageRules = DEFAULT) -> DataFrame:
    """The rows that belong to a voyage, with ``starts`` on the first row of each.

    ``increments`` comes from ``annotated.with_increments``. A row between two under-way rows
    belongs to their voyage if these are close enough in time.
    """
    under_way = (F.coalesce(F.col("speed_knots") >= rules.min_knots, F.lit(False))
                 | (F.col("valid_current") & (F.col("current") <= -rules.min_draw_a)))
    rows = increments.withColumn("_way_ts", F.when(under_way, F.col("ts")))
    by_day = Window.partitionBy(*A.KEY).orderBy(CHUNK)
    days = (rows.groupBy(*A.KEY, CHUNK).agg(F.min("_way_ts").alias("_first"), F.max("_way_ts").alias("_last"))
            .select(*A.KEY, CHUNK,
                    F.max("_last").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_day_before"),
                    F.min("_first").over(Window.partitionBy(*A.KEY).orderBy(F.desc(CHUNK))
                                         .rowsBetween(Window.unboundedPreceding, -1)).alias("_day_after")))
    earlier = chunk_window(A.KEY, [A.POSITION]).rowsBetween(Window.unboundedPreceding, -1)
    # Looking ahead is looking back in reverse order, which a running window does in one pass.
    later = chunk_window(A.KEY, [F.desc(A.POSITION)]).rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.join(days, [*A.KEY, CHUNK])
            .withColumn("_before", F.coalesce(F.max("_way_ts").over(earlier), "_day_before"))
            .withColumn("_after", F.coalesce(F.min("_way_ts").over(later), "_day_after")))
    pause = int(rules.max_pause_s * A.US_PER_S)
    moving = F.col("_way_ts").isNotNull()
    goes_on = F.coalesce(_microseconds(F.col("_before"), F.coalesce("_way_ts", "_after")) <= pause, F.lit(False))
    return (rows.where(moving | goes_on)
            .withColumn("starts", (moving & ~goes_on).cast("long"))
            .select(*A.KEY, CHUNK, A.POSITION, "ts", "starts", "valid_gps", "gps_lat", "gps_lon",
                    "distance_nm", "engine_us", "speed_knots"))


def logbook(rows: DataFrame) -> DataFrame:
    """One row per voyage from ``voyage_rows``: times, ends, distance, engine hours, top speed.

    The leg and the engine time into a voyage's first row lie before the voyage.
    """
    numbered = running_sums(rows, A.KEY, [A.POSITION], {"voyage_no": "starts"})
    place = F.struct(CHUNK, A.POSITION)
    fix = F.when(F.col("valid_gps"), place)
    position = F.struct("gps_lat", "gps_lon")
    inside = F.col("starts") == 0
    return (numbered.groupBy("vessel_id", "voyage_no")
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
                 F.min_by(position, fix).alias("_start"), F.max_by(position, fix).alias("_end"),
                 F.sum(F.when(inside, F.col("distance_nm")).otherwise(0.0)).alias("distance_nm"),
                 (F.sum(F.when(inside, F.col("engine_us")).otherwise(0)) / F.lit(A.US_PER_S * 3600.0))
                 .alias("engine_hours"),
                 F.max("speed_knots").alias("max_speed_knots"))
            .select("vessel_id", "voyage_no", "started_at", "ended_at",
                    F.col("_start.gps_lat").alias("start_lat"), F.col("_start.gps_lon").alias("start_lon"),
                    F.col("_end.gps_lat").alias("end_lat"), F.col("_end.gps_lon").alias("end_lon"),
                    "distance_nm", "engine_hours", "max_speed_knots"))


def leg_distances(legs: DataFrame) -> DataFrame:
    """``legs`` with ``distance_nm``, the shortest way over the ellipsoid between their ends."""
    return legs.withColumn("distance_nm", geodesic_nm("from_lat", "from_lon", "to_lat", "to_lon"))


def passage_plan(legs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per route: can the vessel motor it on one full battery, and at which speed at most.

    ``legs`` has ``distance_nm``; ``ranges`` is the theoretical range by speed. A vessel has a
    range for each whole knot up to its plausible top speed, so its list stays short.
    """
    routes = (legs.groupBy("vessel_id", "route_id")
              .agg(F.count(F.lit(1)).alias("legs"), F.count("distance_nm").alias("_measured"),
                   F.sum("distance_nm").alias("_sum"))
              .withColumn("distance_nm", F.when(F.col("_measured") == F.col("legs"), F.col("_sum"))))
    speeds = ranges.groupBy("vessel_id").agg(
        F.collect_list(F.struct("speed_bin", "speed_range", "bin_center", "range_nm")).alias("_speeds"))
    enough = F.filter("_speeds", lambda s: s["range_nm"] >= F.col("distance_nm"))
    return (routes.join(speeds, "vessel_id", "left")
            .withColumn("_best", F.when(F.col("distance_nm").isNotNull(), F.array_max(enough)))
            .select("vessel_id", "route_id", "legs", "distance_nm",
                    F.when(F.col("distance_nm").isNotNull() & F.col("_speeds").isNotNull(),
                           F.col("_best").isNotNull()).alias("reachable"),
                    F.col("_best.speed_range").alias("speed_range"), F.col("_best.range_nm").alias("range_nm"),
                    (F.col("distance_nm") / F.col("_best.bin_center")).alias("hours")))
