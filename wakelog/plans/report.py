"""A one-page plain-text card of each vessel's motoring.

The card answers three questions in small tables: what the motor drew under way and idling,
what a knot costs at each speed, and how far the counted running time went. Time and distance
across gaps in the log are listed apart, so speed and energy always belong to the hours and
miles beside them. Text is put together on the executors; a figure without data shows as "-".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelog.config import SPEED_BANDS, MotoringProfile
from wakelog.operators import motoring as M


def _num(c: Column, places: int) -> Column:
    """A number as text. Rounded half-even first, since formatting alone rounds 2.5 up."""
    return F.when(c.isNull(), "-").otherwise(F.format_string(f"%.{places}f", F.bround(c, places)))


def _line(*cells: Column | str) -> Column:
    """One table line: the first cell to the left, the others to the right."""
    first, *others = (F.lit(c) if isinstance(c, str) else c.cast("string") for c in cells)
    return F.format_string("%-8s" + "%12s" * len(others), first, *others)


def _speed_table(rows: DataFrame, p: MotoringProfile) -> DataFrame:
    """(vessel_id, speed_table): a line for each speed band with data, at most four."""
    knots = F.element_at(F.array(*(F.lit(f"{lo:g}-{hi:g}") for _, _, lo, hi in SPEED_BANDS)), F.col("band_order") + 1)
    line = _line(knots, F.col("rows"), _num(F.col("mean_power_w"), 0), _num(F.col("mean_efficiency"), 1))
    return (M.speed_bands(rows, p).groupBy("vessel_id")
            .agg(F.array_sort(F.collect_list(F.struct("band_order", line.alias("line")))).alias("lines"))
            .select("vessel_id", F.array_join("lines.line", "\n").alias("speed_table")))


def reports(rows: DataFrame, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """``(vessel_id, report)`` from enriched motoring rows (``motoring.enriched``)."""
    c = F.col
    moving_w = F.when(c("moving_rows") > 0, (c("mean_power_w") * c("rows") - F.coalesce(
        c("mean_idle_power_w") * c("idle_rows"), F.lit(0.0))) / c("moving_rows"))
    hours = F.when(c("engine_hours") > 0, c("engine_hours"))
    card = F.concat_ws(
        "\n",
        F.concat_ws(" ", F.lit("vessel"), c("vessel_id"), c("first_ts"), F.lit("to"), c("last_ts")),
        F.lit(""),
        _line("motor", "readings", "mean W", "peak W"),
        _line("driving", c("moving_rows"), _num(moving_w, 0), ""),
        _line("idling", c("idle_rows"), _num(c("mean_idle_power_w"), 0), ""),
        _line("both", c("rows"), _num(c("mean_power_w"), 0), _num(c("max_power_w"), 0)),
        F.when(c("speed_table").isNotNull(), F.concat_ws(
            "\n", F.lit(""), _line("knots", "readings", "mean W", "W per knot"), c("speed_table"))),
        F.lit(""),
        _line("log", "hours", "nm", "knots", "kWh"),
        _line("counted", _num(hours, 2), _num(c("counted_distance_nm"), 2),
              _num(c("counted_distance_nm") / hours, 1), _num(c("energy_kwh"), 2)),
        _line("gaps", F.concat(F.coalesce(c("large_gaps"), F.lit(0)).cast("string"), F.lit(" gaps")),
              _num(c("total_distance_nm") - c("counted_distance_nm"), 2)))
    return (M.report_figures(rows, p).join(_speed_table(rows, p), "vessel_id", "left")
            .select("vessel_id", card.alias("report")))


def write_reports(report_df: DataFrame, path: str) -> None:
    """One text file per vessel under ``path/vessel_id=V``."""
    report_df.repartition("vessel_id").write.mode("overwrite").partitionBy("vessel_id").text(path)
