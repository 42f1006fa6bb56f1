"""Order-dependent work over long per-vessel histories, split into daily chunks.

A vessel logging at 2 Hz produces 63 million rows a year. A window partitioned by vessel
alone would put all of them in one task, and a fleet where one vessel holds a third of the
rows would run at the speed of that task. Every sequential computation here is therefore
partitioned by ``(vessel, chunk)``, where the chunk is the calendar day of the ordering
timestamp, so a task holds at most one vessel-day. Because rows are ordered by timestamp
first, chunks are contiguous in that order, and the only thing a chunk needs from the past
is a handful of values:

* ``carry_in`` gives each chunk the latest value (optionally of rows meeting a condition)
  from earlier chunks, from a per-chunk aggregate (map-side combined) and a small window
  over the vessel's chunk list;
* ``running_sums`` turns per-row increments into running totals over the whole history:
  a running sum inside the chunk plus the prefix sum of earlier chunks' totals.

Both joins back are on ``(vessel, chunk)``, the same keys the big side is already
hash-partitioned by, so the large table is shuffled once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "log_date"
# What a task of ``spread_chunks`` gets at most on average. A wide row takes some 200 bytes in every sort.
ROWS_PER_TASK = 400_000


def with_chunk(df: DataFrame, ts: str = "ts", chunk: str = CHUNK) -> DataFrame:
    """Add the chunk column, the calendar date of ``ts``."""
    return df.withColumn(chunk, F.to_date(F.col(ts)))


def spread_chunks(df: DataFrame, part: Sequence[str], rows: int, chunk: str = CHUNK) -> DataFrame:
    """Deal out ``df``, of about ``rows`` rows, by ``(part, chunk)`` to as many tasks as its rows need.

    Adaptive execution sizes tasks by their compressed bytes. Readings that hardly change compress so
    well that a task would then sort millions of rows at once. Few rows are left to it as they are.
    """
    spark = df.sparkSession
    if rows <= ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
        return df
    # With fewer tasks than Spark's own shuffles have, a join would deal the rows out once more.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *part, chunk)


def chunk_window(part: Sequence[str], order: Sequence[str], chunk: str = CHUNK):
    return Window.partitionBy(*part, chunk).orderBy(*order)


def chunk_ends(df: DataFrame, part: Sequence[str], order: Sequence[str],
               carries: Mapping[str, tuple[Column, Column | None]], chunk: str = CHUNK) -> DataFrame:
    """Per ``(part, chunk)``: for each carry, the value at the chunk's last row that meets its condition."""
    order_key = F.struct(*[F.col(c) for c in order])
    aggs = []
    for name, (value, cond) in carries.items():
        key = order_key if cond is None else F.when(cond, order_key)
        aggs.append(F.max_by(F.struct(value.alias("v")), key).alias(name))
    return df.groupBy(*part, chunk).agg(*aggs)


def carry_over(ends: DataFrame, part: Sequence[str], names: Sequence[str], chunk: str = CHUNK) -> DataFrame:
    """Per chunk of ``chunk_ends``, the latest value of earlier chunks, null if there is none."""
    earlier = (Window.partitionBy(*part).orderBy(chunk)
               .rowsBetween(Window.unboundedPreceding, -1))
    return ends.select(
        *part, chunk,
        *[F.last(F.col(name), ignorenulls=True).over(earlier)["v"].alias(name)
          for name in names])


def carry_in(df: DataFrame, part: Sequence[str], order: Sequence[str],
             carries: Mapping[str, tuple[Column, Column | None]],
             chunk: str = CHUNK) -> DataFrame:
    """Per ``(part, chunk)``: for each carry, the value at the latest earlier row.

    ``carries`` maps an output name to ``(value, condition)``. The value is taken from the
    last row, in ``order``, of all earlier chunks that meets the condition (any row when
    the condition is None). The result has one row per chunk present in ``df``; a carry
    is null when no earlier row qualifies.
    """
    return carry_over(chunk_ends(df, part, order, carries, chunk), part, list(carries), chunk)


def previous_value(value: Column, carried: str, part: Sequence[str], order: Sequence[str],
                   cond: Column | None = None, chunk: str = CHUNK) -> Column:
    """The value at the previous row (meeting ``cond``), reaching into earlier chunks.

    ``carried`` names the column ``carry_in`` produced for the same value and condition.
    """
    w = chunk_window(part, order, chunk)
    if cond is None:
        inside = F.lag(value).over(w)
        first_in_chunk = F.row_number().over(w) == 1
        return F.when(first_in_chunk, F.col(carried)).otherwise(inside)
    inside = F.last(F.when(cond, F.struct(value.alias("v"))), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    return F.coalesce(inside["v"], F.col(carried))


def running_sums(df: DataFrame, part: Sequence[str], order: Sequence[str],
                 increments: Mapping[str, str], chunk: str = CHUNK) -> DataFrame:
    """Add running totals over each vessel's whole history.

    ``increments`` maps an output name to an existing non-null numeric column. The total
    at a row is the sum of the increments of all rows up to and including it in
    ``order``, across chunks.
    """
    run = chunk_window(part, order, chunk).rowsBetween(Window.unboundedPreceding, 0)
    for out, inc in increments.items():
        df = df.withColumn(f"_within_{out}", F.sum(F.col(inc)).over(run))
    totals = df.groupBy(*part, chunk).agg(
        *[F.sum(F.col(inc)).alias(f"_total_{out}") for out, inc in increments.items()])
    earlier = (Window.partitionBy(*part).orderBy(chunk)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *part, chunk,
        *[F.coalesce(F.sum(f"_total_{out}").over(earlier),
                     F.lit(0).cast(df.schema[inc].dataType)).alias(f"_offset_{out}")
          for out, inc in increments.items()])
    df = df.join(offsets, [*part, chunk], "left")
    for out in increments:
        df = df.withColumn(out, F.col(f"_within_{out}") + F.col(f"_offset_{out}"))
    return df.drop(*[c for c in df.columns if c.startswith("_within_") or c.startswith("_offset_")])
