"""Current-draw profiler: how a vessel's battery current is distributed per log file.

Statistics are grouped by file, identified by ``(vessel_id, source_file)`` because daily
file names repeat across vessels. Vessel totals are a second aggregate over the small
per-file table, so the raw rows are read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakelog.config import ProfilerConfig

DEFAULT = ProfilerConfig()
FILE_KEY = ("vessel_id", "source_file")


def current_profile(rows: DataFrame, p: ProfilerConfig = DEFAULT) -> DataFrame:
    """Per file: rows, current range, consuming rows and engine-level rows.

    ``rows`` needs ``vessel_id``, ``source_file`` and ``current`` (NaN already null).
    """
    cur = F.col("current")
    engine = cur <= p.engine_current_a
    return (rows.groupBy(*FILE_KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min(cur).alias("min_current"),
                 F.max(cur).alias("max_current"),
                 F.count_if(cur < 0).alias("negative_rows"),
                 F.count_if(engine).alias("engine_rows"),
                 F.min(F.when(engine, cur)).alias("engine_min_current"),
                 F.max(F.when(engine, cur)).alias("engine_max_current"))
            .select(*FILE_KEY, "rows", "min_current", "max_current", "negative_rows",
                    F.try_divide(F.col("negative_rows") * 100.0, F.col("rows")).alias("negative_pct"),
                    "engine_rows", "engine_min_current", "engine_max_current"))


def engine_share(rows: DataFrame, p: ProfilerConfig = DEFAULT) -> DataFrame:
    """Per vessel: rows, engine-level rows and their percentage."""
    return (rows.groupBy("vessel_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("current") <= p.engine_current_a).alias("engine_rows"))
            .withColumn("engine_pct", F.try_divide(F.col("engine_rows") * 100.0, F.col("rows"))))


def first_files(file_keys: DataFrame, p: ProfilerConfig = DEFAULT) -> DataFrame:
    """The ``first_files`` names of each vessel that sort first (by code point).

    Ranks the distinct file names, a table of one row per file, never the raw rows.
    """
    w = Window.partitionBy("vessel_id").orderBy(F.col("source_file").cast("binary"))
    return (file_keys.select(*FILE_KEY).distinct()
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") <= p.first_files)
            .drop("_rank"))


def profile_with_totals(rows: DataFrame, p: ProfilerConfig = DEFAULT,
                        file_keys: DataFrame | None = None) -> DataFrame:
    """File profiles plus one total row per vessel (file null), engine_pct on every row.

    With ``file_keys``, every listed file gets a row, files without data rows included
    (0 rows, statistics null).
    """
    files = current_profile(rows, p)
    if file_keys is not None:
        files = (file_keys.select(*FILE_KEY).join(files, list(FILE_KEY), "left")
                 .select(*FILE_KEY,
                         *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                           if c in ("rows", "negative_rows", "engine_rows") else F.col(c)
                           for c in files.columns if c not in FILE_KEY]))
    files = files.withColumn("engine_pct", F.try_divide(F.col("engine_rows") * 100.0, F.col("rows")))
    totals = (files.groupBy("vessel_id")
              .agg(F.sum("rows").alias("rows"), F.sum("engine_rows").alias("engine_rows"))
              .select("vessel_id", F.lit(None).cast("string").alias("source_file"), "rows",
                      F.lit(None).cast("double").alias("min_current"),
                      F.lit(None).cast("double").alias("max_current"),
                      F.lit(None).cast("long").alias("negative_rows"),
                      F.lit(None).cast("double").alias("negative_pct"),
                      "engine_rows",
                      F.lit(None).cast("double").alias("engine_min_current"),
                      F.lit(None).cast("double").alias("engine_max_current"),
                      F.try_divide(F.col("engine_rows") * 100.0, F.col("rows")).alias("engine_pct")))
    return files.unionByName(totals)
