"""The distribution of current draw, kept as one small sketch per log file.

Sketches merge, so the distribution over a vessel's files or the whole fleet comes from them
alone, and a new file is taken in without reading any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.session import shared_dir
from wakelog.sources.tables import read_telemetry
from wakelog.streaming import store

FILE_KEY = ["vessel_id", "source_file"]
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Readings a sketch keeps at its top level. Ranks are then off by less than 0.3%, merged or not.
SKETCH_SIZE = 1000


class CurrentSketches:
    """A table of sketches under ``folder``. Loading a file again replaces its sketch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def load(self, telemetry: DataFrame, number: int) -> None:
        """Take in whole files (rows with vessel_id, source_file and current) as load ``number``, a
        rising one. Missing readings don't count. A load with a known number replaces that load."""
        rows = telemetry.where(F.col("current").isNotNull() & ~F.isnan("current"))
        files = telemetry.select(*FILE_KEY).distinct()
        sketches = rows.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("readings"),
                                               F.kll_sketch_agg_double("current", SKETCH_SIZE).alias("sketch"))
        # A file without readings is kept too: it may take the place of one that had some.
        store.write_batch(files.join(sketches, FILE_KEY, "left"), self.folder, number)

    def files(self) -> DataFrame:
        """Number of readings and sketch of each file that has readings."""
        return store.read_latest(self.spark, self.folder, FILE_KEY).where(F.col("readings") > 0)

    def quantiles(self) -> DataFrame:
        """Quantiles per file, per vessel and over the fleet."""
        merged = [F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")]
        files = self.files()
        vessels = files.groupBy("vessel_id").agg(*merged)
        none = F.lit(None)
        levels = (files.select(F.lit("file").alias("level"), *FILE_KEY, "readings", "sketch")
                  .union(vessels.select(F.lit("vessel"), "vessel_id", none.cast("string"), "readings", "sketch"))
                  .union(vessels.groupBy().agg(*merged).where("readings > 0")
                         .select(F.lit("fleet"), none.cast("long"), none.cast("string"), "readings", "sketch")))
        return levels.select("level", *FILE_KEY, "readings", *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()))


def current_quantiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quantiles of current draw on three levels, from sketches kept under ``out_dir`` (default: a
    fresh folder under the shared checkpoint folder)."""
    sketches = CurrentSketches(spark, out_dir or shared_dir(spark, "current_sketches"))
    sketches.load(read_telemetry(spark, tables_dir), 0)
    return sketches.quantiles()
