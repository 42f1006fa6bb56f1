"""Folders of CSV log files, as copied off the boats, read into numbered lines.

Large files are read in splits by several tasks. A line's number is its place in the split plus
the number of lines in the splits before, so no task reads a whole file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOG_FILE = r"/(\d+)/([^/]+\.csv)$"
BYTE_ORDER_MARK = "﻿"


def read_log_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of ``folder/<vessel_id>/<name>.csv``: vessel_id, source_file, line_no, line.

    Only a newline ends a line; everything else in it stays as it is. An empty file gives no
    rows. Other files, and those in further subfolders, are ignored. Fails if there is no log file.
    """
    try:
        text = spark.read.text(f"{folder.rstrip('/')}/*/*.csv", lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no CSV log files in the vessel folders of {folder}") from error
    # Spark gives the path as in a URI, where a plus sign is just that.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = (text.select(F.col("value").alias("line"), file.alias("file"), F.col("_metadata.file_size").alias("size"),
                         F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"))
             .where(F.col("file").rlike(LOG_FILE))
             .withColumn("vessel_id", F.regexp_extract("file", LOG_FILE, 1).cast("long"))
             .withColumn("source_file", F.regexp_extract("file", LOG_FILE, 2)))
    keys = ["vessel_id", "source_file", "split"]
    file_splits = Window.partitionBy(*keys[:2])
    before = file_splits.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy(*keys)
              .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"),
                   F.sum(F.octet_length("line") + 1).alias("bytes"), F.max("size").alias("size"))
              .select(*keys, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"),
                      # Spark leaves out a byte-order mark; the file is then longer than its lines.
                      (F.col("size") - F.sum("bytes").over(file_splits) >= 2).alias("marked")))
    number = F.col("place") + F.col("shift")
    return (lines.drop("size").join(splits, keys)
            .select("vessel_id", "source_file", number.cast("int").alias("line_no"),
                    F.when(F.col("marked") & (number == 1), F.concat(F.lit(BYTE_ORDER_MARK), "line"))
                    .otherwise(F.col("line")).alias("line")))
