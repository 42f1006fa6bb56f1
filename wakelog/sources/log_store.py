"""A typed table of loaded log files, built from folders that only ever grow.

Each load writes its rows under a new load id and, last of all, one ledger row for each file it
was given. Readers see only the newest load of a file. So loading a file again replaces its
rows, also when the new version covers other days, is shorter or is rejected, and no stored
data is rewritten. A load that fails half way has no ledger rows, so nobody sees its data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.session import materialize
from wakelog.sources import logfiles as L
from wakelog.streaming.store import has_rows

ROW_COLUMNS = ("vessel_id", "source_file", "line_no", "ts", "soc", "voltage", "current",
               "gps_lat", "gps_lon", "gps_speed")
ROWS_SCHEMA = ("source_file string, line_no int, ts timestamp_ntz, soc double, voltage double, current double, "
               "gps_lat double, gps_lon double, gps_speed double, load_id string, vessel_id bigint, log_date date")
DAYS_SCHEMA = "vessel_id bigint, source_file string, log_date date, load_id string"
UNREADABLE_SCHEMA = "vessel_id bigint, source_file string, line_no int, load_id string"


class LogStore:
    """The tables ``rows`` (by load, vessel and day), ``days`` of each file, ``unreadable`` and ``ledger`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, lines: DataFrame) -> None:
        """Store the files whose lines these are, each as a whole."""
        load_id = f"load-{uuid.uuid4().hex}"
        files = materialize(L.admission(lines), "admission")
        readable = L.typed_rows(L.admitted_lines(lines, files), require_admitted=False)
        (readable.select(*ROW_COLUMNS, F.to_date("ts").alias("log_date"))
         .repartition("vessel_id", "log_date").write.partitionBy("vessel_id", "log_date")
         .parquet(f"{self.path}/rows/load_id={load_id}"))
        (self.spark.read.schema(ROWS_SCHEMA).parquet(f"{self.path}/rows").where(F.col("load_id") == load_id)
         .select(*L.FILE_KEY, "log_date").distinct().write.parquet(f"{self.path}/days/load_id={load_id}"))
        where = f"{self.path}/unreadable/load_id={load_id}"
        (L.timestamps(L.admitted_lines(lines, files)).where(~F.col("ts_ok"))
         .select(*L.FILE_KEY, "line_no").write.parquet(where))
        unreadable = (self.spark.read.parquet(where).groupBy(*L.FILE_KEY)
                      .agg(F.count(F.lit(1)).alias("unreadable_lines")))
        number = 1
        if has_rows(self.spark, f"{self.path}/ledger"):
            number += self._ledger().agg(F.max("load_no")).first()[0] or 0
        (files.join(unreadable, list(L.FILE_KEY), "left").fillna(0, ["unreadable_lines"])
         .withColumn("load_no", F.lit(number).cast("long")).withColumn("load_id", F.lit(load_id))
         .write.mode("append").parquet(f"{self.path}/ledger"))

    def _ledger(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/ledger")

    def files(self) -> DataFrame:
        """Every file as last loaded: admitted or why not, and its unreadable timestamps."""
        ledger = self._ledger()
        facts = [c for c in ledger.columns if c not in L.FILE_KEY]
        return (ledger.groupBy(*L.FILE_KEY)
                .agg(F.max_by(F.struct(*facts), F.struct("load_no", "load_id")).alias("last"))
                .select(*L.FILE_KEY, "last.*"))

    def rejected_files(self) -> DataFrame:
        return self.files().where(~F.col("admitted"))

    def rows(self, days: DataFrame | None = None) -> DataFrame:
        """The typed telemetry of all files as last loaded, or only that of some vessels' ``days``."""
        rows = self._current("rows", ROWS_SCHEMA)
        if days is not None:
            rows = rows.join(days, ["vessel_id", "log_date"], "left_semi")
        return rows.select(*ROW_COLUMNS)

    def unreadable_lines(self) -> DataFrame:
        """Lines of admitted files that were set aside since their timestamp can't be read."""
        return self._current("unreadable", UNREADABLE_SCHEMA).select(*L.FILE_KEY, "line_no")

    def loads(self) -> DataFrame:
        """The ids of all finished loads."""
        return self._ledger().select("load_id").distinct()

    def days_of_loads(self, loads: DataFrame) -> DataFrame:
        """Vessels and days that the files of these loads cover now or once covered."""
        files = self._ledger().join(loads, "load_id", "left_semi").select(*L.FILE_KEY).distinct()
        return (self.spark.read.schema(DAYS_SCHEMA).parquet(f"{self.path}/days")
                .join(files, list(L.FILE_KEY), "left_semi").select("vessel_id", "log_date").distinct())

    def _current(self, table: str, schema: str) -> DataFrame:
        newest = self.files().where("admitted").select(*L.FILE_KEY, "load_id")
        return (self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
                .join(newest, [*L.FILE_KEY, "load_id"], "left_semi"))
