"""Capture that resumes from saved states, so that new messages cost only the days they touch.

Under its folder a ``SavedCapture`` keeps one state per vessel and day, and the snapshot rows.
``update`` takes messages as they arrive. For each vessel it goes back to the state before the
earliest day with a new message, captures from there, and writes the states and rows that take
the place of the later ones. Nothing is changed in place: every update has its own folder and a
mark that says from when on it counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.config import CaptureConfig
from wakelog.operators import bus as B
from wakelog.operators import capture_state as S
from wakelog.plans.bus_jobs import CAPTURE_COLUMNS
from wakelog.session import materialize, shared_dir
from wakelog.sources.tables import read_table
from wakelog.streaming import store

START = dt.datetime(1, 1, 1)


class SavedCapture:
    def __init__(self, spark: SparkSession, sensor_map: DataFrame, folder: str, cfg: CaptureConfig | None = None):
        self.spark, self.sensor_map, self.folder = spark, sensor_map, folder
        self.cfg = cfg or CaptureConfig()

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def update(self, messages: DataFrame, arrived: DataFrame, number: int) -> None:
        """Take in the messages ``arrived``, the ``number``-th update (rising; a repeated one is rewritten).

        ``messages`` are all recorded so far, these included. Of them, only days from the earliest
        new one of their vessel on are read, if the table is laid out by date. Repeated deliveries
        of known messages are harmless.
        """
        since = arrived.groupBy("vessel_id").agg(F.min(F.to_date("ts")).alias("since"))
        before = self.states(number)
        if before is not None:
            before = (before.join(since, "vessel_id").where("log_date < since").groupBy("vessel_id")
                      .agg(F.max_by(F.struct(*S.STATE_COLUMNS[1:]), "log_date").alias("s")).select("vessel_id", "s.*"))
            before = materialize(before, "states-before")
        earliest = since.agg(F.min("since")).first()[0]
        again = (messages.where(F.to_date("ts") >= F.lit(earliest)).join(since, "vessel_id")
                 .where(F.to_date("ts") >= F.col("since")).drop("since"))
        followed = S.follow(materialize(B.read_messages(again), "messages"), self.sensor_map, self.cfg, before)
        store.write_batch(S.daily_states(followed, self.sensor_map, self.cfg), self._path("states"), number)
        # The last row before is made again: a message in the same tick may change it.
        marks = since.select("vessel_id", F.lit(START).cast("timestamp_ntz").alias("counts_from"))
        if before is not None:
            marks = (since.join(before, "vessel_id", "left")
                     .select("vessel_id", F.coalesce("last_tick", F.lit(START).cast("timestamp_ntz")).alias("counts_from")))
        store.write_batch(marks, self._path("marks"), number)
        until = followed.messages.groupBy("vessel_id").agg(F.max("ts").alias("until"))
        rows = S.snapshot_rows(followed, until, self.cfg).withColumn("log_date", F.to_date("ts"))
        store.write_batch(rows.select(*CAPTURE_COLUMNS), self._path("rows"), number)

    def states(self, before_update: int | None = None) -> DataFrame | None:
        """The state at the end of every vessel's days with messages; None before the first update."""
        if not store.has_rows(self.spark, self._path("states")):
            return None
        return store.read_latest(self.spark, self._path("states"), ["vessel_id", "log_date"], before_update).select(*S.STATE_COLUMNS)

    def rows(self) -> DataFrame:
        """The snapshot rows, as one capture of all messages gives them."""
        rows = store.read_all(self.spark, self._path("rows"))
        marks = store.read_all(self.spark, self._path("marks")).select(
            F.col("vessel_id").alias("vessel"), F.col("batch_id").alias("later"), "counts_from")
        replaced = ((F.col("vessel_id") == F.col("vessel")) & (F.col("later") > F.col("batch_id"))
                    & (F.col("ts") >= F.col("counts_from")))
        return rows.join(marks, replaced, "left_anti").select(*CAPTURE_COLUMNS)


def capture_state_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The capture state of every vessel at the end of each day with messages.

    They are kept under ``out_dir`` (default: a fresh folder under the shared checkpoint folder),
    from where a ``SavedCapture`` of the same folder takes in later messages.
    """
    saved = SavedCapture(spark, read_table(spark, tables_dir, "sensor_map"), out_dir or shared_dir(spark, "capture_states"))
    messages = read_table(spark, tables_dir, "messages")
    saved.update(messages, messages, 0)
    return saved.states()
