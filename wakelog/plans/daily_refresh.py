"""Daily figures of every vessel that follow its log files as they are uploaded again.

Boats send a day's log while it still grows, and send corrected files later. Each load computes
anew only the days that its files cover now or covered before, and the days after them that look
back: the next day with rows (hour meters) and the next with a valid fix (distance). What they
look back to is stored per day, so no other day's rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakelog.config import AnnotatedProfile
from wakelog.operators import annotated as A
from wakelog.operators.history import CHUNK
from wakelog.plans.log_jobs import LOG_ORDER
from wakelog.sources.log_store import LogStore
from wakelog.streaming.store import has_rows, read_latest, write_batch

DAY = ("vessel_id", CHUNK)


def days_to_renew(ends: DataFrame) -> DataFrame:
    """Of all days with their ``day_ends`` and ``touched``, those whose figures may change."""
    earlier = Window.partitionBy("vessel_id").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    touched = F.max(F.when(F.col("touched"), F.col(CHUNK))).over(earlier)

    def looks_past(end: str):
        """Whether a touched day lies between this day and the last untouched one with such an end."""
        untouched = F.max(F.when(~F.col("touched") & F.col(end).isNotNull(), F.col(CHUNK))).over(earlier)
        return F.col(end).isNotNull() & touched.isNotNull() & (untouched.isNull() | (touched > untouched))

    row, fix = A.CARRIED
    return (ends.select(*DAY, (F.col("touched") | looks_past(row) | looks_past(fix)).alias("renew"))
            .where("renew").select(*DAY))


class DailyFigures:
    """A store of log files under ``path`` with the daily summary of all of them.

    A refresh that fails leaves the loads it was for unmarked, and the next one repeats it.
    """

    def __init__(self, spark: SparkSession, path: str, p: AnnotatedProfile = A.DEFAULT):
        self.spark, self.path, self.profile = spark, path, p
        self.logs = LogStore(spark, f"{path}/logs")

    def load(self, lines: DataFrame) -> None:
        """Take in files, each as a whole, in place of their earlier versions."""
        self.logs.load(lines)
        self.refresh()

    def refresh(self) -> None:
        """Bring the figures up to date with all finished loads."""
        pending, number = self.logs.loads(), 1
        if has_rows(self.spark, f"{self.path}/refreshed"):
            done = self.spark.read.parquet(f"{self.path}/refreshed")
            pending = pending.join(done, "load_id", "left_anti")
            number += done.agg(F.max("batch_id")).first()[0]
        loads = self._saved(pending, "pending", number)
        touched = self._saved(self.logs.days_of_loads(loads), "touched", number)
        # Days without rows stay in the tables, empty, so that they replace what was there.
        ends = A.day_ends(A.row_metrics(self.logs.rows(touched), self.profile), LOG_ORDER)
        write_batch(touched.join(ends, list(DAY), "left"), f"{self.path}/ends", number)
        ends = read_latest(self.spark, f"{self.path}/ends", DAY)
        marked = (ends.join(touched.withColumn("touched", F.lit(True)), list(DAY), "left")
                  .fillna(False, ["touched"]))
        renewed = self._saved(days_to_renew(marked), "renewed", number)
        rows = A.with_increments(A.row_metrics(self.logs.rows(renewed), self.profile), self.profile, LOG_ORDER, ends)
        write_batch(renewed.join(A.daily_summary(rows), list(DAY), "left"), f"{self.path}/figures", number)
        write_batch(loads, f"{self.path}/refreshed", number)

    def _saved(self, df: DataFrame, table: str, number: int) -> DataFrame:
        """``df`` written and read back: a small table whose size the planner knows, to skip folders by."""
        write_batch(df, f"{self.path}/{table}", number)
        return (self.spark.read.schema(df.schema.add("batch_id", "long")).parquet(f"{self.path}/{table}")
                .where(F.col("batch_id") == number).drop("batch_id"))

    def figures(self) -> DataFrame:
        """One row per vessel and day with rows, as ``daily_summary`` gives."""
        return read_latest(self.spark, f"{self.path}/figures", DAY).where(F.col("rows").isNotNull())
