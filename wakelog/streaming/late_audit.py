"""Which bus messages would a capture stream drop as late?

Depends on arrival alone, so one aggregate over the recorded messages answers it for any
lateness bound, without running the stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakelog.sources.tables import read_table

LATENESS = dt.timedelta(minutes=1)
BATCH = dt.timedelta(hours=1)


def late_messages(messages: DataFrame, lateness: dt.timedelta = LATENESS,
                  batch: dt.timedelta = BATCH) -> DataFrame:
    """Per vessel and arrival batch: new messages, and how many of them are late.

    Messages that arrive within the same ``batch`` of time form a micro-batch. As in the
    capture stream, one is late if its bus time is before the newest time of all earlier
    batches minus ``lateness``; a clock that runs ahead counts as its arrival time. A message
    delivered again counts once, in the batch that brought it first.
    """
    seconds = int(batch.total_seconds())
    first = messages.groupBy("vessel_id", "seq").agg(F.min("received_at").alias("received_at"),
                                                     F.min("ts").alias("ts"))
    start = F.window("received_at", f"{seconds} seconds").start
    arrived = first.withColumn("batch_start", start)
    # One row per batch of time, not per message, is put in order here.
    newest = (arrived.groupBy("batch_start").agg(F.max(F.least("ts", "received_at")).alias("newest"))
              .withColumn("mark", F.max("newest").over(
                  Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)))
              .select("batch_start", (F.col("mark") - F.lit(lateness)).alias("mark")))
    return (arrived.join(newest, "batch_start").groupBy("vessel_id", "batch_start")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("ts") < F.col("mark")).alias("late_messages")))


def late_message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late messages of each vessel in each hour of arrival, at a minute's lateness."""
    return late_messages(read_table(spark, tables_dir, "messages"))
