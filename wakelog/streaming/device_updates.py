"""Every device's readings as a stream, each with the device that sent it.

Messages are completed and put in order by ``ArrivingMessages``: once one is final, so is every
earlier one, also the connect that its bus id belongs to. A batch therefore needs only the
connections open before it. A closed connection is forgotten at once, since no later message
can be older than its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.config import CaptureConfig
from wakelog.operators import bus as B
from wakelog.operators.capture_state import lifetimes_from
from wakelog.session import materialize
from wakelog.streaming import store
from wakelog.streaming.capture_stream import ArrivingMessages

OPEN_SCHEMA = "vessel_id bigint, service_name string, sender_id string, device_instance int, from_seq bigint"


class DeviceUpdateStream:
    """The stream's folders under ``out_dir``: carried messages and connections, and the updates."""

    def __init__(self, spark: SparkSession, sensor_map: DataFrame, out_dir: str, lateness: dt.timedelta,
                 cfg: CaptureConfig | None = None):
        self.spark, self.sensor_map, self.cfg = spark, sensor_map, cfg or CaptureConfig()
        self.arriving = ArrivingMessages(spark, out_dir, lateness)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates, still_open = self._resolve(self.arriving.take(batch, batch_id), batch_id - 1)
        store.write_batch(still_open, self.arriving.path("open"), batch_id)
        store.write_batch(updates, self.arriving.path("updates"), batch_id)

    def _resolve(self, messages: DataFrame, last_batch: int) -> tuple[DataFrame, DataFrame]:
        opened = self.arriving.of_batch("open", last_batch, OPEN_SCHEMA)
        connections = materialize(messages.where(F.col("kind").isin("connect", "disconnect")), "connections")
        lifetimes = materialize(lifetimes_from(opened, connections, self.sensor_map, self.cfg), "lifetimes")
        still_open = lifetimes.where(F.col("to_seq").isNull())
        return (B.resolve_senders(B.flatten(messages), lifetimes),
                still_open.select("vessel_id", "service_name", "sender_id", "device_instance", "from_seq"))

    def drain(self) -> None:
        """Add the updates of messages that aren't final yet. They count until the next batch."""
        last = self.arriving.last_batch()
        if last >= 0:
            waiting = materialize(B.read_messages(self.arriving.waiting(last)), "waiting")
            store.write_batch(self._resolve(waiting, last)[0], self.arriving.path("rest"), last)

    def start(self, stream: DataFrame, available_now: bool = True):
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.arriving.path("checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def updates(self) -> DataFrame:
        """All updates so far, in the columns of ``bus.resolve_senders``."""
        updates = store.read_all(self.spark, self.arriving.path("updates")).drop("batch_id")
        return updates.unionByName(self.arriving.of_batch("rest", self.arriving.last_batch(), updates.schema))

    def late_counts(self) -> DataFrame:
        """New and late messages per vessel and micro-batch."""
        return self.arriving.late_counts()
