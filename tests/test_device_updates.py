"""Live device updates equal the batch resolution, whatever the arrival."""

import datetime as dt
from wakelog.sources.tables import MESSAGES_SCHEMA, read_table
from wakelog.streaming.device_updates import DeviceUpdateStream

BATTERY = "net.fleetbus.battery.ttyUSB1"
SCAN = '{"/DeviceInstance": {"Value": 4}}'


def rows_of(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_update_before_its_connect_and_after_its_disconnect(spark, sf0001, scratch):
    """Made up: messages of one boat that arrive out of order."""
    def at(minute):
        return dt.datetime(2025, 6, 1, 10, minute)

    def message(seq, minute, arrival, kind, payload=None):
        change = kind == "change"
        return (5, seq, at(minute), at(arrival), kind, None if kind == "disconnect" else ":1.7",
                None if change else BATTERY, "/Soc" if change else None, payload)

    batches = [[message(2, 1, 2, "change", '{"Value": 1}'), message(9, 40, 40, "change", '{"Value": 9}')],
               [message(1, 0, 3, "connect", SCAN)],
               [message(5, 4, 5, "disconnect"), message(6, 5, 6, "change", '{"Value": 6}'), message(4, 3, 7, "change", '{"Value": 4}')]]
    stream = DeviceUpdateStream(spark, read_table(spark, sf0001, "sensor_map"), scratch, dt.timedelta(hours=1))
    for k, batch in enumerate(batches):
        stream.process(spark.createDataFrame(batch, MESSAGES_SCHEMA), k)
    stream.drain()
    assert [(r.seq, r.value, r.device_instance) for r in stream.updates().orderBy("seq").collect()] == [(2, 1.0, 4), (4, 4.0, 4)]
    # Two hours on all of them are final, and only the connection's end is left to know.
    late = (5, 10, at(0) + dt.timedelta(hours=3), at(0) + dt.timedelta(hours=3), "change", ":1.7", None, "/Soc", '{"Value": 3}')
    stream.process(spark.createDataFrame([late], MESSAGES_SCHEMA), len(batches))
    assert [r.seq for r in stream.updates().orderBy("seq").collect()] == [2, 4]
    assert spark.read.parquet(f"{scratch}/open/batch_id={len(batches)}").count() == 0
