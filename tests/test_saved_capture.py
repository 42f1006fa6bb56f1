"""Capture resumed from saved states against one capture of everything."""

import datetime as dt

from pyspark.sql import functions as F

from wakelog.operators import bus as B
from wakelog.plans import bus_jobs
from wakelog.plans.saved_capture import SavedCapture, capture_state_snapshots
from wakelog.sources.tables import MESSAGES_SCHEMA, read_table

BATTERY, GPS = "net.fleetbus.battery.ttyUSB1", "net.fleetbus.gps.ve_ttyACM0"


def rows_of(df):
    return sorted((tuple(map(str, r)) for r in df.collect()))


def made_up_messages(spark):
    """Made up: three days of one boat, with a write in the last tick before midnight and one at midnight."""
    day = dt.datetime(2025, 6, 1)
    scan = '{"/DeviceInstance": {"Value": 1}, "/Soc": {"Value": 50}, "/Dc/0/Voltage": {"Value": []}}'
    rows = [
        (1, day + dt.timedelta(hours=23, minutes=50), "connect", ":1.1", BATTERY, None, scan),
        (2, day + dt.timedelta(hours=23, minutes=59, seconds=59.5), "change", ":1.1", None, "/Soc", '{"Value": 51}'),
        (3, day + dt.timedelta(days=1), "change", ":1.1", None, "/Dc/0/Voltage", '{"Value": 50}'),
        (4, day + dt.timedelta(days=1, minutes=1), "change", ":1.1", None, "/Soc", '{"Value": []}'),
        (5, day + dt.timedelta(days=1, minutes=2), "change", ":1.1", None, "/Dc/0/Voltage", '{"Value": 50}'),
        (6, day + dt.timedelta(days=2), "disconnect", None, BATTERY, None, None)]
    return spark.createDataFrame([(9, seq, ts, ts, *rest) for seq, ts, *rest in rows], MESSAGES_SCHEMA)


def test_states_of_a_known_boat(spark, sf0001, scratch):
    saved = SavedCapture(spark, read_table(spark, sf0001, "sensor_map"), scratch)
    messages = made_up_messages(spark)
    saved.update(messages, messages, 0)
    first, second, third = sorted(saved.states().collect(), key=lambda r: r.log_date)
    midnight = dt.datetime(2025, 6, 2)
    assert [tuple(c) for c in first.connections] == [(1, BATTERY, ":1.1")] == [tuple(c) for c in second.connections]
    assert [tuple(v) for v in first.last_values] == [(1, "/Dc/0/Current", None), (1, "/Dc/0/Voltage", None), (1, "/Soc", 51.0)]
    assert [tuple(v) for v in second.last_values] == [(1, "/Dc/0/Current", None), (1, "/Dc/0/Voltage", 50.0), (1, "/Soc", None)]
    assert (first.last_seq, first.soc, first.voltage, first.last_tick) == (2, 51.0, None, midnight)
    assert (second.last_seq, second.soc, second.voltage, second.last_tick) == (5, None, 50.0, midnight + dt.timedelta(minutes=1))
    assert (third.last_seq, third.connections, third.last_values, third.voltage) == (6, [], [], 50.0)


def test_resumed_capture_equals_one_capture(spark, sf0001, scratch):
    sensors = read_table(spark, sf0001, "sensor_map")
    recorded = read_table(spark, sf0001, "messages").unionByName(made_up_messages(spark)).persist()
    days = [r[0] for r in recorded.select(F.to_date("ts")).distinct().orderBy(F.to_date("ts")).collect()]
    middle, late = days[len(days) // 2], days[len(days) // 3]
    # The latecomers are one message in fifty of a third of the days.
    is_late = (F.to_date("ts") < F.lit(late)) & (F.xxhash64("vessel_id", "seq") % 50 == 0)
    parts = [recorded.where((F.to_date("ts") < F.lit(middle)) & ~is_late), recorded.where(F.to_date("ts") >= F.lit(middle)),
             recorded.where(is_late)]
    resumed, so_far = SavedCapture(spark, sensors, f"{scratch}/resumed"), None
    for number, part in enumerate(parts):
        so_far = part if so_far is None else so_far.unionByName(part)
        resumed.update(so_far, part, number)
    at_once = SavedCapture(spark, sensors, f"{scratch}/at-once")
    at_once.update(recorded, recorded, 0)
    assert rows_of(resumed.states()) == rows_of(at_once.states())
    whole = bus_jobs.snapshots(bus_jobs.B.read_messages(recorded), sensors).withColumn("log_date", F.to_date("ts"))
    whole = rows_of(whole.select(*bus_jobs.CAPTURE_COLUMNS))
    assert rows_of(at_once.rows()) == whole
    assert rows_of(resumed.rows()) == whole


def test_every_day_with_messages_has_a_state(spark, odd):
    days = read_table(spark, odd, "messages").select("vessel_id", F.to_date("ts")).distinct()
    assert capture_state_snapshots(spark, odd).count() == days.count()
