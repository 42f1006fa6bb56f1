"""Late messages in an arrival order written by hand."""

import datetime as dt

from wakelog.streaming.late_audit import late_messages


def at(hour, minute, second=0):
    return dt.datetime(2025, 6, 1, hour, minute, second)


def test_late_messages_of_a_known_arrival_order(spark):
    rows = [
        (1, 1, at(10, 0), at(10, 1)), (1, 2, at(10, 30), at(10, 31)),
        (2, 1, at(23, 0), at(10, 40)),    # a clock ahead of time counts as 10:40
        (1, 3, at(10, 39), at(11, 5)),    # exactly the bound: not late
        (1, 4, at(10, 38, 59), at(11, 5)),  # late
        (1, 2, at(10, 30), at(11, 6)),    # delivered again
        (2, 2, at(9, 0), at(12, 0)), (2, 3, at(11, 59), at(12, 0))]  # the first is late
    messages = spark.createDataFrame(rows, "vessel_id long, seq long, ts timestamp_ntz, received_at timestamp_ntz")
    got = {(r.vessel_id, r.batch_start.hour): (r.messages, r.late_messages) for r in late_messages(messages).collect()}
    assert got == {(1, 10): (2, 0), (2, 10): (1, 0), (1, 11): (2, 1), (2, 12): (2, 1)}
