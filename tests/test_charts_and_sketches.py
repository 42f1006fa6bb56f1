"""Charts of bounded width, and quantiles from stored sketches."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

from oracle import assert_same
from wakelog.operators.motoring import efficiency_chart
from wakelog.plans import motoring_jobs, motoring_sql
from wakelog.sources.current_sketches import QUANTILES, CurrentSketches, current_quantiles
from wakelog.sources.tables import read_telemetry


def test_pixels_of_a_known_line(spark):
    start = dt.datetime(2025, 6, 1)
    line = [(1, k, start + dt.timedelta(seconds=s), v, True) for k, (s, v) in enumerate(
        [(0, 5.0), (1, 9.0), (1, 2.0), (2.4, 7.0), (2.5, 1.0), (10, 3.0)])] + [(2, 0, start, 4.0, True), (1, 9, start, 0.0, False)]
    rows = spark.createDataFrame(line, "vessel_id long, seq long, ts timestamp_ntz, efficiency double, in_subset boolean")
    got = {(r.vessel_id, r.pixel): (r.points, r.first_value, r.last_value, r.min_value, r.max_value)
           for r in efficiency_chart(rows, width=4).collect()}
    assert got == {(1, 0): (4, 5.0, 7.0, 2.0, 9.0), (1, 1): (1, 1.0, 1.0, 1.0, 1.0), (1, 3): (1, 3.0, 3.0, 3.0, 3.0),
                   (2, 0): (1, 4.0, 4.0, 4.0, 4.0)}


def test_chart_keeps_every_point_of_the_series(spark, sf0001):
    chart = motoring_jobs.efficiency_chart(spark, sf0001)
    series = motoring_jobs.chart_series(spark, sf0001).where("series = 'efficiency_by_time'")
    assert chart.groupBy().sum("points").first()[0] == series.count()
    assert_same(chart, sf0001, motoring_sql.EFFICIENCY_CHART_SQL)


def assert_close(groups, quantiles):
    assert {(r.level, r.vessel_id, r.source_file) for r in quantiles} == set(groups)
    for r in quantiles:
        readings = sorted(groups[r.level, r.vessel_id, r.source_file])
        assert r.readings == len(readings)
        for name, q in QUANTILES.items():
            below, upto = bisect_left(readings, r[name]), bisect_right(readings, r[name])
            assert below < upto and below <= (q + 0.01) * len(readings) and upto >= (q - 0.01) * len(readings)


def by_level(rows):
    groups = defaultdict(list)
    for vessel, file, current in rows:
        if current is not None:
            for key in (("file", vessel, file), ("vessel", vessel, None), ("fleet", None, None)):
                groups[key].append(current)
    return groups


def test_quantiles_are_within_a_hundredth(spark, sf001):
    rows = [tuple(r) for r in read_telemetry(spark, sf001).select("vessel_id", "source_file", "current").collect()]
    assert_close(by_level(rows), current_quantiles(spark, sf001).collect())


def test_a_file_loaded_again_replaces_its_sketch(spark, scratch):
    schema = "vessel_id long, source_file string, current double"
    sketches = CurrentSketches(spark, f"{scratch}/sketches")
    sketches.load(spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "a", None), (3, "a", 8.0)], schema), 0)
    sketches.load(spark.createDataFrame([(1, "a", 5.0), (1, "a", 6.0), (3, "a", float("nan"))], schema), 1)
    assert_close(by_level([(1, "a", 5.0), (1, "a", 6.0), (1, "b", 2.0)]), sketches.quantiles().collect())
