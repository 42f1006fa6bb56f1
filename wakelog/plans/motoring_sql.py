"""Expected results of the motoring jobs, stated as DuckDB SQL over the fleet tables.

Independent of Spark: whole-vessel windows, DuckDB functions. Tests compare each job with
its statement.
"""

from __future__ import annotations

from wakelog.functions.geodesy import vincenty_sql
from wakelog.plans.annotated_sql import CLEAN_TELEMETRY

_CLEAN = f"({CLEAN_TELEMETRY}) t"

FILTER_GPS_FIX_SQL = f"""
SELECT * FROM {_CLEAN}
WHERE gps_lat IS NOT NULL AND gps_lon IS NOT NULL AND gps_speed IS NOT NULL
  AND NOT (gps_lat = 0 AND gps_lon = 0)
"""

FILTER_ELECTRICAL_SQL = f"""
SELECT * FROM ({FILTER_GPS_FIX_SQL}) g WHERE voltage IS NOT NULL AND "current" IS NOT NULL
"""

_SPEED = f"""
SELECT * FROM (SELECT *, gps_speed * 1.94384::DOUBLE AS speed_knots FROM ({FILTER_ELECTRICAL_SQL}) e) s
WHERE speed_knots <= 8.0::DOUBLE
"""

FILTER_SPEED_SQL = f"""
SELECT vessel_id, seq, ts, voltage, "current", gps_lat, gps_lon, gps_speed, speed_knots FROM ({_SPEED}) q
"""

_DRAW = f"""
SELECT *, -"current" AS current_consumption FROM ({_SPEED}) s WHERE "current" <= -0.3::DOUBLE
"""

FILTER_ENGINE_DRAW_SQL = f"""
SELECT vessel_id, seq, ts, voltage, "current", gps_lat, gps_lon, speed_knots, current_consumption
FROM ({_DRAW}) q
"""

_MOTORING = f"""
SELECT * FROM (SELECT *, voltage * current_consumption AS power_watts FROM ({_DRAW}) d) p
WHERE power_watts <= 11000.0::DOUBLE
"""

MOTORING_POWER_SQL = f"""
SELECT vessel_id, seq, ts, voltage, "current", gps_lat, gps_lon, speed_knots, current_consumption,
  power_watts FROM ({_MOTORING}) q
"""

_MOTION = f"""
SELECT *, moving AND coalesce(efficiency <= 2000.0::DOUBLE, false) AS in_subset
FROM (SELECT *, CASE WHEN moving THEN power_watts / speed_knots END AS efficiency
      FROM (SELECT *, speed_knots >= 0.5::DOUBLE AS moving FROM ({_MOTORING}) m) m1) m2
"""

CLASSIFY_MOTION_SQL = f"SELECT vessel_id, seq, ts, speed_knots, moving FROM ({_MOTION}) q"

MOTORING_EFFICIENCY_SQL = f"""
SELECT vessel_id, seq, ts, power_watts, speed_knots, efficiency, in_subset FROM ({_MOTION}) q
"""

_PREV = f"""
SELECT *, lag(ts) OVER w AS prev_ts, lag(gps_lat) OVER w AS prev_lat, lag(gps_lon) OVER w AS prev_lon
FROM ({_MOTION}) m WINDOW w AS (PARTITION BY vessel_id ORDER BY ts, seq)
"""

ENRICHED = f"""
SELECT *, coalesce(leg, 0.0::DOUBLE) AS distance_nm,
  (epoch_us(ts) - epoch_us(prev_ts)) / 1e6::DOUBLE AS dt_seconds,
  coalesce(epoch_us(ts) - epoch_us(prev_ts) <= 300000000, false) AS counted,
  coalesce(epoch_us(ts) - epoch_us(prev_ts) > 300000000, false) AS large_gap
FROM ({vincenty_sql(_PREV, "prev_lat", "prev_lon", "gps_lat", "gps_lon", "leg")}) g
"""

MOTORING_LEGS_SQL = f"SELECT vessel_id, seq, ts, distance_nm FROM ({ENRICHED}) q"

SAMPLING_GAPS_SQL = f"SELECT vessel_id, seq, ts, dt_seconds, counted, large_gap FROM ({ENRICHED}) q"

_STAGED = f"""
SELECT vessel_id, CASE
  WHEN NOT (gps_lat IS NOT NULL AND gps_lon IS NOT NULL AND gps_speed IS NOT NULL
            AND NOT (gps_lat = 0 AND gps_lon = 0)) THEN 'gps'
  WHEN voltage IS NULL OR "current" IS NULL THEN 'electrical'
  WHEN NOT (gps_speed * 1.94384::DOUBLE <= 8.0::DOUBLE) THEN 'speed'
  WHEN "current" >= 0 THEN 'charging'
  WHEN "current" > -0.3::DOUBLE THEN 'low_draw'
  WHEN NOT (voltage * -"current" <= 11000.0::DOUBLE) THEN 'power'
  ELSE 'kept' END AS stage
FROM {_CLEAN}
"""

CLEANING_FUNNEL_SQL = f"""
WITH v AS (SELECT DISTINCT vessel_id FROM telemetry),
s AS (SELECT * FROM (VALUES ('gps', 1), ('electrical', 2), ('speed', 3), ('charging', 4),
                            ('low_draw', 5), ('power', 6), ('kept', 7)) x(stage, stage_order)),
c AS (SELECT vessel_id, stage, count(*) AS n FROM ({_STAGED}) st GROUP BY vessel_id, stage)
SELECT v.vessel_id, s.stage, s.stage_order::INTEGER AS stage_order, coalesce(c.n, 0) AS rows
FROM v CROSS JOIN s LEFT JOIN c ON c.vessel_id = v.vessel_id AND c.stage = s.stage
"""

MOTORING_OVERVIEW_SQL = f"""
SELECT vessel_id, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
  sum(distance_nm) AS total_distance_nm FROM ({ENRICHED}) q GROUP BY vessel_id
"""

POWER_STATS_SQL = f"""
SELECT vessel_id, avg(power_watts) AS mean_power_w, max(power_watts) AS max_power_w,
  avg(power_watts) / 1000.0::DOUBLE AS mean_power_kw, max(power_watts) / 1000.0::DOUBLE AS max_power_kw
FROM ({_MOTORING}) q GROUP BY vessel_id
"""

MOVING_STATS_SQL = f"""
SELECT vessel_id, count_if(in_subset) AS subset_rows,
  avg(CASE WHEN in_subset THEN speed_knots END) AS mean_speed_knots,
  max(CASE WHEN in_subset THEN speed_knots END) AS max_speed_knots,
  avg(CASE WHEN in_subset THEN efficiency END) AS mean_efficiency
FROM ({_MOTION}) q GROUP BY vessel_id
"""

SPEED_BANDS_SQL = f"""
SELECT vessel_id,
  CASE band_order WHEN 0 THEN 'very_slow' WHEN 1 THEN 'slow' WHEN 2 THEN 'medium' WHEN 3 THEN 'fast' END
    AS band,
  band_order, avg(efficiency) AS mean_efficiency, avg(power_watts) AS mean_power_w, count(*) AS rows
FROM (SELECT *, CAST(floor(speed_knots / 2.0::DOUBLE) AS INTEGER) AS band_order
      FROM ({_MOTION}) m WHERE in_subset) b
WHERE band_order BETWEEN 0 AND 3
GROUP BY vessel_id, band_order
"""

OPERATION_BREAKDOWN_SQL = f"""
SELECT vessel_id, count(*) AS total_rows, count_if(NOT moving) AS idle_rows,
  count_if(moving) AS moving_rows,
  avg(CASE WHEN NOT moving THEN power_watts END) AS mean_idle_power_w,
  avg(CASE WHEN NOT moving THEN power_watts END) / 24.0::DOUBLE AS idle_amps
FROM ({_MOTION}) q GROUP BY vessel_id
"""

ENGINE_USAGE_SQL = f"""
SELECT vessel_id, coalesce(sum(CASE WHEN counted THEN dt_seconds END), 0.0) AS engine_seconds,
  coalesce(sum(CASE WHEN counted THEN dt_seconds END), 0.0) / 3600.0::DOUBLE AS engine_hours,
  count_if(large_gap) AS large_gaps,
  avg(CASE WHEN counted THEN dt_seconds END) AS mean_interval_s,
  coalesce(sum(CASE WHEN counted THEN distance_nm END), 0.0) AS counted_distance_nm
FROM ({ENRICHED}) q GROUP BY vessel_id HAVING count(*) >= 2
"""

ENERGY_ESTIMATE_SQL = f"""
SELECT vessel_id,
  CASE WHEN hours > 0 THEN mean_w * hours / 1000.0::DOUBLE END AS energy_kwh,
  CASE WHEN hours > 0 AND dist > 0 THEN dist / hours END AS engine_speed_knots
FROM (SELECT vessel_id, avg(power_watts) AS mean_w, sum(distance_nm) AS dist,
        coalesce(sum(CASE WHEN counted THEN dt_seconds END), 0.0) / 3600.0::DOUBLE AS hours
      FROM ({ENRICHED}) q GROUP BY vessel_id HAVING count(*) >= 2) a
"""

EFFICIENCY_HISTOGRAM_SQL = f"""
WITH sub AS (SELECT vessel_id, efficiency FROM ({_MOTION}) m WHERE in_subset),
rng AS (SELECT vessel_id,
          CASE WHEN min(efficiency) = max(efficiency) THEN min(efficiency) - 0.5 ELSE min(efficiency) END AS lo,
          CASE WHEN min(efficiency) = max(efficiency) THEN max(efficiency) + 0.5 ELSE max(efficiency) END AS hi
        FROM sub GROUP BY vessel_id),
cnt AS (SELECT s.vessel_id,
          least(CAST(floor((efficiency - lo) / ((hi - lo) / 50.0::DOUBLE)) AS INTEGER) + 1, 50) AS bin,
          count(*) AS n
        FROM sub s JOIN rng r USING (vessel_id) GROUP BY ALL)
SELECT r.vessel_id, b.bin::INTEGER AS bin, lo + (b.bin - 1) * ((hi - lo) / 50.0::DOUBLE) AS bin_low,
  lo + b.bin * ((hi - lo) / 50.0::DOUBLE) AS bin_high, coalesce(c.n, 0) AS rows
FROM rng r CROSS JOIN range(1, 51) b(bin) LEFT JOIN cnt c ON c.vessel_id = r.vessel_id AND c.bin = b.bin
"""

CHART_SERIES_SQL = f"""
SELECT vessel_id, 'efficiency_by_time' AS series, ts, NULL::DOUBLE AS x, efficiency AS y
FROM ({_MOTION}) a WHERE in_subset
UNION ALL
SELECT vessel_id, 'efficiency_by_speed', ts, speed_knots, efficiency FROM ({_MOTION}) b WHERE in_subset
UNION ALL
SELECT vessel_id, 'power_by_speed', ts, speed_knots, power_watts FROM ({_MOTION}) c
"""

EFFICIENCY_CHART_SQL = f"""
WITH points AS (SELECT vessel_id, seq, ts, efficiency FROM ({MOTORING_EFFICIENCY_SQL}) e WHERE in_subset),
placed AS (
  SELECT *, epoch_us(ts) - min(epoch_us(ts)) OVER v AS since, max(epoch_us(ts)) OVER v - min(epoch_us(ts)) OVER v AS whole
  FROM points WINDOW v AS (PARTITION BY vessel_id))
SELECT vessel_id, (CASE WHEN whole = 0 THEN 0 ELSE least(2250 * since // whole, 2249) END)::INTEGER AS pixel,
  count(*) AS points, min(ts) AS first_ts, arg_min(efficiency, (ts, seq)) AS first_value,
  max(ts) AS last_ts, arg_max(efficiency, (ts, seq)) AS last_value, min(efficiency) AS min_value, max(efficiency) AS max_value
FROM placed GROUP BY ALL
"""
