"""Expected results of the voyage, battery and device jobs, stated as DuckDB SQL."""

from __future__ import annotations

from wakelog.plans.annotated_sql import INCREMENTS, ROW_METRICS, SUMMARY_STATS_SQL
from wakelog.plans.bus_sql import CAPTURE_LOGS_SQL, MSGS, ROUTE_SIGNALS_SQL, SERVICE_LIFETIMES_SQL

BATTERY_LEDGER_SQL = f"""
WITH held AS (
  SELECT vessel_id, CAST(ts AS DATE) AS log_date, soc,
    CASE WHEN lag(valid_current) OVER w THEN lag("current") OVER w END AS amps,
    epoch_us(ts) - epoch_us(lag(ts) OVER w) AS us
  FROM ({ROW_METRICS}) r WINDOW w AS (PARTITION BY vessel_id ORDER BY ts, seq)),
counted AS (
  SELECT *, CASE WHEN amps IS NOT NULL AND us > 0 AND us <= 61000000 THEN us / 3.6e9::DOUBLE ELSE 0 END AS hours
  FROM held),
days AS (
  SELECT vessel_id, log_date, coalesce(sum(greatest(-amps, 0) * hours), 0) AS discharged_ah,
    coalesce(sum(greatest(amps, 0) * hours), 0) AS charged_ah, sum(hours) AS counted_hours, min(soc) AS min_soc
  FROM counted GROUP BY ALL)
SELECT d.*, discharged_ah / CASE WHEN battery_ah > 0 AND NOT isnan(battery_ah) THEN battery_ah END AS full_cycles
FROM days d LEFT JOIN vessels USING (vessel_id)
"""

POWER_CURVE_SQL = f"""
SELECT vessel_id, count(*) AS rows, exp(regr_intercept(ln(engine_watts), ln(speed_knots))) AS coefficient,
  regr_slope(ln(engine_watts), ln(speed_knots)) AS exponent,
  CASE WHEN min(engine_watts) < max(engine_watts)
       THEN power(corr(ln(engine_watts), ln(speed_knots)), 2) END AS r_squared
FROM ({ROW_METRICS}) r WHERE engine_efficiency IS NOT NULL AND speed_knots >= 0.5
GROUP BY vessel_id HAVING count(*) >= 3 AND min(speed_knots) < max(speed_knots)
"""

VOYAGE_LOGBOOK_SQL = f"""
WITH r AS MATERIALIZED (SELECT * FROM ({INCREMENTS}) i),
way AS (
  SELECT vessel_id, pos, ts, lag(ts) OVER (PARTITION BY vessel_id ORDER BY pos) AS before
  FROM r WHERE coalesce(speed_knots >= 0.5, false) OR (valid_current AND "current" <= -2)),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 300 SECOND THEN 1 ELSE 0 END)
    OVER (PARTITION BY vessel_id ORDER BY pos) AS voyage_no
  FROM way),
spans AS (SELECT vessel_id, voyage_no, min(pos) AS a, max(pos) AS b FROM numbered GROUP BY ALL)
SELECT r.vessel_id, CAST(voyage_no AS BIGINT) AS voyage_no, min(ts) AS started_at, max(ts) AS ended_at,
  arg_min(gps_lat, pos) FILTER (valid_gps) AS start_lat, arg_min(gps_lon, pos) FILTER (valid_gps) AS start_lon,
  arg_max(gps_lat, pos) FILTER (valid_gps) AS end_lat, arg_max(gps_lon, pos) FILTER (valid_gps) AS end_lon,
  coalesce(sum(distance_nm) FILTER (pos > a), 0) AS distance_nm,
  coalesce(sum(engine_us) FILTER (pos > a), 0) / 3.6e9::DOUBLE AS engine_hours,
  max(speed_knots) AS max_speed_knots
FROM r JOIN spans s ON r.vessel_id = s.vessel_id AND r.pos BETWEEN s.a AND s.b
GROUP BY r.vessel_id, voyage_no
"""

DEVICE_HEALTH_SQL = f"""
WITH u AS (SELECT vessel_id, max(ts) AS until FROM ({MSGS}) m GROUP BY vessel_id),
c AS (
  SELECT vessel_id, service_name, count(*) AS connections,
    sum(epoch_us(coalesce(to_ts, until)) - epoch_us(from_ts)) / 3.6e9::DOUBLE AS connected_hours
  FROM ({SERVICE_LIFETIMES_SQL}) l JOIN u USING (vessel_id) GROUP BY ALL),
h AS (
  SELECT vessel_id, service_name, count(*) AS readings, count(*) FILTER (value IS NULL) AS invalid_readings,
    max(ts) FILTER (value IS NOT NULL) AS last_reading_at
  FROM ({ROUTE_SIGNALS_SQL}) r GROUP BY ALL)
SELECT vessel_id, service_name, connections, connected_hours, coalesce(readings, 0) AS readings,
  coalesce(invalid_readings, 0) AS invalid_readings, last_reading_at
FROM c LEFT JOIN h USING (vessel_id, service_name)
"""

# The captured rows stand in for the telemetry table that the summary reads.
TRAFFIC_RUN_SQL = f"""
WITH telemetry AS (
  SELECT vessel_id, 0 AS seq, ts, soc, voltage, "current", gps_lat, gps_lon, gps_speed, NULL AS source_file
  FROM ({CAPTURE_LOGS_SQL}) c)
{SUMMARY_STATS_SQL}
"""
