"""Expected results of the annotated jobs, stated as DuckDB SQL over the fleet tables.

These statements are independent of Spark: they use whole-vessel windows and DuckDB's own
functions, and tests compare each job with its statement. Relations are the table names
(``telemetry``, ``vessels``).
"""

from __future__ import annotations

from wakelog.functions.geodesy import vincenty_sql

# Telemetry with NaN readings as NULL.
CLEAN_TELEMETRY = """
SELECT vessel_id, seq, ts,
  CASE WHEN isnan(soc) THEN NULL ELSE soc END AS soc,
  CASE WHEN isnan(voltage) THEN NULL ELSE voltage END AS voltage,
  CASE WHEN isnan("current") THEN NULL ELSE "current" END AS "current",
  CASE WHEN isnan(gps_lat) THEN NULL ELSE gps_lat END AS gps_lat,
  CASE WHEN isnan(gps_lon) THEN NULL ELSE gps_lon END AS gps_lon,
  CASE WHEN isnan(gps_speed) THEN NULL ELSE gps_speed END AS gps_speed,
  source_file
FROM telemetry
"""

# Row-level flags, speed and engine columns.
ROW_METRICS = f"""
SELECT *,
  valid_voltage AND valid_current AND "current" < 0 AND abs(voltage * "current") > 11000.0::DOUBLE
    AS over_power,
  CASE WHEN engine_watts > 0 AND NOT engine_idling AND speed_knots > 0
       THEN engine_watts / speed_knots END AS engine_efficiency
FROM (
  SELECT *,
    CASE WHEN engine_on AND abs(voltage * "current") <= 11000.0::DOUBLE
         THEN abs(voltage * "current") ELSE 0.0::DOUBLE END AS engine_watts,
    CASE WHEN engine_on AND abs(voltage * "current") <= 11000.0::DOUBLE
         THEN -"current" ELSE 0.0::DOUBLE END AS engine_current,
    engine_on AND "current" >= -0.5::DOUBLE AS engine_idling
  FROM (
    SELECT *, valid_voltage AND valid_current AND "current" < 0 AS engine_on
    FROM (
      SELECT *,
        coalesce(voltage BETWEEN 45.0::DOUBLE AND 70.0::DOUBLE, false) AS valid_voltage,
        coalesce("current" BETWEEN -300.0::DOUBLE AND 300.0::DOUBLE, false) AS valid_current,
        coalesce(gps_lat <> 0 AND gps_lon <> 0 AND gps_lat BETWEEN -90.0::DOUBLE AND 90.0::DOUBLE
                 AND gps_lon BETWEEN -180.0::DOUBLE AND 180.0::DOUBLE, false) AS valid_gps,
        CASE WHEN gps_speed > 0 AND gps_speed * 1.94384::DOUBLE <= 12.0::DOUBLE
             THEN gps_speed * 1.94384::DOUBLE END AS speed_knots
      FROM ({CLEAN_TELEMETRY}) c0) c1) c2) c3
"""

_PREVIOUS = f"""
SELECT *,
  row_number() OVER w AS pos,
  lag(ts) OVER w AS prev_ts,
  lag(engine_on) OVER w AS prev_on,
  lag(engine_idling) OVER w AS prev_idle,
  last_value(CASE WHEN valid_gps THEN gps_lat END IGNORE NULLS)
    OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_lat,
  last_value(CASE WHEN valid_gps THEN gps_lon END IGNORE NULLS)
    OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_lon
FROM ({ROW_METRICS}) r
WINDOW w AS (PARTITION BY vessel_id ORDER BY ts, seq)
"""

# Per-row legs and hour-meter increments (microseconds).
INCREMENTS = f"""
SELECT *,
  CASE WHEN valid_gps AND leg IS NOT NULL AND leg <= 0.1::DOUBLE THEN leg ELSE 0.0::DOUBLE END
    AS distance_nm,
  CASE WHEN engine_on AND coalesce(prev_on, false) AND dt_us > 0 AND dt_us <= 61000000
       THEN dt_us ELSE 0 END AS engine_us,
  CASE WHEN engine_on AND engine_idling AND coalesce(prev_on, false) AND coalesce(prev_idle, false)
       AND dt_us > 0 AND dt_us <= 61000000 THEN dt_us ELSE 0 END AS idle_us
FROM (
  SELECT *, epoch_us(ts) - epoch_us(prev_ts) AS dt_us
  FROM ({vincenty_sql(_PREVIOUS, "prev_lat", "prev_lon", "gps_lat", "gps_lon", "leg", iterations=3)}) g) i
"""

# The full annotated table with running totals.
ANNOTATED = f"""
SELECT *,
  sum(distance_nm) OVER w AS cumulative_distance_nm,
  sum(engine_us) OVER w / 1e6::DOUBLE AS engine_seconds,
  sum(engine_us) OVER w / 1e6::DOUBLE / 3600.0::DOUBLE AS engine_hours,
  sum(idle_us) OVER w / 1e6::DOUBLE AS engine_idling_seconds,
  sum(idle_us) OVER w / 1e6::DOUBLE / 3600.0::DOUBLE AS engine_idling_hours
FROM ({INCREMENTS}) a
WINDOW w AS (PARTITION BY vessel_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FLAG_VALIDITY_SQL = f"""
SELECT vessel_id, seq, ts, valid_voltage, valid_current, valid_gps FROM ({ROW_METRICS}) q
"""

SPEED_KNOTS_SQL = f"SELECT vessel_id, seq, ts, speed_knots FROM ({ROW_METRICS}) q"

ENGINE_POWER_SQL = f"""
SELECT vessel_id, seq, ts, engine_on, engine_watts, engine_current FROM ({ROW_METRICS}) q
"""

ENGINE_IDLING_SQL = f"SELECT vessel_id, seq, ts, engine_idling FROM ({ROW_METRICS}) q"

ENGINE_EFFICIENCY_SQL = f"SELECT vessel_id, seq, ts, engine_efficiency FROM ({ROW_METRICS}) q"

TRACK_LEGS_SQL = f"SELECT vessel_id, seq, ts, distance_nm FROM ({INCREMENTS}) q"

ODOMETER_SQL = f"SELECT vessel_id, seq, ts, distance_nm, cumulative_distance_nm FROM ({ANNOTATED}) q"

ENGINE_HOUR_METER_SQL = f"SELECT vessel_id, seq, ts, engine_seconds, engine_hours FROM ({ANNOTATED}) q"

IDLE_HOUR_METER_SQL = f"""
SELECT vessel_id, seq, ts, engine_idling_seconds, engine_idling_hours FROM ({ANNOTATED}) q
"""

ORDER_BY_TIME_SQL = """
SELECT vessel_id, seq, ts,
  row_number() OVER (PARTITION BY vessel_id ORDER BY ts, seq) - 1 AS row_index
FROM telemetry
"""

EXPORT_PROCESSED_SQL = f"""
SELECT vessel_id, seq, ts, soc, voltage, "current", gps_lat, gps_lon, gps_speed, source_file,
  distance_nm, cumulative_distance_nm, speed_knots, engine_watts, engine_current, engine_idling,
  engine_seconds, engine_hours, engine_idling_seconds, engine_idling_hours, engine_efficiency
FROM ({ANNOTATED}) q
"""

QUALITY_COUNTS_SQL = f"""
SELECT vessel_id, count(*) AS rows,
  count_if(NOT valid_voltage) AS invalid_voltage,
  count_if(NOT valid_current) AS invalid_current,
  count_if(NOT valid_gps) AS invalid_gps,
  count_if(gps_speed > 0 AND gps_speed * 1.94384::DOUBLE > 12.0::DOUBLE) AS over_speed,
  count_if(over_power) AS over_power
FROM ({ROW_METRICS}) q GROUP BY vessel_id
"""

SUMMARY_COLUMNS = """
  sum(distance_nm) AS total_distance_nm,
  sum(engine_us) / 1e6::DOUBLE / 3600.0::DOUBLE AS total_engine_hours,
  sum(idle_us) / 1e6::DOUBLE / 3600.0::DOUBLE AS total_idling_hours,
  avg(engine_efficiency) AS avg_engine_efficiency,
  max(speed_knots) AS max_speed_knots,
  avg(CASE WHEN engine_watts > 0 THEN engine_watts END) AS avg_engine_power,
  max(CASE WHEN engine_watts > 0 THEN engine_watts END) AS max_engine_power,
  count(*) AS data_points,
  count_if(valid_gps) AS valid_gps_points,
  count(engine_efficiency) AS efficiency_data_points
"""

SUMMARY_STATS_SQL = f"""
SELECT vessel_id, {SUMMARY_COLUMNS} FROM ({INCREMENTS}) q GROUP BY vessel_id
"""

EFFICIENCY_STATS_SQL = f"""
SELECT vessel_id, count(engine_efficiency) AS efficiency_rows,
  avg(engine_efficiency) AS efficiency_mean, min(engine_efficiency) AS efficiency_min,
  max(engine_efficiency) AS efficiency_max
FROM ({ROW_METRICS}) q GROUP BY vessel_id
"""

_BINNED = f"""
SELECT *, CAST(ceil(speed_knots) - 1 AS INTEGER) AS speed_bin
FROM ({ROW_METRICS}) q WHERE engine_efficiency IS NOT NULL
"""

EFFICIENCY_CURVE_SQL = f"""
SELECT vessel_id, speed_bin,
  printf('%.1f-%.1f', speed_bin::DOUBLE, speed_bin::DOUBLE + 1) AS speed_range,
  avg(engine_efficiency) AS efficiency_mean, stddev_samp(engine_efficiency) AS efficiency_std,
  count(*) AS rows, avg(engine_watts) AS power_mean, avg(voltage) AS voltage_mean
FROM ({_BINNED}) b GROUP BY vessel_id, speed_bin HAVING count(*) >= 3
"""

THEORETICAL_RANGE_SQL = f"""
SELECT vessel_id, speed_bin, speed_range, speed_bin + 0.5::DOUBLE AS bin_center,
  300.0::DOUBLE * voltage_mean / power_mean * (speed_bin + 0.5::DOUBLE) AS range_nm
FROM ({EFFICIENCY_CURVE_SQL}) c
"""

FLEET_EFFICIENCY_CURVE_SQL = f"""
SELECT speed_bin, printf('%.1f-%.1f', speed_bin::DOUBLE, speed_bin::DOUBLE + 1) AS speed_range,
  count(*) AS rows, count(DISTINCT vessel_id) AS vessels,
  avg(engine_efficiency) AS efficiency_mean, stddev_samp(engine_efficiency) AS efficiency_std,
  avg(engine_watts) AS power_mean, avg(voltage) AS voltage_mean,
  300.0::DOUBLE * avg(voltage) / avg(engine_watts) * (speed_bin + 0.5::DOUBLE) AS range_nm
FROM ({_BINNED}) b GROUP BY speed_bin HAVING count(*) >= 3
"""

DAILY_VESSEL_SUMMARY_SQL = f"""
SELECT vessel_id, CAST(ts AS DATE) AS log_date, count(*) AS rows,
  sum(distance_nm) AS distance_nm,
  sum(engine_us) / 1e6::DOUBLE / 3600.0::DOUBLE AS engine_hours,
  sum(idle_us) / 1e6::DOUBLE / 3600.0::DOUBLE AS idling_hours,
  max(speed_knots) AS max_speed_knots,
  avg(CASE WHEN engine_watts > 0 THEN engine_watts END) AS avg_engine_power
FROM ({INCREMENTS}) q GROUP BY vessel_id, CAST(ts AS DATE)
"""

FLEET_SUMMARY_SQL = f"""
SELECT v.vessel_id, regexp_replace(v.vessel_name, '^\\s+|\\s+$', '', 'g') AS vessel_name, v.home_port,
  v.system_voltage, coalesce(s.total_distance_nm, 0.0) AS total_distance_nm,
  coalesce(s.total_engine_hours, 0.0) AS total_engine_hours,
  coalesce(s.total_idling_hours, 0.0) AS total_idling_hours, coalesce(s.data_points, 0) AS data_points
FROM vessels v LEFT JOIN ({SUMMARY_STATS_SQL}) s USING (vessel_id)
"""

PORT_SUMMARY_SQL = f"""
SELECT home_port, count(*) AS vessels, count_if(data_points > 0) AS active_vessels,
  sum(total_distance_nm) AS total_distance_nm, sum(total_engine_hours) AS total_engine_hours
FROM ({FLEET_SUMMARY_SQL}) f GROUP BY home_port
"""

DAILY_ENGINE_HOURS_SQL = f"""
SELECT *, sum(engine_seconds) OVER w AS total_engine_seconds, sum(idling_seconds) OVER w AS total_idling_seconds
FROM (
  SELECT vessel_id, CAST(ts AS DATE) AS log_date, max(ts) AS last_ts, sum(engine_us) / 1e6::DOUBLE AS engine_seconds,
    sum(idle_us) / 1e6::DOUBLE AS idling_seconds
  FROM ({INCREMENTS}) q GROUP BY ALL) d
WINDOW w AS (PARTITION BY vessel_id ORDER BY log_date)
"""
