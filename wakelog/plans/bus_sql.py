"""Expected results of the bus-message jobs, as DuckDB SQL over ``messages`` and
``sensor_map``.

Independent of Spark: payloads are read with DuckDB's JSON functions, histories use
whole-vessel windows, and the as-of probe is a plain join with ``arg_max``.
"""

from __future__ import annotations

MSGS = """
SELECT vessel_id, seq, arg_min(ts, received_at) FILTER (WHERE ts IS NOT NULL) AS ts,
  min(received_at) AS received_at,
  arg_min(kind, received_at) FILTER (WHERE kind IS NOT NULL) AS kind,
  arg_min(sender_id, received_at) FILTER (WHERE sender_id IS NOT NULL) AS sender_id,
  arg_min(service_name, received_at) FILTER (WHERE service_name IS NOT NULL) AS service_name,
  arg_min(path, received_at) FILTER (WHERE path IS NOT NULL) AS path,
  arg_min(payload, received_at) FILTER (WHERE payload IS NOT NULL) AS payload
FROM messages GROUP BY vessel_id, seq
"""

READ_MESSAGES_SQL = f"SELECT * FROM ({MSGS}) m"

_OBJ = "json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'"

_RAW_ENTRIES = f"""
SELECT vessel_id, seq, ts, kind, sender_id, service_name, path, payload::JSON AS entry
FROM ({MSGS}) m WHERE kind = 'change' AND {_OBJ}
UNION ALL
SELECT vessel_id, seq, ts, kind, sender_id, service_name, e.key AS path, e.value AS entry
FROM (SELECT *, unnest(map_entries(CAST(payload::JSON AS MAP(VARCHAR, JSON)))) AS e
      FROM ({MSGS}) m WHERE kind IN ('batch', 'connect') AND {_OBJ}) x
"""

ENTRIES = f"""
SELECT vessel_id, seq, ts, kind, sender_id, service_name, path,
  CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(v AS DOUBLE) END AS value,
  CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END AS value_text,
  coalesce(json_type(v) = 'ARRAY' AND json_array_length(v) = 0, false) AS invalid,
  coalesce(entry ->> '$.Text', v::VARCHAR) AS text
FROM (SELECT *, json_extract(entry, '$.Value') AS v FROM ({_RAW_ENTRIES}) r) q
WHERE v IS NOT NULL
"""

DECODE_VALUES_SQL = f"SELECT vessel_id, seq, kind, path, value, value_text, invalid, text FROM ({ENTRIES}) e"

FLATTEN_MESSAGES_SQL = f"""
SELECT vessel_id, seq, ts, sender_id, path, value, text FROM ({ENTRIES}) e WHERE kind IN ('change', 'batch')
"""

_CLASS = "array_to_string(string_split(service_name, '.')[1:3], '.')"

FILTER_SERVICES_SQL = f"""
SELECT vessel_id, service_name, service_class, reason IS NULL AS admitted, reason FROM (
  SELECT vessel_id, service_name, {_CLASS} AS service_class,
    CASE WHEN starts_with(service_name, 'net.fleetbus.battery.ttyUSB0') THEN 'ignored'
         WHEN coalesce({_CLASS} NOT IN (SELECT service_class FROM sensor_map), true) THEN 'unsubscribed'
         END AS reason
  FROM (SELECT DISTINCT vessel_id, service_name FROM ({MSGS}) m WHERE kind = 'connect') d) f
"""

ACCEPTED = f"""
SELECT * FROM (
  SELECT c.vessel_id, c.seq, c.ts, c.service_name, c.sender_id, {_CLASS.replace('service_name', 'c.service_name')}
      AS service_class,
    CASE WHEN c.service_name IN ('net.fleetbus.settings', 'net.fleetbus.platform')
           OR starts_with(c.service_name, 'net.fleetbus.canbus.') THEN 0
         ELSE CAST(trunc(i.value) AS INTEGER) END AS device_instance
  FROM ({MSGS}) c
  SEMI JOIN ({FILTER_SERVICES_SQL}) f ON f.vessel_id = c.vessel_id AND f.service_name = c.service_name AND f.admitted
  LEFT JOIN (SELECT vessel_id, seq, any_value(value) AS value FROM ({ENTRIES}) e
             WHERE kind = 'connect' AND path = '/DeviceInstance' GROUP BY ALL) i
    ON i.vessel_id = c.vessel_id AND i.seq = c.seq
  WHERE c.kind = 'connect') a
WHERE device_instance IS NOT NULL
"""

SCAN_SNAPSHOT_SQL = f"""
SELECT a.vessel_id, a.seq, a.ts, a.service_name, a.sender_id, a.device_instance, s.path, s.code,
  e.value, e.seq IS NOT NULL AS seen
FROM ({ACCEPTED}) a JOIN sensor_map s ON s.service_class = a.service_class
LEFT JOIN (SELECT * FROM ({ENTRIES}) x WHERE kind = 'connect') e
  ON e.vessel_id = a.vessel_id AND e.seq = a.seq AND e.path = s.path
"""

SERVICE_LIFETIMES_SQL = f"""
SELECT a.vessel_id, a.service_name, a.service_class, a.sender_id, a.device_instance, a.seq AS from_seq,
  n.to_seq, a.ts AS from_ts, n.to_ts
FROM ({ACCEPTED}) a LEFT JOIN (
  SELECT vessel_id, seq, lead(seq) OVER w AS to_seq, lead(ts) OVER w AS to_ts
  FROM ({MSGS}) m WHERE kind IN ('connect', 'disconnect')
  WINDOW w AS (PARTITION BY vessel_id, service_name ORDER BY seq)) n
  ON n.vessel_id = a.vessel_id AND n.seq = a.seq
"""

RESOLVE_SENDER_SQL = f"""
SELECT u.vessel_id, u.seq, u.ts, u.sender_id, u.path, u.value, u.text, l.service_name, l.service_class,
  l.device_instance, l.from_seq
FROM ({FLATTEN_MESSAGES_SQL}) u JOIN ({SERVICE_LIFETIMES_SQL}) l
  ON u.vessel_id = l.vessel_id AND u.sender_id = l.sender_id AND l.from_seq < u.seq
 AND (l.to_seq IS NULL OR u.seq < l.to_seq)
"""

ROUTE_SIGNALS_SQL = f"""
SELECT r.vessel_id, r.seq, r.ts, r.service_name, r.device_instance, r.from_seq, r.path, s.code, r.value, r.text
FROM ({RESOLVE_SENDER_SQL}) r JOIN sensor_map s
  ON s.service_class = r.service_class AND s.path = r.path AND s.code IS NOT NULL
"""

WATCH_PATH_SQL = f"""
SELECT vessel_id, seq, ts, value, text FROM ({RESOLVE_SENDER_SQL}) r
WHERE service_name = 'net.fleetbus.gps.ve_ttyACM0' AND path = '/Speed'
"""

ACTIVE_SERVICES_SQL = f"""
SELECT vessel_id, service_name, service_class, device_instance FROM ({SERVICE_LIFETIMES_SQL}) l
WHERE from_ts <= TIMESTAMP '2025-06-15 12:00:00'
  AND (to_ts IS NULL OR TIMESTAMP '2025-06-15 12:00:00' < to_ts)
"""

PATHS_SEEN_SQL = f"""
SELECT l.vessel_id, l.service_name, l.from_seq, s.path,
  coalesce(sc.seen, false) OR EXISTS (
    SELECT 1 FROM ({RESOLVE_SENDER_SQL}) r WHERE r.vessel_id = l.vessel_id
      AND r.service_name = l.service_name AND r.from_seq = l.from_seq AND r.path = s.path) AS seen
FROM ({SERVICE_LIFETIMES_SQL}) l JOIN sensor_map s ON s.service_class = l.service_class
LEFT JOIN ({SCAN_SNAPSHOT_SQL}) sc ON sc.vessel_id = l.vessel_id AND sc.seq = l.from_seq AND sc.path = s.path
"""

SEED_VALUES_SQL = f"""
SELECT vessel_id, code, arg_min(value, seq) AS value, arg_min(service_name, seq) AS service_name,
  min(seq) AS seq
FROM ({SCAN_SNAPSHOT_SQL}) s WHERE code IS NOT NULL AND value IS NOT NULL GROUP BY vessel_id, code
"""

SUPPRESS_UNCHANGED_SQL = f"""
SELECT vessel_id, seq, ts, service_name, from_seq, path, code, value FROM (
  SELECT r.*, sc.value AS scan_value,
    row_number() OVER w AS rn, lag(r.value) OVER w AS prev_value
  FROM ({ROUTE_SIGNALS_SQL}) r
  LEFT JOIN ({SCAN_SNAPSHOT_SQL}) sc ON sc.vessel_id = r.vessel_id AND sc.seq = r.from_seq AND sc.path = r.path
  WINDOW w AS (PARTITION BY r.vessel_id, r.service_name, r.from_seq, r.path ORDER BY r.seq)) q
WHERE value IS DISTINCT FROM (CASE WHEN rn = 1 THEN scan_value ELSE prev_value END)
"""

_CODES = ("soc", "voltage", "current", "gps_lat", "gps_lon", "gps_speed")

_WRITES = f"""
SELECT vessel_id, seq, ts, code, value FROM ({SCAN_SNAPSHOT_SQL}) s WHERE code IS NOT NULL AND value IS NOT NULL
UNION ALL
SELECT vessel_id, seq, ts, code, value FROM ({SUPPRESS_UNCHANGED_SQL}) p
"""

_EVENTS = f"""
SELECT vessel_id, seq, ts,
  {', '.join(f"bool_or(code = '{c}') AS w_{c}, max(value) FILTER (WHERE code = '{c}') AS v_{c}" for c in _CODES)}
FROM ({_WRITES}) w GROUP BY vessel_id, seq, ts
"""

CARRY_FORWARD_SQL = f"""
SELECT vessel_id, seq, ts,
  {', '.join(f"(last_value(CASE WHEN w_{c} THEN {{'v': v_{c}}} END IGNORE NULLS) OVER w).v AS \"{c}\"" for c in _CODES)}
FROM ({_EVENTS}) e
WINDOW w AS (PARTITION BY vessel_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

THROTTLE_SNAPSHOTS_SQL = f"""
SELECT vessel_id, make_timestamp(tick * 1000000) AS ts,
  {', '.join(f'(arg_max({{{", ".join(repr(c) + ": " + chr(34) + c + chr(34) for c in _CODES)}}}, seq)).{c} AS "{c}"' for c in _CODES)}
FROM (SELECT *, CAST(ceil(epoch_us(ts) / 1000000.0) AS BIGINT) AS tick FROM ({CARRY_FORWARD_SQL}) c) t
GROUP BY vessel_id, tick
"""

HEARTBEAT_FILL_SQL = f"""
WITH t AS (SELECT *, lead(ts) OVER (PARTITION BY vessel_id ORDER BY ts) AS next_ts
           FROM ({THROTTLE_SNAPSHOTS_SQL}) x),
u AS (SELECT vessel_id, max(ts) AS until FROM ({MSGS}) m GROUP BY vessel_id)
SELECT vessel_id, ts, {', '.join(f'"{c}"' for c in _CODES)}, false AS heartbeat FROM t
UNION ALL
SELECT vessel_id, hb AS ts, {', '.join(f'"{c}"' for c in _CODES)}, true AS heartbeat FROM (
  SELECT t.*, unnest(generate_series(t.ts + INTERVAL 60 SECOND,
                                     coalesce(t.next_ts - INTERVAL 1 MICROSECOND, u.until),
                                     INTERVAL 60 SECOND)) AS hb
  FROM t JOIN u USING (vessel_id)) h
"""

CAPTURE_LOGS_SQL = f"""
SELECT vessel_id, CAST(ts AS DATE) AS log_date, ts, {', '.join(f'"{c}"' for c in _CODES)}, heartbeat
FROM ({HEARTBEAT_FILL_SQL}) h
"""

VALUE_AS_OF_SQL = f"""
WITH span AS (SELECT vessel_id, min(ts) AS a, max(ts) AS b FROM ({MSGS}) m GROUP BY vessel_id),
probes AS (SELECT vessel_id, unnest(generate_series(date_trunc('hour', a) +
             CASE WHEN date_trunc('hour', a) < a THEN INTERVAL 1 HOUR ELSE INTERVAL 0 HOUR END,
             date_trunc('hour', b), INTERVAL 1 HOUR)) AS probe_ts FROM span),
life AS (SELECT * FROM ({SERVICE_LIFETIMES_SQL}) l WHERE service_name = 'net.fleetbus.gps.ve_ttyACM0'),
ev AS (SELECT vessel_id, seq AS from_seq, seq, ts, value FROM ({SCAN_SNAPSHOT_SQL}) s
         WHERE service_name = 'net.fleetbus.gps.ve_ttyACM0' AND path = '/Speed'
       UNION ALL
       SELECT vessel_id, from_seq, seq, ts, value FROM ({RESOLVE_SENDER_SQL}) r
         WHERE service_name = 'net.fleetbus.gps.ve_ttyACM0' AND path = '/Speed'),
open_life AS (SELECT p.vessel_id, p.probe_ts, l.from_seq FROM probes p JOIN life l
                ON l.vessel_id = p.vessel_id AND l.from_ts <= p.probe_ts
               AND (l.to_ts IS NULL OR p.probe_ts < l.to_ts)),
latest AS (SELECT o.vessel_id, o.probe_ts, (arg_max({{'v': e.value}}, e.seq)).v AS value
           FROM open_life o JOIN ev e ON e.vessel_id = o.vessel_id AND e.from_seq = o.from_seq
            AND e.ts <= o.probe_ts GROUP BY o.vessel_id, o.probe_ts)
SELECT p.vessel_id, p.probe_ts, l.value FROM probes p LEFT JOIN latest l USING (vessel_id, probe_ts)
"""
