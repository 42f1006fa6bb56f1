"""Expected results of the log-file and profiler jobs, as DuckDB SQL over the tables."""

from __future__ import annotations

_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _clean(col: str) -> str:
    return rf"regexp_replace(regexp_replace({col}, '^\x{{FEFF}}', ''), '\r$', '')"


def _strip(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def _cell(name: str) -> str:
    return f"CASE WHEN list_position(header, '{name}') > 0 THEN cells[list_position(header, '{name}')] END"


def _number(name: str) -> str:
    s = _strip(_cell(name))
    return f"CASE WHEN regexp_matches({s}, '{_NUM}') THEN TRY_CAST({s} AS DOUBLE) END"


def _bad(name: str) -> str:
    c = _cell(name)
    s = _strip(c)
    return (f"coalesce({c} IS NOT NULL AND {s} <> '' AND lower({s}) <> 'nan' "
            f"AND NOT regexp_matches({s}, '{_NUM}'), false)")


_READINGS = ("soc", "voltage", "current", "gps_lat", "gps_lon", "gps_speed")

HEADERS = f"""
SELECT vessel_id, source_file, string_split({_clean('line')}, ',') AS header
FROM log_lines WHERE line_no = 1
"""

CELLS = f"""
SELECT d.vessel_id, d.source_file, d.line_no, string_split({_clean('d.line')}, ',') AS cells, h.header
FROM log_lines d LEFT JOIN ({HEADERS}) h USING (vessel_id, source_file)
WHERE d.line_no >= 2
"""

SCAN_LOGS_SQL = f"""
SELECT vessel_id, source_file, line_no, {_cell('timestamp')} AS "timestamp",
  {', '.join(f'{_number(c)} AS "{c}"' for c in _READINGS)}
FROM ({CELLS}) c
"""

ADMIT_FILES_SQL = f"""
WITH f AS (SELECT DISTINCT vessel_id, source_file FROM log_lines),
per AS (SELECT vessel_id, source_file, count(*) AS data_lines,
          count_if({' OR '.join(_bad(c) for c in _READINGS)}) AS non_numeric_lines
        FROM ({CELLS}) c GROUP BY vessel_id, source_file),
m AS (SELECT f.vessel_id, f.source_file,
        list_filter(['timestamp', 'soc', 'voltage', 'current', 'gps_lat', 'gps_lon', 'gps_speed'],
                    lambda x: NOT coalesce(list_contains(h.header, x), false)) AS missing_columns,
        coalesce(per.non_numeric_lines, 0) AS non_numeric_lines, coalesce(per.data_lines, 0) AS data_lines
      FROM f LEFT JOIN ({HEADERS}) h USING (vessel_id, source_file)
      LEFT JOIN per USING (vessel_id, source_file))
SELECT vessel_id, source_file,
  len(missing_columns) = 0 AND non_numeric_lines = 0 AS admitted,
  CASE WHEN len(missing_columns) > 0 THEN 'missing_columns'
       WHEN non_numeric_lines > 0 THEN 'non_numeric' END AS reason,
  missing_columns, non_numeric_lines, data_lines
FROM m
"""

_ADMITTED = f"SELECT vessel_id, source_file FROM ({ADMIT_FILES_SQL}) a WHERE admitted"

_TS_EXPR = (f"CASE WHEN regexp_matches({_strip(_cell('timestamp'))}, '{_TS}') "
            f"THEN TRY_CAST(replace({_strip(_cell('timestamp'))}, 'T', ' ') AS TIMESTAMP) END")

PARSE_TIMESTAMPS_SQL = f"""
SELECT vessel_id, source_file, line_no, {_TS_EXPR} AS ts, {_TS_EXPR} IS NOT NULL AS ts_ok
FROM ({CELLS}) c
"""

FILE_LINEAGE_SQL = f"""
WITH per AS (SELECT a.vessel_id, a.source_file,
               (SELECT count(*) FROM log_lines l WHERE l.vessel_id = a.vessel_id
                 AND l.source_file = a.source_file AND l.line_no >= 2) AS rows
             FROM ({_ADMITTED}) a)
SELECT vessel_id, source_file, rows FROM per
UNION ALL
SELECT vessel_id, NULL, sum(rows)::BIGINT FROM per GROUP BY vessel_id
"""

INGEST_LOGS_SQL = f"""
SELECT * FROM (
  SELECT vessel_id, source_file, line_no, {_TS_EXPR} AS ts,
    {', '.join(f'{_number(c)} AS "{c}"' for c in _READINGS)}
  FROM ({CELLS}) c SEMI JOIN ({_ADMITTED}) a USING (vessel_id, source_file)) q
WHERE ts IS NOT NULL
"""

UNION_LOGS_SQL = f"""
SELECT vessel_id, source_file, line_no, {_cell('timestamp')} AS "timestamp",
  {', '.join(f'{_number(c)} AS "{c}"' for c in _READINGS + ('temperature',))}
FROM ({CELLS}) c SEMI JOIN ({_ADMITTED}) a USING (vessel_id, source_file)
"""

_PROFILE_COLUMNS = """
  count(*) AS rows, min("current") AS min_current, max("current") AS max_current,
  count_if("current" < 0) AS negative_rows,
  100.0 * count_if("current" < 0) / count(*) AS negative_pct,
  count_if("current" <= -2.0) AS engine_rows,
  min(CASE WHEN "current" <= -2.0 THEN "current" END) AS engine_min_current,
  max(CASE WHEN "current" <= -2.0 THEN "current" END) AS engine_max_current
"""

_TEL = """(SELECT vessel_id, source_file, CASE WHEN isnan("current") THEN NULL ELSE "current" END AS "current"
           FROM telemetry) t"""

CURRENT_PROFILE_SQL = f"SELECT vessel_id, source_file, {_PROFILE_COLUMNS} FROM {_TEL} GROUP BY ALL"

ENGINE_SHARE_SQL = f"""
SELECT vessel_id, count(*) AS rows, count_if("current" <= -2.0) AS engine_rows,
  100.0 * count_if("current" <= -2.0) / count(*) AS engine_pct
FROM {_TEL} GROUP BY vessel_id
"""

FIRST_FILES_SQL = f"""
WITH f AS (SELECT vessel_id, source_file,
             row_number() OVER (PARTITION BY vessel_id ORDER BY source_file) AS r
           FROM (SELECT DISTINCT vessel_id, source_file FROM telemetry) d)
SELECT vessel_id, source_file, {_PROFILE_COLUMNS}
FROM {_TEL} SEMI JOIN (SELECT * FROM f WHERE r <= 5) f2 USING (vessel_id, source_file) GROUP BY ALL
"""

PROFILER_RUN_SQL = f"""
WITH f AS (SELECT vessel_id, source_file,
             row_number() OVER (PARTITION BY vessel_id ORDER BY source_file) AS r
           FROM ({HEADERS}) h WHERE list_contains(header, 'current')),
s AS (SELECT vessel_id, source_file, {_number('current')} AS "current"
      FROM ({CELLS}) c SEMI JOIN (SELECT * FROM f WHERE r <= 5) f2 USING (vessel_id, source_file)),
g AS (SELECT vessel_id, source_file, {_PROFILE_COLUMNS} FROM s GROUP BY ALL),
p AS (SELECT f2.vessel_id, f2.source_file, coalesce(g.rows, 0) AS rows, g.min_current, g.max_current,
        coalesce(g.negative_rows, 0) AS negative_rows, g.negative_pct, coalesce(g.engine_rows, 0) AS engine_rows,
        g.engine_min_current, g.engine_max_current
      FROM (SELECT * FROM f WHERE r <= 5) f2 LEFT JOIN g USING (vessel_id, source_file))
SELECT *, CASE WHEN rows > 0 THEN 100.0 * engine_rows / rows END AS engine_pct FROM p
UNION ALL
SELECT vessel_id, NULL, sum(rows)::BIGINT, NULL, NULL, NULL, NULL, sum(engine_rows)::BIGINT, NULL, NULL,
  CASE WHEN sum(rows) > 0 THEN 100.0 * sum(engine_rows) / sum(rows) END FROM p GROUP BY vessel_id
"""
