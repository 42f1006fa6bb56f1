"""Expected results of the daily-log jobs, as DuckDB SQL over ``telemetry``."""

WRITE_DAILY_LOGS_SQL = """
SELECT vessel_id, CAST(ts AS DATE) AS log_date, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM telemetry GROUP BY vessel_id, CAST(ts AS DATE)
"""

APPLY_RETENTION_SQL = """
SELECT vessel_id, CAST(ts AS DATE) AS log_date, max(ts) AS newest_ts,
  max(ts) < (SELECT max(ts) FROM telemetry) - INTERVAL 30 DAY AS expired
FROM telemetry GROUP BY vessel_id, CAST(ts AS DATE)
"""
