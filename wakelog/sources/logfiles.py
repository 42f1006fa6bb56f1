"""Raw CSV log files, held one text line per row, read into typed readings.

A file is the lines of one ``(vessel_id, source_file)``; line 1 is its header. Files name
their columns in different orders and sometimes add or lack one, so cells are bound to
columns by *header name*: the header line of each file is joined to its data lines and
each wanted column is picked with ``array_position`` on the header. Reading CSV with a
fixed schema would bind by position and silently swap columns.

Everything is column expressions over the lines; the only per-file table (one header row
per file) is small next to the lines and is joined on the file key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakelog.config import REQUIRED_LOG_COLUMNS, SENSOR_CODES

FILE_KEY = ("vessel_id", "source_file")

# A number: optional sign, digits with an optional fraction (or a bare fraction), optional
# exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted timestamp text: date, 'T' or one space, time, optional 1-6 fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"^\uFEFF", ""), "\r$", "")


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_number(cell: Column) -> Column:
    """A cell as a double when it is a number, else null ('nan', empty, text)."""
    s = _strip(cell)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def non_numeric(cell: Column) -> Column:
    """True when a present cell is neither empty, 'nan' (any case) nor a number."""
    s = _strip(cell)
    return (cell.isNotNull() & (s != "") & (F.lower(s) != "nan") & ~s.rlike(NUMBER_PATTERN))


def parse_timestamp(text: Column) -> Column:
    """Local timestamp from the accepted written forms, else null."""
    s = _strip(text)
    return F.when(s.rlike(TIMESTAMP_PATTERN),
                  F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header cells as an array."""
    return (lines.where(F.col("line_no") == 1)
            .select(*FILE_KEY, F.split(clean_line(F.col("line")), ",", -1).alias("header")))


def files(lines: DataFrame) -> DataFrame:
    """One row per file with its header (null when the file has no header line)."""
    keys = lines.select(*FILE_KEY).distinct()
    return keys.join(headers(lines), list(FILE_KEY), "left")


def cells(lines: DataFrame) -> DataFrame:
    """Data lines with their cells and their file's header."""
    data = (lines.where(F.col("line_no") >= 2)
            .select(*FILE_KEY, "line_no", F.split(clean_line(F.col("line")), ",", -1).alias("cells")))
    return data.join(headers(lines), list(FILE_KEY), "left")


def cell(name: str) -> Column:
    """The cell under header ``name``, null when the file lacks the column or the line is short."""
    idx = F.coalesce(F.array_position(F.col("header"), name), F.lit(0)).cast("int")
    return F.when(idx > 0, F.try_element_at(F.col("cells"), idx))


def scan(lines: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every data line as typed readings, columns bound by header name."""
    readings = [parse_number(cell(c)).alias(c) for c in SENSOR_CODES + tuple(extra_columns)]
    return cells(lines).select(*FILE_KEY, "line_no", cell("timestamp").alias("timestamp"), *readings)


def admission(lines: DataFrame) -> DataFrame:
    """Per file: admitted or not, with the reason, missing columns and non-numeric lines."""
    bad_line = F.lit(False)
    for c in SENSOR_CODES:
        bad_line = bad_line | F.coalesce(non_numeric(cell(c)), F.lit(False))
    per_file = (cells(lines)
                .groupBy(*FILE_KEY)
                .agg(F.count(F.lit(1)).alias("data_lines"),
                     F.count_if(bad_line).alias("non_numeric_lines")))
    required = F.array(*[F.lit(c) for c in REQUIRED_LOG_COLUMNS])
    missing = F.filter(required, lambda x: ~F.coalesce(F.array_contains(F.col("header"), x),
                                                        F.lit(False)))
    out = (files(lines).join(per_file, list(FILE_KEY), "left")
           .select(*FILE_KEY, missing.alias("missing_columns"),
                   F.coalesce(F.col("non_numeric_lines"), F.lit(0).cast("long")).alias("non_numeric_lines"),
                   F.coalesce(F.col("data_lines"), F.lit(0).cast("long")).alias("data_lines")))
    reason = (F.when(F.size("missing_columns") > 0, F.lit("missing_columns"))
              .when(F.col("non_numeric_lines") > 0, F.lit("non_numeric")))
    return out.select(*FILE_KEY, reason.isNull().alias("admitted"), reason.alias("reason"),
                      "missing_columns", "non_numeric_lines", "data_lines")


def admitted_lines(lines: DataFrame, admission_df: DataFrame | None = None) -> DataFrame:
    """The lines of admitted files only (a semi join on the file key)."""
    adm = admission_df if admission_df is not None else admission(lines)
    ok = adm.where(F.col("admitted")).select(*FILE_KEY)
    return lines.join(ok, list(FILE_KEY), "left_semi")


def header_names(lines: DataFrame) -> list[str]:
    """Distinct header names across files: a small metadata list, not data."""
    rows = (headers(lines).select(F.explode("header").alias("name")).distinct()
            .where(F.col("name") != "").collect())
    return sorted(r["name"] for r in rows)


def union(lines: DataFrame) -> DataFrame:
    """All admitted files stacked by column name, extra columns kept as doubles."""
    adm_lines = admitted_lines(lines)
    known = set(REQUIRED_LOG_COLUMNS)
    extra = tuple(n for n in header_names(adm_lines) if n not in known)
    return scan(adm_lines, extra)


def timestamps(lines: DataFrame) -> DataFrame:
    """Every data line's timestamp parsed, with ``ts_ok`` false when it cannot be read."""
    ts = parse_timestamp(cell("timestamp"))
    return (cells(lines).select(*FILE_KEY, "line_no", ts.alias("ts"))
            .withColumn("ts_ok", F.col("ts").isNotNull()))


def lineage(lines: DataFrame) -> DataFrame:
    """Data-line counts per admitted file, plus one total row per vessel (file null)."""
    per_file = (admitted_lines(lines).where(F.col("line_no") >= 2)
                .groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("rows")))
    adm_files = admission(lines).where(F.col("admitted")).select(*FILE_KEY)
    per_file = (adm_files.join(per_file, list(FILE_KEY), "left")
                .select(*FILE_KEY, F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows")))
    per_vessel = per_file.groupBy("vessel_id").agg(F.sum("rows").alias("rows"))
    return per_file.unionByName(
        per_vessel.select("vessel_id", F.lit(None).cast("string").alias("source_file"), "rows"))


def typed_rows(lines: DataFrame, require_admitted: bool = True, admission_df: DataFrame | None = None) -> DataFrame:
    """Lines as typed telemetry: ts parsed, readings numeric, unreadable ts set aside.

    With ``require_admitted`` only admitted files are used (the annotated rule); otherwise
    files need only name every required column (the motoring rule). ``admission_df`` saves
    judging the files again.
    """
    if require_admitted:
        use = admitted_lines(lines, admission_df)
    else:
        required = F.array(*[F.lit(c) for c in REQUIRED_LOG_COLUMNS])
        adm = headers(lines).where(F.size(F.array_except(required, "header")) == 0).select(*FILE_KEY)
        use = lines.join(adm, list(FILE_KEY), "left_semi")
    readings = [parse_number(cell(c)).alias(c) for c in SENSOR_CODES]
    return (cells(use)
            .select(*FILE_KEY, "line_no", parse_timestamp(cell("timestamp")).alias("ts"), *readings)
            .where(F.col("ts").isNotNull()))
