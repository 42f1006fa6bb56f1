"""Jobs over raw CSV log files (the ``log_lines`` table) and the current profiler.

The three *run* jobs are the end-to-end analyses a user starts from a folder of log
files: the annotated run, the motoring run and the current profiler. Each returns its
per-vessel result and, given an output folder, writes the artefacts the analysis
produces (exports, curves, reports, quarantine tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.config import AnnotatedProfile, MotoringProfile, ProfilerConfig
from wakelog.operators import annotated as A
from wakelog.operators import motoring as M
from wakelog.operators import profiler as P
from wakelog.plans import report
from wakelog.session import materialize, shared_dir
from wakelog.sources import logfiles as L
from wakelog.sources import sinks
from wakelog.sources.log_store import LogStore
from wakelog.sources.tables import read_table, read_telemetry

LOG_ORDER = ("ts", "source_file", "line_no")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def scan_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every file as typed readings, bound by header name."""
    return L.scan(_lines(spark, tables_dir))


def admit_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per file: whether the annotated analysis may use it, and why not.

    Writes the rejected files and the vessels without usable files under ``out_dir``
    (default: a fresh folder under the shared checkpoint folder).
    """
    return _report_admission(_lines(spark, tables_dir), out_dir or shared_dir(spark, "admit_files"))


def file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-line counts per admitted file and per vessel."""
    return L.lineage(_lines(spark, tables_dir))


def union_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All admitted files stacked by column name, extra columns kept."""
    return L.union(_lines(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every data line's timestamp, unreadable ones flagged.

    Writes how many each file has under ``out_dir`` (default: a fresh folder under the shared
    checkpoint folder).
    """
    parsed = materialize(L.timestamps(_lines(spark, tables_dir)), "timestamps")
    _report_unreadable(parsed, out_dir or shared_dir(spark, "parse_timestamps"))
    return parsed


def ingest_logs(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the log files into the store at ``store_dir`` and return all rows it holds.

    The default is a new store under the shared checkpoint folder. Rejected files and lines
    with unreadable timestamps are set aside there (see ``wakelog.sources.log_store``).
    """
    store = LogStore(spark, store_dir or shared_dir(spark, "log_store"))
    store.load(_lines(spark, tables_dir))
    return store.rows()


def vessels_without_usable_files(admission: DataFrame) -> DataFrame:
    """Vessels that have log files but none the analysis may use."""
    return (admission.groupBy("vessel_id").agg(F.count_if(F.col("admitted")).alias("usable_files"))
            .where(F.col("usable_files") == 0).select("vessel_id"))


def require_usable_files(admission: DataFrame) -> None:
    """Fail when no log file at all may be used; a fleet run with nothing to analyse is an
    error, while a single vessel without usable files is reported, not fatal."""
    if admission.where(F.col("admitted")).limit(1).count() == 0:
        raise ValueError("no usable log file: every file lacks a required column or has "
                         "non-numeric readings")


def _report_admission(lines: DataFrame, out_dir: str) -> DataFrame:
    """Admission of every file, computed once; what can't be used is written to ``out_dir``."""
    admission = materialize(L.admission(lines), "admission")
    require_usable_files(admission)
    admission.where(~F.col("admitted")).write.mode("overwrite").parquet(f"{out_dir}/rejected_files")
    vessels_without_usable_files(admission).write.mode("overwrite").parquet(
        f"{out_dir}/vessels_without_usable_files")
    return admission


def _report_unreadable(timestamps: DataFrame, out_dir: str) -> None:
    (timestamps.where(~F.col("ts_ok"))
     .groupBy(*L.FILE_KEY).agg(F.count(F.lit(1)).alias("unreadable_timestamps"))
     .write.mode("overwrite").parquet(f"{out_dir}/unreadable_timestamps"))


def annotated_rows(lines: DataFrame, p: AnnotatedProfile = A.DEFAULT, admission: DataFrame | None = None) -> DataFrame:
    """Admitted, timestamp-readable lines with every annotated column and increment."""
    return A.with_increments(A.row_metrics(L.typed_rows(lines, admission_df=admission), p), p, LOG_ORDER)


def annotated_run(spark: SparkSession, tables_dir: str | None, out_dir: str | None = None,
                  p: AnnotatedProfile = A.DEFAULT, lines: DataFrame | None = None) -> DataFrame:
    """The annotated analysis from raw log files to one summary row per vessel.

    Also writes, under ``out_dir`` (default: a fresh folder under the shared checkpoint
    folder), the rejected files with reasons, the vessels without usable files, the
    per-file count of unreadable timestamps, the annotated export, the efficiency curve
    with range, and the quality counts. ``lines`` takes the place of the folder's ``log_lines``,
    for instance those that ``read_log_folders`` gives.
    """
    out_dir = out_dir or shared_dir(spark, "annotated_run")
    lines = _lines(spark, tables_dir) if lines is None else lines
    admission = _report_admission(lines, out_dir)
    _report_unreadable(L.timestamps(L.admitted_lines(lines, admission)), out_dir)
    # The annotated rows feed four outputs; compute them once.
    rows = materialize(annotated_rows(lines, p, admission), "annotated_rows")
    sinks.write_export(A.with_meters(rows), f"{out_dir}/export", order=("_position",))
    curve = A.efficiency_curve(rows, p)
    (curve.join(A.theoretical_range(curve, p).select("vessel_id", "speed_bin", "bin_center", "range_nm"),
                ["vessel_id", "speed_bin"])
     .write.mode("overwrite").parquet(f"{out_dir}/efficiency_curve"))
    A.quality_counts(rows, p).write.mode("overwrite").parquet(f"{out_dir}/quality_counts")
    return A.summary_stats(rows)


def motoring_rows_from_logs(lines: DataFrame, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """Lines of files naming every required column, as enriched motoring rows."""
    return M.enriched(L.typed_rows(lines, require_admitted=False), p, LOG_ORDER)


def motoring_run(spark: SparkSession, tables_dir: str | None, out_dir: str | None = None,
                 p: MotoringProfile = M.DEFAULT, lines: DataFrame | None = None) -> DataFrame:
    """The motoring analysis from raw log files to one row of report figures per vessel.

    Also writes, under ``out_dir`` (default: a fresh folder under the shared checkpoint
    folder), the cleaning funnel and one text report per vessel. ``lines`` takes the place of
    the folder's ``log_lines``.
    """
    out_dir = out_dir or shared_dir(spark, "motoring_run")
    lines = _lines(spark, tables_dir) if lines is None else lines
    # The typed rows feed the funnel and the motoring rows, those the figures and the reports.
    typed = materialize(L.typed_rows(lines, require_admitted=False), "typed_rows")
    rows = materialize(M.enriched(typed, p, LOG_ORDER), "motoring_rows")
    figures = M.report_figures(rows, p)
    M.cleaning_funnel(typed, p) \
        .write.mode("overwrite").parquet(f"{out_dir}/cleaning_funnel")
    report.write_reports(report.reports(rows, p), f"{out_dir}/reports")
    return figures.select(*M.MOTORING_RUN_COLUMNS)


def profiler_run(spark: SparkSession, tables_dir: str,
                 p: ProfilerConfig = P.DEFAULT) -> DataFrame:
    """Per-file current statistics of each vessel's first files, plus vessel totals.

    Only files whose header has a ``current`` column take part; lines are read as the
    log scan reads them.
    """
    lines = _lines(spark, tables_dir)
    with_current = (L.headers(lines).where(F.array_contains("header", "current"))
                    .select(*L.FILE_KEY))
    chosen = P.first_files(with_current, p)
    rows = L.scan(lines.join(chosen, list(L.FILE_KEY), "left_semi")).select(*L.FILE_KEY, "current")
    return P.profile_with_totals(rows, p, file_keys=chosen)


def current_profile(spark: SparkSession, tables_dir: str, p: ProfilerConfig = P.DEFAULT) -> DataFrame:
    """Current-draw statistics per daily log file of the telemetry table."""
    return P.current_profile(read_telemetry(spark, tables_dir), p)


def engine_share(spark: SparkSession, tables_dir: str, p: ProfilerConfig = P.DEFAULT) -> DataFrame:
    """Per vessel: rows at engine-level draw and their share."""
    return P.engine_share(read_telemetry(spark, tables_dir), p)


def first_files(spark: SparkSession, tables_dir: str, p: ProfilerConfig = P.DEFAULT) -> DataFrame:
    """Current profile of each vessel's first five files by name."""
    tel = read_telemetry(spark, tables_dir)
    chosen = P.first_files(tel.select(*P.FILE_KEY), p)
    return P.current_profile(tel.join(chosen, list(P.FILE_KEY), "left_semi"), p)
