"""The motoring text report over the telemetry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakelog.config import MotoringProfile
from wakelog.operators import motoring as M
from wakelog.plans.report import reports
from wakelog.sources.tables import read_telemetry


def summary_report(spark: SparkSession, tables_dir: str, p: MotoringProfile = M.DEFAULT) -> DataFrame:
    """One sectioned plain-text motoring report per vessel with motoring rows."""
    return reports(M.enriched(read_telemetry(spark, tables_dir), p), p)
