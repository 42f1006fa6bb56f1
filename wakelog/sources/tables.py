"""Readers for the fleet tables, always with an explicit schema.

Readings are doubles where NaN and null both mean "missing"; ``clean_readings`` turns NaN
into null once, at the scan, so no later comparison sees a NaN (in Spark ``NaN > 0`` is
true, which would silently pass every bound check).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakelog.config import SENSOR_CODES

TELEMETRY_SCHEMA = T.StructType([
    T.StructField("vessel_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("soc", T.DoubleType()),
    T.StructField("voltage", T.DoubleType()),
    T.StructField("current", T.DoubleType()),
    T.StructField("gps_lat", T.DoubleType()),
    T.StructField("gps_lon", T.DoubleType()),
    T.StructField("gps_speed", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("vessel_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("sender_id", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("payload", T.StringType()),
])

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("vessel_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

VESSELS_SCHEMA = T.StructType([
    T.StructField("vessel_id", T.LongType()),
    T.StructField("vessel_name", T.StringType()),
    T.StructField("hull_code", T.StringType()),
    T.StructField("home_port", T.StringType()),
    T.StructField("system_voltage", T.IntegerType()),
    T.StructField("battery_ah", T.DoubleType()),
    T.StructField("registered_at", T.TimestampNTZType()),
])

SENSOR_MAP_SCHEMA = T.StructType([
    T.StructField("service_class", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("code", T.StringType()),
])

ROUTE_LEGS_SCHEMA = T.StructType([
    T.StructField("leg_id", T.LongType()),
    T.StructField("route_id", T.LongType()),
    T.StructField("vessel_id", T.LongType()),
    T.StructField("leg_no", T.IntegerType()),
    T.StructField("from_lat", T.DoubleType()),
    T.StructField("from_lon", T.DoubleType()),
    T.StructField("to_lat", T.DoubleType()),
    T.StructField("to_lon", T.DoubleType()),
])

SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "messages": MESSAGES_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "vessels": VESSELS_SCHEMA,
    "sensor_map": SENSOR_MAP_SCHEMA,
    "route_legs": ROUTE_LEGS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one fleet table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def missing(c: Column) -> Column:
    """NaN becomes null; every other value passes unchanged."""
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_readings(df: DataFrame, codes=SENSOR_CODES) -> DataFrame:
    """Replace NaN readings with null, keeping column order."""
    present = set(df.columns)
    return df.select(*[missing(F.col(c)).alias(c) if c in codes and c in present else F.col(c)
                       for c in df.columns])


def read_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry with NaN readings already turned into null."""
    return clean_readings(read_table(spark, tables_dir, "telemetry"))
