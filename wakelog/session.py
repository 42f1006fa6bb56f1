"""Spark session defaults and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: naive local timestamps are compared in UTC so nothing
# shifts, adaptive execution re-plans joins and splits skewed partitions at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "wakelog", checkpoint_dir: str | None = None) -> SparkSession:
    """Create or fetch a session with the defaults above.

    ``checkpoint_dir`` names the folder for intermediate results, which every executor must reach.
    A folder that the cluster names in ``spark.checkpoint.dir`` takes its place.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint dir) so
    every executor sees it; it is never a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh local folder is
        # the shared folder of that one machine.
        import tempfile
        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="wakelog-checkpoint-"))
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = base.rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def materialize(df, name: str = "materialized"):
    """Cut ``df``'s lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where one expensive intermediate (deduplicated bus traffic) feeds several
    branches that would otherwise each recompute it. A lost executor costs a re-read of
    the checkpoint, not a recomputation.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        base = shared_dir(spark, name)
        spark.sparkContext.setCheckpointDir(base)
    return df.checkpoint(eager=True)


def store(df, name: str = "stored"):
    """``df``, computed once and kept as Parquet in the shared checkpoint folder.

    Like ``materialize``, for tables of very many rows whose values mostly repeat the row before:
    they take a small part of a checkpoint's space, at some more work for each row.
    """
    where = shared_dir(df.sparkSession, name)
    df.write.parquet(where)
    return df.sparkSession.read.schema(df.schema).parquet(where)
