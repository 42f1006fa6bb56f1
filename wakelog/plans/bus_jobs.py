"""Jobs over recorded bus traffic (``messages``) and the subscription table (``sensor_map``).

Every job starts from ``read_messages`` (one row per message). The capture job chains
them all into daily snapshot logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.config import SENSOR_CODES, AnnotatedProfile, CaptureConfig
from wakelog.operators import annotated as A
from wakelog.operators import bus as B
from wakelog.operators import capture as C
from wakelog.session import materialize, shared_dir, store
from wakelog.sources import sinks
from wakelog.sources.tables import read_table

# The GPS speed path of the fleet's GPS receiver, used by the path watch and the as-of probe.
WATCHED_SERVICE = "net.fleetbus.gps.ve_ttyACM0"
WATCHED_PATH = "/Speed"
# Probe time of the active-services listing.
ACTIVE_AT = "2025-06-15 12:00:00"


def _msgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.read_messages(read_table(spark, tables_dir, "messages"))


def _connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connects and disconnects only, picked before deliveries are deduplicated: a small
    share of the traffic, so no other message's payload is shuffled. Lifetimes and scans use
    them several times, so they are computed once."""
    messages = read_table(spark, tables_dir, "messages")
    return materialize(B.read_messages(messages.where(F.col("kind").isin("connect", "disconnect"))), "connections")


def _updates(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Updated paths, or those of one path. Other messages are left out before deliveries are
    deduplicated; a delivery may lack its path, so those without one stay until then."""
    wanted = F.col("kind").isin("change", "batch")
    if path is not None:
        wanted &= (F.col("kind") == "batch") | F.col("path").isNull() | (F.col("path") == path)
    updates = B.flatten(B.read_messages(read_table(spark, tables_dir, "messages").where(wanted)))
    return updates if path is None else updates.where(F.col("path") == path)


def _map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_map")


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message, earliest delivery time kept."""
    return _msgs(spark, tables_dir)


def decode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed value columns of every payload entry."""
    return B.decode_entries(_msgs(spark, tables_dir)).select(
        "vessel_id", "seq", "kind", "path", "value", "value_text", "invalid", "text")


def flatten_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per path updated by single and batched changes."""
    return B.flatten(_msgs(spark, tables_dir))


def filter_services(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Which connected services the logger follows, and why not."""
    return B.service_filter(_connections(spark, tables_dir), _map(spark, tables_dir), cfg)


def scan_snapshot(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Initial scan values of each accepted connection."""
    return B.scan_snapshot(_connections(spark, tables_dir), _map(spark, tables_dir), cfg)


def service_lifetimes(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Open interval, bus id and instance of each accepted connection."""
    return B.lifetimes(_connections(spark, tables_dir), _map(spark, tables_dir), cfg)


def _resolved(spark, tables_dir, cfg):
    """Connections, subscriptions and the updates with the connection that each belongs to."""
    connections, sm = _connections(spark, tables_dir), _map(spark, tables_dir)
    return connections, sm, B.resolve_senders(_updates(spark, tables_dir), B.lifetimes(connections, sm, cfg))


def resolve_sender(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Each update with the connection that owned its bus id."""
    return _resolved(spark, tables_dir, cfg)[2]


def route_signals(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Resolved updates of logged paths with their sensor code."""
    _m, sm, res = _resolved(spark, tables_dir, cfg)
    return B.route(res, sm)


def watch_path(spark: SparkSession, tables_dir: str, service_name: str = WATCHED_SERVICE,
               path: str = WATCHED_PATH, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Every update of one service's path while connected, repeats included."""
    life = (B.lifetimes(_connections(spark, tables_dir), _map(spark, tables_dir), cfg)
            .where(F.col("service_name") == service_name))
    return B.resolve_senders(_updates(spark, tables_dir, path), life).select("vessel_id", "seq", "ts", "value", "text")


def value_as_of(spark: SparkSession, tables_dir: str, service_name: str = WATCHED_SERVICE,
                path: str = WATCHED_PATH, default=None, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Latest value of one service's path at every whole hour of each vessel's traffic."""
    connections, sm = _connections(spark, tables_dir), _map(spark, tables_dir)
    life = B.lifetimes(connections, sm, cfg).where(F.col("service_name") == service_name)
    updates = materialize(B.resolve_senders(_updates(spark, tables_dir, path), life), "updates")
    # Repeated deliveries don't change when a vessel's traffic begins and ends.
    probes = C.hourly_probes(read_table(spark, tables_dir, "messages"))
    return C.value_as_of(B.scan_snapshot(connections, sm, cfg), updates, life, probes, service_name, path, default)


def active_services(spark: SparkSession, tables_dir: str, at: str = ACTIVE_AT,
                    service_class: str | None = None, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Services connected on each vessel at ``at``."""
    return B.active_at(service_lifetimes(spark, tables_dir, cfg), at, service_class)


def paths_seen(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Whether each subscribed path reported during each connection."""
    connections, sm, res = _resolved(spark, tables_dir, cfg)
    return B.paths_seen(B.lifetimes(connections, sm, cfg), B.scan_snapshot(connections, sm, cfg), res, sm)


def seed_values(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Start-up value of each sensor per vessel."""
    return B.seed_values(scan_snapshot(spark, tables_dir, cfg))


def device_health(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """How often and how long each device was connected, and how its readings fared."""
    connections, sm, resolved = _resolved(spark, tables_dir, cfg)
    last_traffic = read_table(spark, tables_dir, "messages").groupBy("vessel_id").agg(F.max("ts").alias("until"))
    return B.device_health(B.lifetimes(connections, sm, cfg), B.route(resolved, sm), last_traffic)


def _passed(connections: DataFrame, updates: DataFrame, sm: DataFrame, cfg: CaptureConfig):
    """Scans, and the updates that change a value. Each step of the capture chain looks back over
    its own input, so what a step gives the next is computed once instead of once per use."""
    scans = materialize(B.scan_snapshot(connections, sm, cfg), "scans")
    resolved = B.resolve_senders(updates, B.lifetimes(connections, sm, cfg))
    return scans, C.suppress_unchanged(materialize(B.route(resolved, sm).drop("text"), "routed"), scans)


def suppress_unchanged(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Updates that change their connection's value of the path."""
    return _passed(_connections(spark, tables_dir), _updates(spark, tables_dir), _map(spark, tables_dir), cfg)[1]


def _wide(connections: DataFrame, updates: DataFrame, sm: DataFrame, cfg: CaptureConfig) -> DataFrame:
    return C.carry_forward(materialize(C.write_events(*_passed(connections, updates, sm, cfg)), "writes"))


def carry_forward(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Latest value of every sensor after each write event."""
    return _wide(_connections(spark, tables_dir), _updates(spark, tables_dir), _map(spark, tables_dir), cfg)


def throttle_snapshots(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """At most one snapshot per vessel and tick."""
    return C.throttle(carry_forward(spark, tables_dir, cfg), cfg)


def _with_heartbeats(wide: DataFrame, messages: DataFrame, cfg: CaptureConfig) -> DataFrame:
    """Throttled rows with heartbeats up to each vessel's last message."""
    until = messages.groupBy("vessel_id").agg(F.max("ts").alias("until"))
    return C.heartbeat_fill(materialize(C.throttle(wide, cfg), "snapshots"), until, cfg)


def snapshots(msgs: DataFrame, sensor_map: DataFrame, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """The capture chain from messages (one row per message) to snapshot rows with heartbeats."""
    connections = materialize(msgs.where(F.col("kind").isin("connect", "disconnect")), "connections")
    return _with_heartbeats(_wide(connections, B.flatten(msgs), sensor_map, cfg), msgs, cfg)


def heartbeat_fill(spark: SparkSession, tables_dir: str, cfg: CaptureConfig = B.DEFAULT) -> DataFrame:
    """Snapshot rows plus heartbeat repeats every maximum interval."""
    return _with_heartbeats(carry_forward(spark, tables_dir, cfg), read_table(spark, tables_dir, "messages"), cfg)


CAPTURE_COLUMNS = ("vessel_id", "log_date", "ts", *SENSOR_CODES, "heartbeat")


def capture_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 cfg: CaptureConfig | None = None) -> DataFrame:
    """The capture job: recorded bus traffic to snapshot rows, written as daily CSV logs.

    Interval settings are validated when ``cfg`` is built. The rows go to per-vessel, per-day
    CSV logs under ``out_dir`` (default: a fresh folder under the shared checkpoint folder).
    The days they cover are replaced, so a rerun gives the same logs; other days stay.
    """
    cfg = cfg or CaptureConfig()
    out_dir = out_dir or shared_dir(spark, "capture_logs")
    # The snapshots are stored. Heartbeats, by far the most rows, are repeated from them at each use.
    rows = heartbeat_fill(spark, tables_dir, cfg).withColumn("log_date", F.to_date("ts")).select(*CAPTURE_COLUMNS)
    sinks.write_daily_logs(rows.drop("heartbeat", "log_date"), out_dir, mode="replace days")
    return rows


def traffic_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                cfg: CaptureConfig | None = None, p: AnnotatedProfile = A.DEFAULT) -> DataFrame:
    """From recorded bus traffic to one annotated summary row per vessel.

    Writes under ``out_dir`` (default: a fresh folder under the shared checkpoint folder) the
    daily logs, the annotated rows as gzipped CSV, and the efficiency curve with range. A vessel has
    one captured row per instant, so time alone orders them.
    """
    out_dir = out_dir or shared_dir(spark, "traffic_run")
    captured = capture_logs(spark, tables_dir, f"{out_dir}/logs", cfg).drop("log_date", "heartbeat")
    # The annotated rows feed three outputs; compute them once.
    rows = store(A.with_increments(A.row_metrics(captured, p), p, order=("ts",), row_count=captured.count()),
                 "annotated_traffic")
    columns = [c for c in A.EXPORT_COLUMNS if c not in ("seq", "source_file")]
    sinks.write_ordered_csv(A.with_meters(rows), f"{out_dir}/annotated", columns, ("ts",), compression="gzip")
    curve = A.efficiency_curve(rows, p)
    ranges = A.theoretical_range(curve, p).drop("speed_range")
    curve.join(ranges, ["vessel_id", "speed_bin"]).write.mode("overwrite").parquet(f"{out_dir}/efficiency_curve")
    return A.summary_stats(rows)
