"""Recorded device-bus traffic to resolved sensor signals.

Bus messages are a log of device connections (with an initial scan of their values),
disconnections, and value changes sent singly or in batches. Following that traffic is a
chain of table operators:

* ``read_messages``: one row per message despite repeated deliveries.
* ``decode_entries`` / ``flatten``: dynamic JSON payloads to typed rows, one per path.
* ``service_filter``, ``scan_snapshot``, ``lifetimes``: which services are followed, what
  they reported on connecting, and when each connection was open.
* ``resolve_senders``: an interval join of each update onto the connection that owned
  its bus id at that moment.
* ``route``: a broadcast join with the subscription table (a handful of rows).

Payloads are parsed once with ``try_parse_json`` into Spark's VARIANT type, so numbers,
strings and empty arrays (the bus's "invalid") keep their JSON types without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakelog.config import CaptureConfig

DEFAULT = CaptureConfig()
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def read_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(vessel_id, seq)``, keeping the earliest ``received_at``.

    Repeated deliveries carry the same message; each column is taken from the earliest
    delivery that has it, so a delivery with a lost field does not blank the message. Payloads
    are texts, which Spark sorts to aggregate them. The deliveries are dealt out by message
    first, so that this happens once and a task never sorts a whole input split.
    """
    cols = ["ts", "kind", "sender_id", "service_name", "path", "payload"]
    return (messages.repartition("vessel_id", "seq").groupBy("vessel_id", "seq")
            .agg(F.min("received_at").alias("received_at"),
                 *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("received_at"))).alias(c)
                   for c in cols])
            .select("vessel_id", "seq", "ts", "received_at", "kind", "sender_id", "service_name",
                    "path", "payload"))


def decode_entries(msgs: DataFrame, kinds=("change", "batch", "connect")) -> DataFrame:
    """One row per payload entry of change, batch and connect messages.

    A change's payload is one entry for its ``path``; a batch's or connect's payload has one
    entry per member. Unparseable payloads, non-objects and entries without ``Value`` give
    nothing. Keeps the message columns ``ts``, ``sender_id`` and ``service_name``. Each
    payload is parsed once; the entries of every kind come out of a single explode.
    """
    parsed = (msgs.where(F.col("kind").isin(*kinds))
              .select("vessel_id", "seq", "ts", "kind", "sender_id", "service_name", "path",
                      F.try_parse_json("payload").alias("_v")))
    as_map = F.try_variant_get("_v", "$", "map<string,variant>")
    members = F.map_entries(F.col("_members"))
    single = F.array(F.struct(F.col("path").alias("key"), F.col("_v").alias("value")))
    entries = (parsed.withColumn("_members", as_map)
               .where(F.col("_members").isNotNull())
               .select("vessel_id", "seq", "ts", "kind", "sender_id", "service_name",
                       F.explode(F.when(F.col("kind") == "change", single).otherwise(members)).alias("_e"))
               .select("vessel_id", "seq", "ts", "kind", "sender_id", "service_name",
                       F.col("_e.key").alias("path"),
                       F.variant_get(F.col("_e.value"), "$.Value", "variant").alias("_val"),
                       F.try_variant_get(F.col("_e.value"), "$.Text", "string").alias("_text"))
               .where(F.col("_val").isNotNull())
               .withColumn("_type", F.schema_of_variant("_val"))
               .withColumn("_json", F.to_json("_val")))
    numeric = F.coalesce(F.col("_type").rlike(NUMERIC_VARIANT), F.lit(False))
    return entries.select(
        "vessel_id", "seq", "ts", "kind", "sender_id", "service_name", "path",
        F.when(numeric, F.try_variant_get("_val", "$", "double")).alias("value"),
        F.when(F.col("_type") == "STRING", F.try_variant_get("_val", "$", "string")).alias("value_text"),
        (F.col("_json") == "[]").alias("invalid"),
        F.coalesce(F.col("_text"), F.col("_json")).alias("text"))


def flatten(msgs: DataFrame) -> DataFrame:
    """One row per path updated by change and batch messages; ``value`` numeric or null."""
    return decode_entries(msgs, ("change", "batch")).select(
        "vessel_id", "seq", "ts", "sender_id", "path", "value", "text")


def service_class(name: Column) -> Column:
    """First three dot-separated parts of a service name (the whole name if fewer)."""
    return F.substring_index(name, ".", 3)


def service_filter(msgs: DataFrame, sensor_map: DataFrame, cfg: CaptureConfig = DEFAULT) -> DataFrame:
    """Per vessel and service name seen in a connect: followed or not, and why not."""
    classes = sensor_map.select("service_class").distinct().withColumn("_subscribed", F.lit(True))
    names = (msgs.where(F.col("kind") == "connect").select("vessel_id", "service_name").distinct()
             .withColumn("service_class", service_class(F.col("service_name"))))
    ignored = F.lit(False)
    for prefix in cfg.ignored_prefixes:
        ignored = ignored | F.col("service_name").startswith(prefix)
    out = names.join(classes, "service_class", "left")
    reason = (F.when(ignored, F.lit("ignored"))
              .when(F.col("_subscribed").isNull(), F.lit("unsubscribed")))
    return out.select("vessel_id", "service_name", "service_class", reason.isNull().alias("admitted"),
                      reason.alias("reason"))


def _instance(cfg: CaptureConfig) -> Column:
    zero = F.col("service_name").isin(*cfg.instance_zero_names)
    for prefix in cfg.instance_zero_prefixes:
        zero = zero | F.col("service_name").startswith(prefix)
    return F.when(zero, F.lit(0)).otherwise(F.col("_scan_instance"))


def accepted_connects(msgs: DataFrame, sensor_map: DataFrame, cfg: CaptureConfig = DEFAULT) -> DataFrame:
    """Connect messages of followed services that report (or need no) device instance."""
    admitted = (service_filter(msgs, sensor_map, cfg).where(F.col("admitted"))
                .select("vessel_id", "service_name", "service_class"))
    connects = (msgs.where(F.col("kind") == "connect")
                .join(admitted, ["vessel_id", "service_name"], "left_semi"))
    entries = decode_entries(connects, ("connect",))
    inst = (entries.where(F.col("path") == "/DeviceInstance")
            .groupBy("vessel_id", "seq").agg(F.first("value").cast("int").alias("_scan_instance")))
    return (connects.select("vessel_id", "seq", "ts", "service_name", "sender_id")
            .withColumn("service_class", service_class(F.col("service_name")))
            .join(inst, ["vessel_id", "seq"], "left")
            .withColumn("device_instance", _instance(cfg))
            .where(F.col("device_instance").isNotNull())
            .drop("_scan_instance"))


def scan_snapshot(msgs: DataFrame, sensor_map: DataFrame, cfg: CaptureConfig = DEFAULT) -> DataFrame:
    """Per accepted connect and subscribed path of its class: the scanned value and whether
    the path was in the scan."""
    acc = accepted_connects(msgs, sensor_map, cfg)
    entries = (decode_entries(msgs.where(F.col("kind") == "connect"), ("connect",))
               .select("vessel_id", "seq", "path", F.col("value").alias("_value"),
                       F.lit(True).alias("_seen")))
    subs = sensor_map.select("service_class", "path", "code")
    return (acc.join(subs, "service_class")
            .join(entries, ["vessel_id", "seq", "path"], "left")
            .select("vessel_id", "seq", "ts", "service_name", "sender_id", "device_instance", "path",
                    "code", F.col("_value").alias("value"),
                    F.coalesce(F.col("_seen"), F.lit(False)).alias("seen")))


def lifetimes(msgs: DataFrame, sensor_map: DataFrame, cfg: CaptureConfig = DEFAULT) -> DataFrame:
    """One row per accepted connect: the connection's bus id, instance and open interval.

    The interval ends at the vessel's next connect or disconnect of the same service name.
    Only connect/disconnect messages are windowed, a tiny fraction of the traffic.
    """
    changes = msgs.where(F.col("kind").isin("connect", "disconnect")).select(
        "vessel_id", "seq", "ts", "service_name")
    w = Window.partitionBy("vessel_id", "service_name").orderBy("seq")
    ends = changes.select("vessel_id", "seq", F.lead("seq").over(w).alias("to_seq"),
                          F.lead("ts").over(w).alias("to_ts"))
    acc = accepted_connects(msgs, sensor_map, cfg)
    return (acc.join(ends, ["vessel_id", "seq"], "left")
            .select("vessel_id", "service_name", "service_class", "sender_id", "device_instance",
                    F.col("seq").alias("from_seq"), "to_seq", F.col("ts").alias("from_ts"), "to_ts"))


def resolve_senders(updates: DataFrame, life: DataFrame) -> DataFrame:
    """Attach to each update the connection that owned its bus id at that moment.

    An equi-join on ``(vessel_id, sender_id)`` with the interval as a join condition. Bus
    ids are never reused within a vessel, so each update meets at most a few candidate
    connections; a hot sender is split by adaptive skew-join handling.
    """
    life = life.select("vessel_id", "sender_id", "service_name", "service_class", "device_instance",
                       "from_seq", F.col("to_seq").alias("_to_seq"))
    u = updates.alias("u")
    lf = life.alias("l")
    cond = ((F.col("u.vessel_id") == F.col("l.vessel_id")) & (F.col("u.sender_id") == F.col("l.sender_id"))
            & (F.col("l.from_seq") < F.col("u.seq"))
            & (F.col("l._to_seq").isNull() | (F.col("u.seq") < F.col("l._to_seq"))))
    return (u.join(lf, cond, "inner")
            .select("u.vessel_id", "u.seq", "u.ts", "u.sender_id", "u.path", "u.value", "u.text",
                    "l.service_name", "l.service_class", "l.device_instance", "l.from_seq"))


def route(resolved: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Keep updates of logged paths and add the sensor code they feed."""
    coded = sensor_map.where(F.col("code").isNotNull()).select("service_class", "path", "code")
    return (resolved.join(coded, ["service_class", "path"], "inner")
            .select("vessel_id", "seq", "ts", "service_name", "device_instance", "from_seq", "path",
                    "code", "value", "text"))


def active_at(life: DataFrame, at, service_class_filter: str | None = None) -> DataFrame:
    """Connections open at ``at``: opened at or before it and not yet closed."""
    at_col = F.lit(at).cast("timestamp_ntz")
    out = life.where((F.col("from_ts") <= at_col) & (F.col("to_ts").isNull() | (at_col < F.col("to_ts"))))
    if service_class_filter is not None:
        out = out.where(F.col("service_class") == service_class_filter)
    return out.select("vessel_id", "service_name", "service_class", "device_instance")


def paths_seen(life: DataFrame, snapshot: DataFrame, resolved: DataFrame,
               sensor_map: DataFrame) -> DataFrame:
    """Per connection and subscribed path: reported in the scan or by any later update."""
    subs = sensor_map.select("service_class", "path")
    updated = (resolved.select("vessel_id", "service_name", "from_seq", "path").distinct()
               .withColumn("_updated", F.lit(True)))
    scanned = snapshot.where(F.col("seen")).select(
        "vessel_id", "service_name", F.col("seq").alias("from_seq"), "path").withColumn("_scanned", F.lit(True))
    base = life.select("vessel_id", "service_name", "service_class", "from_seq").join(subs, "service_class")
    keys = ["vessel_id", "service_name", "from_seq", "path"]
    return (base.join(scanned, keys, "left").join(updated, keys, "left")
            .select(*keys, (F.coalesce(F.col("_scanned"), F.lit(False))
                            | F.coalesce(F.col("_updated"), F.lit(False))).alias("seen")))


def seed_values(snapshot: DataFrame) -> DataFrame:
    """Per vessel and code, the first connection (by seq) that scanned a non-null value."""
    return (snapshot.where(F.col("code").isNotNull() & F.col("value").isNotNull())
            .groupBy("vessel_id", "code")
            .agg(F.min_by(F.struct("value", "service_name", "seq"), F.col("seq")).alias("_s"))
            .select("vessel_id", "code", "_s.value", "_s.service_name", "_s.seq"))


def device_health(life: DataFrame, readings: DataFrame, last_traffic: DataFrame) -> DataFrame:
    """Per vessel and device: connections, hours connected, readings, invalid ones, last good one.

    ``readings`` are routed updates. A connection that never closed lasts until the vessel's
    last message, ``until`` in ``last_traffic``. Devices that sent nothing have 0 readings.
    """
    keys = ["vessel_id", "service_name"]
    seconds = F.timestamp_diff("MICROSECOND", F.col("from_ts"), F.coalesce("to_ts", "until")) / F.lit(1e6)
    connected = (life.join(last_traffic, "vessel_id").groupBy(*keys)
                 .agg(F.count(F.lit(1)).alias("connections"), (F.sum(seconds) / 3600).alias("connected_hours")))
    heard = readings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("value").isNull()).alias("invalid_readings"),
        F.max(F.when(F.col("value").isNotNull(), F.col("ts"))).alias("last_reading_at"))
    return connected.join(heard, keys, "left").fillna(0, ["readings", "invalid_readings"])
