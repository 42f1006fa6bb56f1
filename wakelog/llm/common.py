"""Helpers that several corpus operators share: tables, column expressions, links to groups."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.session import materialize, shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that joins know its real size."""
    where = shared_dir(df.sparkSession, name)
    df.write.parquet(where)
    return df.sparkSession.read.schema(df.schema).parquet(where)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expensive array that a lambda refers to would otherwise be inlined into the lambda
    and computed again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, leaving other letters as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def text_key(text: Column) -> Column:
    """A key that equal texts share, null for a null text.

    Joining on it instead of on a document id works with null and repeated ids.
    """
    return F.unhex(F.md5(text.cast("binary")))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variant of it that no column of ``df`` has (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    name, n = wanted, 0
    while name.lower() in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name


def drop_named(df: DataFrame, *names: str) -> DataFrame:
    """Without the columns of these names, so that results can take them."""
    wanted = {n.lower() for n in names}
    keep = [c for c in df.columns if c.lower() not in wanted]
    return df.select(*(F.col(quoted(c)) for c in keep))


def quoted(name: str) -> str:
    return "`" + re.sub("`", "``", name) + "`"


def spread_pairs(members: DataFrame, keys: list[str], item: str, chunk: int) -> DataFrame:
    """Deal the members of each key into cells such that any two of them meet in a cell.

    Keys with one member are left out. A key of at most ``chunk`` members is one cell. A
    larger one is cut into chunks by a hash of ``item``, and there is a cell for every two
    chunks, so no cell exceeds about twice ``chunk`` however many rows share the key.
    Adds ``chunk``, the member's own, and the cell's chunks ``cell_a`` and ``cell_b``.
    """
    sizes = (members.groupBy(*keys).agg(F.count(F.lit(1)).alias("members"))
             .where("members > 1")
             .select(*keys, F.ceil(F.col("members") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64(F.col(item), F.lit(7)), F.col("chunks")).cast("int")
    return (members.join(sizes, keys)
            .withColumn("chunk", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumn("cell_a", F.least("chunk", "other"))
            .withColumn("cell_b", F.greatest("chunk", "other"))
            .drop("other", "chunks"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Group linked nodes: one row (node, root) per node of ``edges`` (a, b).

    ``root`` is the smallest node reachable. Alternates two steps until nothing changes:
    link every larger neighbour of a node to the node's smallest neighbour, then link a
    node and its smaller neighbours to the smallest of them. No step gathers a node's
    neighbours in one place; minima are aggregated before the shuffle and the joins can be
    split where one node has very many links.
    """
    links = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        large = materialize(large.distinct(), "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"),
                                                                F.col("m").alias("b"))
                 .union(lowest))
        links = materialize(small.distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                        F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 30)))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node")).distinct()
            return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .union(roots.select("node", F.col("node").alias("root"))))
        before = now


def labelled_sample(labelled: DataFrame, max_per_class: int) -> DataFrame:
    """A bounded sample (text, label 0 or 1) to fit a classifier on.

    At most ``max_per_class`` texts of each class, picked by a hash of the text, so that a
    rerun picks the same. Equal texts count once; other labels and null texts are left out.
    """
    usable = labelled.where("text is not null and label in (0, 1)").select(
        F.xxhash64("text").alias("pick"), "text", F.col("label").cast("int").alias("label"))
    picks = usable.select("pick", "label").distinct()
    chosen = [picks.where(F.col("label") == k).orderBy("pick").limit(max_per_class) for k in (0, 1)]
    return materialize(usable.join(chosen[0].union(chosen[1]), ["pick", "label"])
                       .dropDuplicates(["pick", "label"]).select("text", "label"), "sample")


def texts_to_learn(docs: DataFrame, labels: DataFrame, max_per_class: int) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) with their label from ``labels`` (doc_id, label).

    Those that ``labelled_sample`` would pick of all labelled texts. They are picked by hash
    first, so that no text is shuffled to meet its label, only ids and hashes; the picks, at
    most ``max_per_class`` of each class, are then sent to the texts.
    """
    text = F.col("text").cast("string")
    hashes = docs.where(text.isNotNull()).select("doc_id", F.xxhash64(text).alias("pick"))
    picks = hashes.join(labels, "doc_id").groupBy("label", "pick").agg(F.min("doc_id").alias("doc_id"))
    chosen = [picks.where(F.col("label") == k).orderBy("pick").limit(max_per_class) for k in (0, 1)]
    chosen = materialize(chosen[0].union(chosen[1]), "picks")
    return (docs.select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id")
            .where(F.xxhash64("text") == F.col("pick")).select("text", "label"))
