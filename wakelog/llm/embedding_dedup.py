"""Near-duplicate embeddings of equal label, found with robust-pruned graphs.

Most vectors have no near-duplicate. Vectors first get short codes, the random directions they
are closest to; only the codes travel to find out who shares one. Vectors that share codes,
directly or through others, are a family, and families are dealt into shards of bounded size.
In each shard a flat graph links every vector to neighbours in different directions: a
candidate is pruned when a kept one is clearly closer to it. A search walks greedily from the
shard's medoids towards each vector and widens over all neighbours within the wanted
similarity. Every link is verified by its cosine in double precision, and the recall is
audited against brute force on a sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakelog.llm.common import connected_components, read, spread_pairs
from wakelog.llm.simhash import join_groups
from wakelog.session import materialize

MIN_COSINE = 0.98
SHARD = 1024
# A code names the closest of so many random directions and their opposites, several times over.
DIRECTIONS = 64
# A pair just at the wanted similarity shares no code at most this often.
MISSED = 0.001
# Codes are so long that a vector shares one with fewer unrelated vectors than this, on average.
STRANGERS = 0.2
MAX_LENGTH = 5
POOL, RANDOM, DEGREE, ALPHA = 48, 16, 20, 1.2
LINKS_BACK = 8
BEAM, MEDOIDS, SLACK = 32, 4, 0.02
SAMPLED, AUDITED = 1000, 256
CELL = ["part", "shard", "cell_a", "cell_b"]


def code_sizes(sample: np.ndarray, vectors: int, min_cosine: float) -> tuple[int, int]:
    """How many codes each of so many vectors needs, and how many directions each code names.

    Longer codes are shared by fewer unrelated vectors, but also by fewer similar ones, so
    that more of them are needed. The sample tells how similar unrelated vectors are; only the
    amount of work depends on it.
    """
    draw = np.random.default_rng(3)
    one, other = draw.normal(size=(2, 20_000, DIRECTIONS))
    grid = np.append(np.arange(0, min_cosine, 0.05), min_cosine)
    same = np.array([np.mean(_closest(one) == _closest(c * one + math.sqrt(1 - c * c) * other)) for c in grid])
    cosine = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
    unrelated = np.interp(cosine[cosine < min_cosine], grid, same)
    for length in range(1, MAX_LENGTH + 1):
        codes = math.ceil(math.log(MISSED) / math.log1p(-min(same[-1] ** length, 1 - 1e-9)))
        if not len(unrelated) or codes * vectors * np.mean(unrelated ** length) <= STRANGERS:
            break
    return codes, length


def _closest(along: np.ndarray) -> np.ndarray:
    """The direction each row lies closest to, given its extent along all; opposites count apart."""
    best = np.abs(along).argmax(axis=1)
    return 2 * best + (along[np.arange(len(along)), best] < 0)


def _codes(batches: Iterator[pa.RecordBatch], codes: int, length: int) -> Iterator[pa.RecordBatch]:
    """The codes of each different vector of a batch (node, part_key, unit)."""
    for batch in batches:
        node, first = np.unique(batch.column(0).to_numpy(), return_index=True)
        part_key, units = batch.column(1).to_numpy()[first], batch.column(2).take(pa.array(first))
        sizes = pc.list_value_length(units).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            vectors = units.take(pa.array(at)).flatten().to_numpy().reshape(-1, size).astype(np.float32)
            draw = np.random.default_rng(int(size))
            found = np.zeros((len(at), codes), dtype=np.int64)
            for k in range(codes):
                for _ in range(length):
                    directions = draw.standard_normal((size, DIRECTIONS), dtype=np.float32)
                    found[:, k] = found[:, k] * 2 * DIRECTIONS + _closest(vectors @ directions)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * codes), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(node[at]), pa.array(part_key[at]), lists], names=["node", "part_key", "codes"])


def prune(cosine: np.ndarray, seed: int = 1) -> np.ndarray:
    """Neighbours of each vector, at most DEGREE, padded with the vector itself.

    ``cosine`` has the similarity of every two vectors. The candidates are a vector's most
    similar ones and some random ones, which keep distant groups connected. From the nearest
    on, each is kept unless a kept one is ALPHA times closer to it than the vector is.
    """
    n = len(cosine)
    pool = min(POOL, n)
    near = np.argpartition(-cosine, pool - 1, axis=1)[:, :pool]
    candidates = np.hstack([near, np.random.default_rng(seed).integers(0, n, (n, RANDOM))])
    rows = np.arange(n)[:, None]
    away = 1 - cosine[rows, candidates]
    order = np.argsort(away, axis=1)
    candidates, away = candidates[rows, order], away[rows, order]
    alive = candidates != rows
    kept = np.repeat(rows, DEGREE, axis=1)
    for k in range(DEGREE):
        some = alive.any(axis=1)
        if not some.any():
            break
        pick = candidates[rows[:, 0], alive.argmax(axis=1)]
        kept[some, k] = pick[some]
        between = 1 - cosine[pick[:, None], candidates]
        alive &= (candidates != pick[:, None]) & (ALPHA * between > away)
    return kept


def greedy_search(cosine: np.ndarray, graph: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The best nodes met on greedy walks from the medoids towards each query."""
    n, rows = len(cosine), np.arange(len(queries))[:, None]
    middle = np.argsort(-cosine.sum(axis=0))[:MEDOIDS]
    beam = np.repeat(middle[None, :], len(queries), axis=0)
    score = cosine[queries[:, None], middle]
    done = np.zeros(beam.shape, dtype=bool)
    seen = np.zeros((len(queries), n), dtype=bool)
    seen[:, middle] = True
    while not done.all():
        pick = np.argmax(np.where(done, -2, score), axis=1)
        done[rows[:, 0], pick] = True
        found = graph[beam[rows[:, 0], pick]]
        new = ~seen[rows, found]
        seen[rows, found] = True
        close = np.where(new, cosine[queries[:, None], found], -2)
        beam, score = np.hstack([beam, found]), np.hstack([score, close])
        done = np.hstack([done, ~new])
        order = np.argsort(-score, axis=1, kind="stable")[:, :BEAM]
        beam, score, done = beam[rows, order], score[rows, order], done[rows, order]
    return beam


def links_in_range(cosine: np.ndarray, graph: np.ndarray, leads_to: np.ndarray, min_cosine: float) -> np.ndarray:
    """A matrix of the pairs found with at least this cosine.

    ``leads_to`` is the graph as a matrix. Widening multiplies reached nodes with it, which takes
    the same memory however many neighbours a dense group has in range.
    """
    n = len(cosine)
    linked = np.zeros((n, n), dtype=bool)
    for at in range(0, n, 256):
        queries = np.arange(at, min(n, at + 256))
        beam = greedy_search(cosine, graph, queries)
        seen = np.zeros((len(queries), n), dtype=bool)
        new = seen.copy()
        new[np.arange(len(queries))[:, None], beam] = True
        new[np.arange(len(queries)), queries] = True
        while new.any():
            seen |= new
            query, node = np.nonzero(new)
            found = cosine[queries[query], node]
            hit, near = found >= min_cosine, found >= min_cosine - SLACK
            linked[queries[query[hit]], node[hit]] = True
            reached = np.zeros(new.shape, dtype=np.float32)
            reached[query[near], node[near]] = 1
            new = (reached @ leads_to > 0) & ~seen
    linked |= linked.T
    np.fill_diagonal(linked, False)
    return linked


def _links(cell: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Number of links and a linked node for each of a cell's vectors."""
    cell = cell.sort_values("node", ignore_index=True)
    node, n = cell["node"].to_numpy(), len(cell)
    vectors = np.stack(cell["unit"].to_numpy())
    cosine = vectors @ vectors.T
    near = prune(cosine)
    # Without links back from the nearest neighbours, a vector at the rim of a dense group
    # could have none leading to it.
    leads_to = np.zeros((n, n), dtype=np.float32)
    leads_to[np.arange(n)[:, None], near] = 1
    leads_to[near[:, :LINKS_BACK], np.arange(n)[:, None]] = 1
    linked = links_in_range(cosine, near, leads_to, min_cosine)
    if cell["cell_a"][0] != cell["cell_b"][0]:
        chunk = cell["chunk"].to_numpy()
        linked &= chunk[:, None] != chunk[None, :]
    root = np.arange(n)
    for i in range(n):
        others = np.flatnonzero(linked[i, i + 1:]) + i + 1
        others = others[root[others] != root[i]]
        join_groups(root, np.full(len(others), i), others)
    return pd.DataFrame({"node": node, "links": linked @ cell["copies"].to_numpy(), "root": node[root]})


def _true_links(parts: Iterator[pd.DataFrame], sample: pd.DataFrame, min_cosine: float) -> Iterator[pd.DataFrame]:
    """Brute force: how many vectors of each task link with each sampled one."""
    for part in parts:
        for group, at in part.groupby("part").indices.items():
            asked = sample[sample["part"] == group]
            if len(asked):
                close = np.stack(asked["unit"].to_numpy()) @ np.stack(part["unit"].to_numpy()[at]).T >= min_cosine
                close &= asked["node"].to_numpy()[:, None] != part["node"].to_numpy()[at][None, :]
                yield pd.DataFrame({"node": asked["node"].to_numpy(), "true_links": close.sum(axis=1)})


def families(rows: DataFrame, min_cosine: float) -> DataFrame:
    """Vectors that may have links (node, family), from rows (node, part, unit).

    Linked vectors are of one family, but for the few pairs that share no code.
    """
    largest = rows.groupBy("part").count().orderBy(F.desc("count")).first()
    if largest is None:
        return rows.select("node", F.col("node").alias("family"))
    some = rows.where(F.col("part") == largest["part"]).select("unit").orderBy(F.xxhash64("node")).limit(SAMPLED).collect()
    codes, length = code_sizes(np.array([r.unit for r in some]), largest["count"], min_cosine)
    shared = (rows.select("node", F.xxhash64("part").alias("part_key"), "unit")
              .mapInArrow(partial(_codes, codes=codes, length=length), "node long, part_key long, codes array<long>")
              .select("node", "part_key", F.posexplode("codes").alias("number", "code"))
              .select("node", F.xxhash64("part_key", "number", "code").alias("code")))
    first = F.min("node").over(Window.partitionBy("code"))
    edges = shared.select(F.col("node").alias("a"), first.alias("b"))
    return connected_components(edges).withColumnRenamed("root", "family")


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and group of every vector (vec_id, embedding, label): one row per input row.

    Returns vec_id, n_links, component_id, kept, and recall, the audited share of true links
    that were found. Only vectors of equal label and length are compared. A null label, and a
    vector that is null, empty or zero or has null or non-finite components, links with nothing.
    Equal vectors are searched once and counted as often as they occur. Rows with a null
    vec_id take part; a group has the smallest id that isn't null.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    wide = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), value.alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = (F.col("label").isNotNull() & F.col("norm").isNotNull() & (F.col("norm") > 0)
              & ~F.isnan("norm") & (F.col("norm") < float("inf")))
    # Vectors are read again where they are needed: they are most of the data, and few have links.
    rows = wide.withColumn("norm", norm).select(
        "vec_id", F.when(usable, F.concat_ws(" ", F.size("v"), "label")).alias("part"),
        F.when(usable, F.transform("v", lambda x: x / F.col("norm"))).alias("unit"))
    rows = rows.withColumn("node", F.when(F.col("part").isNotNull(), F.xxhash64("part", "unit")))
    known = rows.where("part is not null")

    members = materialize(
        known.join(families(known, min_cosine), "node").groupBy("node")
        .agg(F.first("part").alias("part"), F.first("family").alias("family"), F.first("unit").alias("unit"),
             F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "members")
    # Small families share a shard; a large one has its own, which is cut into cells.
    sizes = members.groupBy("part", "family").agg(F.count(F.lit(1)).alias("size"))
    small = sizes.where(F.col("size") <= SHARD // 2)
    shards = small.groupBy("part").agg(F.ceil(F.sum("size") / (SHARD // 2)).alias("shards"))
    shard = F.when(F.col("size") <= SHARD // 2, F.concat_ws(" ", F.lit("of"), F.pmod(F.xxhash64("family"), F.col("shards"))))
    dealt = sizes.join(shards, "part", "left").select("part", "family", F.coalesce(shard, F.col("family").cast("string")).alias("shard"))
    cells = spread_pairs(members.join(dealt, ["part", "family"]).select("node", "unit", "copies", "part", "shard"),
                         ["part", "shard"], "node", SHARD)
    found = materialize(cells.groupBy(*CELL).applyInPandas(
        lambda cell: _links(cell, min_cosine), "node long, links long, root long"), "links")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    smallest = groups.join(members.select("node", "first_id"), "node").groupBy("root").agg(F.min("first_id").alias("group_id"))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = totals.join(groups.join(smallest, "root").select("node", "group_id"), "node", "left")
    copied = (known.groupBy("node").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1"))
    facts = copied.join(linked, "node", "full").select(
        "node", F.coalesce("group_id", "first_id").alias("group_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))

    picked = materialize(known.select("node").distinct().orderBy(F.xxhash64("node")).limit(AUDITED), "audited")
    sample = (known.join(F.broadcast(picked), "node").select("node", "part", "unit")
              .dropDuplicates(["node"]).toPandas())
    audit = (known.select("node", "part", "unit")
             .mapInPandas(partial(_true_links, sample=sample, min_cosine=min_cosine), "node long, true_links long")
             .groupBy("node").agg(F.sum("true_links").alias("true_links")).join(totals, "node", "left")
             .agg(F.sum(F.least(F.coalesce("links", F.lit(0)), "true_links")), F.sum("true_links")).first())
    recall = (audit[0] or 0) / audit[1] if audit[1] else 1.0

    component = F.coalesce("group_id", "vec_id")
    return rows.select("vec_id", "node").join(facts, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
        F.lit(float(recall)).alias("recall"))


def embeddings_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicates(read(spark, tables_dir, "embeddings"))
