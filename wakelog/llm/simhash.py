"""Near-duplicate documents by SimHash fingerprints, searched with pivot distance tables.

A document's fingerprint has a bit set where over half of its shingle hashes have it set.
Two fingerprints that differ in few bits belong to nearly equal documents. Candidate pairs
must agree on half of the fingerprint's blocks, which any pair within the bit limit does.
Within such a group, a table holds each fingerprint's Hamming distance to many reference
fingerprints (the pivots). By the triangle inequality two fingerprints are at least as far
apart as any of these coordinates differ, so most pairs are discarded from the table alone;
the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakelog.llm.common import connected_components, free_name, read, spread_pairs, text_key
from wakelog.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 6
PIVOTS = 32
CHUNK = 512
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, as a signed number; 0 if it has no words."""
    # bytes.lower() and bytes.split() know ASCII letters and white space only, as wanted.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = words[at:at + SHINGLES_AT_ONCE + shingle_words - 1]
        if len(part) <= shingle_words:
            shingles = [b" ".join(part)]
        else:
            shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def pivot_table(prints: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Hamming distances of fingerprints (unsigned) to the reference fingerprints."""
    references = np.random.default_rng(64).integers(0, 1 << 64, pivots, dtype=np.uint64)
    return np.bitwise_count(prints[:, None] ^ references[None, :]).astype(np.int8)


def linked_in_cells(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each row, a linked row of the same cell that stands for its group (or itself).

    Rows must be sorted by cell. All pairs of a cell are compared, but only one
    representative per row is kept, so the result grows with the rows, not the pairs.
    """
    table = pivot_table(prints)
    order = np.lexsort((table[:, 0], cells))
    cells, prints, table = cells[order], prints[order], table[order]
    n = len(cells)
    root = np.arange(n)
    left, step = np.arange(n), 1
    while True:
        # Rows of a cell are sorted by their first coordinate: once a partner is too far in
        # it, all later ones are.
        left = left[left + step < n]
        right = left + step
        near = (cells[left] == cells[right]) & (table[right, 0] - table[left, 0] <= max_bits)
        left, right = left[near], right[near]
        if not len(left):
            break
        maybe = root[left] != root[right]
        a, b = left[maybe], right[maybe]
        close = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
        a, b = a[close], b[close]
        same = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        join_groups(root, a[same], b[same])
        step += 1
    out = np.empty(n, dtype=np.int64)
    out[order] = order[root]
    return out


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of rows a[i] and b[i]; ``root`` points at each group's first row."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up


def _fingerprints(parts: Iterator[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    for part in parts:
        prints = [fingerprint(t, shingle_words) for t in part["text"]]
        yield part.drop(columns="text").assign(print=np.array(prints, dtype=np.int64))


def _link_cells(parts: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within cells; a cell may span batches, so its last rows wait for the next one."""
    keys = ["band", "part", "cell_a", "cell_b"]

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        new = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
        prints = rows["print"].to_numpy()
        to = prints[linked_in_cells(np.cumsum(new), prints.view(np.uint64), max_bits)]
        keep = to != prints
        return pd.DataFrame({"a": prints[keep], "b": to[keep]})

    waiting = None
    for part in parts:
        if waiting is not None:
            part = pd.concat([waiting, part], ignore_index=True)
        if not len(part):
            continue
        last = (part[keys] == part[keys].iloc[-1]).all(axis=1)
        waiting = part[last]
        if not last.all():
            yield link(part[~last])
    if waiting is not None and len(waiting):
        yield link(waiting)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (hex) and component_id, the smallest doc_id among the
    documents reachable over links, one row per input row. Null texts, empty ones and those of
    white space have the fingerprint 0 and are linked with each other. Rows with a null doc_id take part and get their group's id,
    null if no row of the group has an id. Repeated rows stay repeated.
    """
    return _grouped(docs, None, shingle_words, max_bits, blocks).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, row_key: Column | None, shingle_words: int = SHINGLE_WORDS,
             max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Every row's id, ``row_key`` if given, print, component_id and root, the print that names its group."""
    if not 0 <= max_bits < blocks:
        raise ValueError("max_bits must be less than blocks")
    keys = [] if row_key is None else [row_key.cast("binary").alias("row_key")]
    prints = materialize(
        docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"),
                    *keys)
        .mapInPandas(partial(_fingerprints, shingle_words=shingle_words), "id long, print long" + ", row_key binary" * len(keys)),
        "fingerprints")
    classes = prints.groupBy("print").agg(F.min("id").alias("first_id"))

    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - max_bits):
        mask = sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    bands = F.array(*(F.struct(F.lit(k).alias("band"), F.col("print").bitwiseAND(F.lit(m)).alias("part"))
                      for k, m in enumerate(masks)))
    members = classes.select("print", F.inline(bands))
    cells = spread_pairs(members, ["band", "part"], "print", CHUNK)
    keys = ["band", "part", "cell_a", "cell_b"]
    links = (cells.repartition(*keys).sortWithinPartitions(*keys).select("print", *keys)
             .mapInPandas(partial(_link_cells, max_bits=max_bits), "a long, b long"))

    groups = connected_components(links)
    named = groups.join(classes, groups["node"] == classes["print"]).select("node", "root", "first_id")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = named.join(smallest, "root").select(F.col("node").alias("print"), "root", "group_id")
    component = (classes.join(linked, "print", "left")
                 .select("print", F.coalesce("root", "print").alias("root"),
                         F.coalesce("group_id", "first_id").alias("component_id")))
    return prints.join(component, "print")


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Rows without an id come last. Of a group's rows that share the smallest id, or have none,
    one picked by a hash of its text stays. Groups are told apart by their texts, so rows of
    different groups may share an id. Columns stay as they are.
    """
    # Equal for rows with equal id and text only, and never null.
    row_key = F.unhex(F.md5(F.concat_ws("|", F.col("doc_id").cast("string"), F.hex(text_key(F.col("text").cast("string"))))
                            .cast("binary")))
    kept = (_grouped(docs, row_key, **options).groupBy("root")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("first")).select("first.row_key"))
    key, kept_key, rank = (free_name(docs, name) for name in ("row_key", "kept_key", "rank"))
    kept = kept.withColumnRenamed("row_key", kept_key)
    joined = docs.withColumn(key, row_key).join(kept, F.col(key) == F.col(kept_key)).drop(kept_key)
    order = Window.partitionBy(key).orderBy(F.lit(1))
    return joined.withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1).drop(key, rank)


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, tables_dir, "documents"))
