"""Remove passages that an earlier document, or an earlier part of the same one, already has.

A passage is any ``WINDOW`` words in a row. Every window has an anchor, its phrase of ``PHRASE``
words with the smallest hash, so equal windows have equal anchors, and a window whose anchor
occurs once in the corpus cannot recur. The other windows are confirmed word by word: stretches
of text that share anchors meet in one shard, which compiles their windows into an Aho-Corasick
automaton over word numbers and streams the stretches through it to locate each window's first
occurrence. Only documents' recurring stretches travel to the automata, each to the one that
knows its phrase; no shard sees the whole corpus. All that isn't a first occurrence is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.llm.common import read, saved

WINDOW = 20
PHRASE = 8
# Slots of the table that tells recurring phrases by their hash, 16 MB. Two phrases in one slot
# only send more text to the automata, so the size never changes a result.
SLOTS = 1 << 27
FREQUENT = 10_000  # from so many places on, a phrase's windows are dealt out one by one
SHARD = 20_000  # stretches of text in an automaton
BLOCK = 1 << 20  # bytes hashed at once

SPACE = re.compile(rb"[\x20\x09-\x0D]")
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among the numbers of 64 bits


@lru_cache(maxsize=64)
def _power_table(base: int, size: int) -> np.ndarray:
    found = np.full(size, base, dtype=np.uint64)
    found[0] = 1
    return np.cumprod(found)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers, from tables whose sizes double."""
    return _power_table(base, 1 << max(12, (n - 1).bit_length()))[:n]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A number of 64 bits for every word, from running sums over the text's bytes."""
    found, at = [], 0
    while at < len(text):
        cut = SPACE.search(text, at + BLOCK)
        end = cut.start() if cut else len(text)
        part = np.frombuffer(text, np.uint8, end - at, at)
        inside = np.zeros(len(part) + 2, dtype=bool)
        np.logical_not(IS_SPACE[part], out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part + np.uint64(1)) * _powers(BASE, len(part)), out=sums[1:])
        found.append(_mixed((sums[last] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), len(part))[first]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _phrases(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words."""
    n = len(words) - length + 1
    factors = _powers(BASE, length + 1)[1:]
    return _mixed(sum(words[k:k + n] * factors[k] for k in range(length)))


def anchored_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first window, number of windows, anchor's hash."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    phrases = _phrases(words, PHRASE)
    # The hash's upper half, then the place: the smallest is the leftmost smallest hash.
    low = np.uint64((1 << 32) - 1)
    least, span = (phrases & ~low) | np.arange(len(phrases), dtype=np.uint64), 1
    while span < WINDOW - PHRASE + 1:
        step = min(span, WINDOW - PHRASE + 1 - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    edges = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]))
    first = edges[:-1]
    return first, np.diff(edges), phrases[(least[first] & low).astype(np.int64)]


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes % np.uint64(SLOTS)
    return (table[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each anchor occurs, added up per batch of documents."""
    for batch in batches:
        anchors = [anchored_runs(word_hashes(t or b""))[2] for t in batch.column("text").to_pylist()]
        if anchors:
            anchor, places = np.unique(np.concatenate(anchors), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(places)], names=["anchor", "places"])


def _stretches(batches: Iterator[pa.RecordBatch], recurring: np.ndarray, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The stretches of text below recurring anchors, each once per batch, where it comes first.

    ``cell`` is equal for equal windows. It is the anchor's hash, or that of the window itself
    where the anchor is frequent.
    """
    for batch in batches:
        found: dict[tuple[int, bytes], tuple[int, int, int]] = {}
        for doc, twin, text in zip(*(batch.column(c).to_pylist() for c in ("id", "twin", "text"))):
            hashes = word_hashes(text or b"")
            first, windows, anchor = anchored_runs(hashes)
            keep = _marked(recurring, anchor)
            if not keep.any():
                continue
            first, windows, anchor = first[keep], windows[keep], anchor[keep]
            often = _marked(frequent, anchor)
            if often.any():
                single = np.concatenate([np.arange(a, a + n) for a, n in zip(first[often], windows[often])])
                first = np.concatenate([first[~often], single])
                windows = np.concatenate([windows[~often], np.ones_like(single)])
                anchor = np.concatenate([anchor[~often], _phrases(hashes, WINDOW)[single]])
            words = text.split()
            for start, n, cell in zip(first.tolist(), windows.tolist(), anchor.view(np.int64).tolist()):
                key, place = (cell, b" ".join(words[start:start + n + WINDOW - 1])), (doc, twin, start)
                if found.get(key, place) >= place:
                    found[key] = place
        if found:
            columns = [*zip(*found), *zip(*found.values())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32()))],
                names=["cell", "words", "id", "twin", "start"])


def first_occurrences(stretches: pd.DataFrame) -> pd.DataFrame:
    """Where the windows of a shard's stretches (cell, words, id, twin, start) occur first."""
    stretches = stretches.sort_values(["id", "twin", "start"]).drop_duplicates("words")
    # No window occurs twice in a stretch, since all of them have one anchor. So where a cell's
    # stretches are all alike, its windows first occur in the first of them.
    alone = ~stretches["cell"].duplicated(keep=False)
    rows = stretches[alone]
    n = rows["words"].map(lambda words: words.count(b" ") + 2 - WINDOW).to_numpy(dtype=np.int64)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    whole = rows.loc[rows.index.repeat(n), ["id", "twin", "start"]]

    rows = stretches[~alone]
    numbers: dict[bytes, int] = {}
    texts = [tuple([numbers.setdefault(w, len(numbers)) for w in words.split(b" ")]) for words in rows["words"]]
    windows = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    # From the last stretch to the first, so that a window keeps its first place.
    for row in range(len(texts) - 1, -1, -1):
        text = texts[row]
        for at in range(len(text) - WINDOW, -1, -1):
            windows.add_word(text[at:at + WINDOW], (row, at))
    windows.make_automaton()
    firsts = [(row, end - WINDOW + 1) for row, text in enumerate(texts) for end, first in windows.iter(text)
              if first == (row, end - WINDOW + 1)]
    row, at = np.array(firsts, dtype=np.int64).reshape(-1, 2).T
    mixed = rows[["id", "twin", "start"]].iloc[row]
    return pd.concat([whole.assign(start=whole["start"] + within), mixed.assign(start=mixed["start"] + at)])


def _without_repeats(batches: Iterator[pa.RecordBatch], recurring: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, firsts in zip(batch.column("text").to_pylist(), batch.column("firsts").to_pylist()):
            words = (text or b"").split()
            removed = np.zeros(len(words), dtype=bool)
            if len(words) >= WINDOW:
                _, windows, anchor = anchored_runs(word_hashes(text))
                again = np.repeat(_marked(recurring, anchor), windows)
                again[firsts or []] = False
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                edges[:len(again)] += again
                edges[WINDOW:] -= again
                removed = np.cumsum(edges[:-1]) > 0
            out.append((len(words), int(removed.sum()), b" ".join(w for w, r in zip(words, removed.tolist()) if not r)))
        if out:
            sizes, removals, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removals, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "text"])


def _table(phrases: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit set for the slot of every phrase."""
    slot = F.col("anchor").bitwiseAND(F.lit(SLOTS - 1)) + 1
    rows = (phrases.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    table = np.zeros(SLOTS // 8, dtype=np.uint8)
    for r in rows.collect():
        at = (r.bucket - 1) * len(r.bits)
        table[at:at + len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return table


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with n_words, n_removed and the text that is left.

    A word goes if any ``WINDOW`` words in a row around it also start earlier: in a document of
    smaller doc_id, or before in the same one. That is judged on the texts as they come. What is
    left is joined by single spaces. Null and empty texts, and those of white space, have no words;
    shorter ones than a window stay whole. Rows without an id count as later than all others, rows
    that share an id are ordered by a hash of their text, and rows equal in both count as one
    document. Other columns are ignored.
    """
    text = F.col("text").cast("string")
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                       F.xxhash64(text).alias("twin"), text.cast("binary").alias("text"))
    anchors = (docs.select("text").mapInArrow(_count, "anchor long, places long")
               .groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1"))
    anchors = saved(anchors, "recurring-phrases")
    recurring, frequent = _table(anchors), _table(anchors.where(F.col("places") >= FREQUENT))
    shards = (anchors.agg(F.sum("places")).first()[0] or 0) // SHARD + 1

    stretches = docs.select("id", "twin", "text").mapInArrow(
        partial(_stretches, recurring=recurring, frequent=frequent), "cell long, words binary, id long, twin long, start int")
    firsts = (stretches.groupBy(F.pmod("cell", F.lit(shards)).alias("shard"))
              .applyInPandas(first_occurrences, "id long, twin long, start int")
              .groupBy("id", "twin").agg(F.collect_list("start").alias("firsts")))
    return (docs.join(firsts, ["id", "twin"], "left").select("doc_id", "text", "firsts")
            .mapInArrow(partial(_without_repeats, recurring=recurring),
                        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of the rest."""
    return (remove_repeated_passages(read(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
