"""Score documents for quality with a ranking learned from preference pairs.

A good document is preferred to a bad one. The Bradley-Terry model gives every document a
strength, here a weighted sum of features of its text, and the chance that one is preferred
to another is the logistic function of the difference. The weights come from minimising the
logistic loss on feature differences of pairs, in which every labelled document takes part.
Strengths only rank; the limit between good and bad is the quantile of the strengths of all
labelled documents that equals their share of bad ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakelog.llm.common import quoted, read, saved
from wakelog.llm.toxicity import remainder
from wakelog.session import materialize

# Pairs are made within groups of documents, each with about so many of a class at most and at least.
MAX_PER_CLASS, MIN_PER_CLASS = 10_000, 50
PARTNERS = 10  # for each document, of the other class
STEPS, DECAY = 30, 1e-4
GOOD = 0.7
HELD_OUT, HELD_OUT_REMAINDER = 4, 2
CLOSING = b".,;:!?\"')"
# Classes of bytes, counted in one pass: white space, lower case, upper case, digits,
# sentence marks, other symbols, other letters.
BYTE_CLASS = np.array([0 if c <= 32 else 1 if 97 <= c <= 122 else 2 if 65 <= c <= 90 else 3 if 48 <= c <= 57
                       else 4 if c in CLOSING else 5 if c < 128 else 6 for c in range(256)])
PIECE = 400  # words
Model = tuple[np.ndarray, np.ndarray, np.ndarray, float, float]


def features(text: str | None) -> np.ndarray:
    """What the model sees of a text; a null text counts as empty.

    Shares of kinds of characters, word lengths and repetition, over the whole text and at
    its worst piece, since a document may turn bad half way.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    if not n:
        return np.concatenate([np.zeros(22), [1.0]])
    pieces = []
    # A short rest belongs to the piece before it.
    starts = [at for at in range(0, n, PIECE) if not at or n - at >= PIECE // 4]
    for at, end in zip(starts, [*starts[1:], n]):
        part = words[at:end]
        joined = b" ".join(part)
        kinds = np.bincount(BYTE_CLASS[np.frombuffer(joined, dtype=np.uint8)], minlength=7) / len(joined)
        m = len(part)
        pieces.append([*kinds[1:6], sum(map(eq, part, part[1:])) / m, 1 - len(set(part)) / m,
                       sum(len(w) for w in part) / m / 10, joined.count(b"|") / m,
                       kinds[2] / (kinds[1] + kinds[2] + 0.01)])
    table = np.array(pieces)
    lines = data.split(b"\n")
    return np.concatenate([table.mean(axis=0), table.max(axis=0),
                           [np.log1p(n) / 10, 1 - len(set(lines)) / len(lines), 0.0]])


def expand(seen: np.ndarray) -> np.ndarray:
    """Features with their square roots, which tell small shares apart."""
    return np.hstack([seen, np.sqrt(np.abs(seen))])


def _moments(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of the features and of their squares over each part."""
    for part in parts:
        if len(part):
            seen = expand(np.stack(part["seen"].to_numpy()))
            yield pd.DataFrame({"sums": [np.concatenate([seen.sum(axis=0), (seen ** 2).sum(axis=0)])]})


def _slopes(groups: Iterator[pd.DataFrame], mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> Iterator[pd.DataFrame]:
    """Number, loss, gradient and curvature of the pairs of each task, summed."""
    size = len(weights)
    sums = np.zeros(2 + size + size * size)
    for part in groups:
        for good, bad in zip(part["good"], part["bad"]):
            if not len(good) or not len(bad):
                continue
            good, bad = (np.clip((expand(np.stack(seen)) - mean) / scale, -8, 8) for seen in (good, bad))
            draw = np.random.default_rng(5)
            for _ in range(PARTNERS):
                most = max(len(good), len(bad))
                lead = (good[np.resize(draw.permutation(len(good)), most)]
                        - bad[np.resize(draw.permutation(len(bad)), most)])
                margin = lead @ weights
                wrong = 1 / (1 + np.exp(np.clip(margin, -50, 50)))
                curve = (lead * (wrong * (1 - wrong))[:, None]).T @ lead
                sums += np.concatenate([[most, np.logaddexp(0, -margin).sum()], -lead.T @ wrong, curve.ravel()])
    yield pd.DataFrame({"sums": [sums]})


def _total(rows: DataFrame, work) -> np.ndarray:
    return np.sum([r.sums for r in rows.mapInPandas(work, "sums array<double>").collect()], axis=0)


def fit_ranking(labelled: DataFrame, sizes: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, scale and weights of the features, learned from all of (doc_id, label, seen).

    Every document is paired with several of the other class in its group. A rare class is
    repeated, so that no group is without it. The weights come from Newton's method.
    """
    sums = _total(labelled.select("seen"), _moments) / sum(sizes.values())
    mean, square = np.split(sums, 2)
    scale = np.sqrt(np.maximum(0, square - mean ** 2)) + 1e-6
    groups = math.ceil(max(sizes.values()) / MAX_PER_CLASS)
    copies = {k: min(groups, math.ceil(MIN_PER_CLASS * groups / n)) for k, n in sizes.items()}
    times = F.when(F.col("label") == 1, copies[1]).otherwise(copies[0])
    dealt = labelled.withColumn("turn", F.explode(F.sequence(F.lit(0), times - 1))).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "seen") % groups + F.col("turn"), F.lit(groups)))
    paired = materialize(dealt.groupBy("group").agg(*(
        F.sort_array(F.collect_list(F.when(F.col("label") == k, F.col("seen")))).alias(name)
        for k, name in ((1, "good"), (0, "bad")))), "groups")
    size = len(mean)
    weights, tried, least = np.zeros(size), np.zeros(size), np.inf
    for _ in range(STEPS):
        sums = _total(paired, partial(_slopes, mean=mean, scale=scale, weights=tried))
        loss = sums[1] / sums[0] + DECAY / 2 * tried @ tried
        if loss > least:  # too far
            tried = (weights + tried) / 2
            continue
        done, weights, least = least - loss < 1e-7, tried, loss
        if done:
            break
        gradient = sums[2:2 + size] / sums[0] + DECAY * weights
        curve = sums[2 + size:].reshape(size, size) / sums[0] + DECAY * np.eye(size)
        tried = weights - np.linalg.solve(curve, gradient)
    return mean, scale, weights


def strengths(seen: np.ndarray, model: Model) -> np.ndarray:
    mean, scale, weights, *_ = model
    return np.clip((expand(seen) - mean) / scale, -8, 8) @ weights


def _strengths(parts: Iterator[pd.DataFrame], model: Model) -> Iterator[pd.DataFrame]:
    for part in parts:
        if len(part):
            yield pd.DataFrame({"strength": strengths(np.stack(part["seen"].to_numpy()), model)})


def train(labelled: DataFrame) -> Model | None:
    """Learn from all measured documents (doc_id, label 0 or 1, seen); null without both classes.

    Returns mean, scale and weights of the features, the limit between good and bad, and the
    spread of strengths around it.
    """
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    ranking = fit_ranking(labelled, sizes)
    values = materialize(labelled.select("seen").mapInPandas(
        partial(_strengths, model=(*ranking, 0.0, 1.0)), "strength double"), "strengths")
    # The limit lies between the two values around the share of bad ones. An approximate
    # quantile on either side leaves few values to sort.
    share, count = sizes[0] / sum(sizes.values()), sum(sizes.values())
    around = [max(0.0, share - 1e-3), min(1.0, share + 1e-3)]
    low, high, spread = values.agg(F.percentile_approx("strength", around, 10_000).alias("q"), F.stddev_pop("strength").alias("s")).select(
        F.col("q")[0], F.col("q")[1], "s").first()
    below = values.where(F.col("strength") < low).count()
    near = values.where(F.col("strength").between(low, high)).orderBy("strength")
    at = max(0, sizes[0] - 1 - below)
    limit = float(np.mean([r.strength for r in near.offset(at).limit(2).collect()]))
    return *ranking, limit, max(1e-6, spread)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = pa.array([features(t).tolist() for t in batch.column(0).to_pylist()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], seen], names=[*batch.schema.names[1:], "seen"])


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of every row with the features of its text, ``seen``."""
    kept = docs.select(*(F.col(quoted(c)) for c in keep))
    schema = StructType(kept.schema.fields + StructType.fromDDL("seen array<double>").fields)
    return docs.select(F.col("text").cast("string"), *(F.col(quoted(c)) for c in keep)).mapInArrow(_measure, schema)


def _score(batches: Iterator[pa.RecordBatch], model: Model | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = np.full(len(batch), 0.5)
        if model is not None and len(batch):
            seen = np.array(batch.column(0).to_pylist())
            odds = 4 * (strengths(seen, model) - model[3]) / model[4] + np.log(GOOD / (1 - GOOD))
            scores = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores, pa.float64())],
                                         names=[*batch.schema.names[1:], "score"])


def score(measured: DataFrame, model: Model | None) -> DataFrame:
    """Measured rows with their score instead of ``seen``: 0 to 1, and 0.7 at the learned limit.

    Null texts score like empty ones. Without a model every score is 0.5.
    """
    kept = measured.drop("seen")
    schema = StructType(kept.schema.fields + StructType.fromDDL("score double").fields)
    return measured.select("seen", *(F.col(quoted(c)) for c in kept.columns)).mapInArrow(partial(_score, model=model), schema)


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, by a ranking learned from all labelled ones."""
    docs = read(spark, tables_dir, "documents").withColumn("has_text", F.col("text").isNotNull())
    part = remainder(F.col("doc_id"), HELD_OUT)
    labels = (read(spark, tables_dir, "labels").where((part != HELD_OUT_REMAINDER) & F.col("quality").isin(0, 1))
              .select("doc_id", F.col("quality").cast("int").alias("label")))
    # Texts are measured once, to learn from and to score.
    measured = saved(measure(docs, "doc_id", "has_text"), "measured")
    labelled = materialize(measured.where("has_text").join(labels, "doc_id").select("doc_id", "label", "seen"), "labelled")
    return score(measured.select("doc_id", "seen"), train(labelled)).select(
        "doc_id", (part == HELD_OUT_REMAINDER).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))
