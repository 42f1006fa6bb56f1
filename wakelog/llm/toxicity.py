"""Score documents for toxicity with a model that learns sentences from document labels.

Labels only say that a document is toxic, not where (multiple-instance learning). The model
scores every sentence and combines the scores by noisy-or: a document is clean only if all
its sentences are. Training this on document labels makes the sentence scores point at the
offending ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakelog.llm.common import labelled_sample, quoted, read, texts_to_learn

SENTENCE = re.compile(r"[^.!?\n]*[^.!?\n\s][^.!?\n]*[.!?]*")
WORD = re.compile(r"[^\W\d_]+")
# Inflected forms share their first letters.
STEMS = (4, 5, 6)
MAX_PER_CLASS = 4000
MAX_TERMS = 20_000
MIN_LIFT = 3.0
WRONG_LABELS = 0.02  # share of toxic labels that nothing in the text explains
MIN_SHARE = 0.01  # rarer terms only explain single documents
HELD_OUT = 5
OFFENDING = 0.5
OFFENDING_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
# Log odds of a sentence to be toxic before its known terms count. Sentences without any add
# nothing to a document's score, however many there are.
BIAS = -10.0
Model = dict[str, float]  # weights of the terms


def terms(word: str) -> list[str]:
    """What the model knows of a lower-case word: itself and its stems."""
    return [word] + [word[:n] + "-" for n in STEMS if len(word) > n]


def _count_terms(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents with each term, summed within the task first."""
    for part in parts:
        seen = (Counter(), Counter())
        for text, label in zip(part["text"], part["label"]):
            seen[int(label)].update({t for w in set(WORD.findall(text.lower())) for t in terms(w)})
        known = list(seen[0].keys() | seen[1].keys())
        yield pd.DataFrame({"term": known, "clean": [seen[0][t] for t in known],
                            "toxic": [seen[1][t] for t in known]})


def _bags(parts: Iterator[pd.DataFrame], ids: dict[str, int]) -> Iterator[pd.DataFrame]:
    """Each document's sentences as lists of known terms; those without any are left out."""
    for part in parts:
        rows = []
        for text, label in zip(part["text"], part["label"]):
            found = set()
            for sentence in SENTENCE.findall(text.lower()):
                known = sorted({ids[t] for w in set(WORD.findall(sentence)) for t in terms(w) if t in ids})
                if known:
                    found.add(tuple(known))
            rows.append((int(label), [list(s) for s in found]))
        yield pd.DataFrame(rows, columns=["label", "sentences"])


def fit_sentences(bags: pd.DataFrame, n_terms: int, steps: int = 400, decay: float = 1e-3) -> np.ndarray:
    """Weights of the terms, by gradient descent on document labels.

    The log of a sentence's chance to be clean is -log(1 + e^z); their sum over a document's
    sentences gives the noisy-or.
    """
    label = bags["label"].to_numpy(dtype=float)
    doc = np.repeat(np.arange(len(bags)), [len(s) for s in bags["sentences"]])
    sentences = [s for found in bags["sentences"] for s in found]
    lengths = [len(s) for s in sentences]
    term = np.concatenate([np.asarray(s, dtype=np.int64) for s in sentences]) if sentences else np.zeros(0, np.int64)
    at = np.repeat(np.arange(len(sentences)), lengths)
    importance = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
    weights = np.zeros(n_terms)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = np.bincount(at, weights[term], len(sentences)) + BIAS
        dirty = np.bincount(doc, np.logaddexp(0, z), len(bags))
        cleanly = (1 - WRONG_LABELS) * np.exp(-dirty)
        slope = np.where(label == 1, -cleanly / (1 - cleanly), 1.0) * importance
        by_sentence = slope[doc] / (1 + np.exp(-np.clip(z, -50, 50)))
        gradient = np.bincount(term, by_sentence[at], n_terms) + decay * weights / max(1, n_terms) ** 0.5
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        weights -= 0.1 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def train(labelled: DataFrame, max_per_class: int = MAX_PER_CLASS) -> Model:
    """Learn term weights from (text, label 0 or 1).

    At most ``max_per_class`` documents of each class are used. Terms are those that toxic
    documents have significantly more often. Without both classes the model is empty and finds every sentence clean.
    """
    sample = labelled_sample(labelled, max_per_class)
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    if not n0 or not n1:
        return {}
    both = (F.col("toxic") + F.col("clean")) / (n0 + n1)
    lift = ((F.col("toxic") / n1 - F.col("clean") / n0)
            / F.sqrt(F.greatest(both * (1 - both), F.lit(1e-12)) * (1 / n0 + 1 / n1)))
    known = (sample.mapInPandas(_count_terms, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") >= max(3, MIN_SHARE * n1)).withColumn("lift", lift).where(F.col("lift") > MIN_LIFT)
             .orderBy(F.desc("lift"), "term").limit(MAX_TERMS).collect())
    ids = {r.term: k for k, r in enumerate(known)}
    bags = sample.mapInPandas(partial(_bags, ids=ids), "label int, sentences array<array<int>>").toPandas()
    weights = fit_sentences(bags, len(ids))
    return {t: float(weights[k]) for t, k in ids.items() if abs(weights[k]) > 1e-3}


class SentenceScorer:
    """Scores whole texts with a trained model."""

    def __init__(self, weights: Model):
        self.weights = weights
        self.words: dict[str, float] = {}

    def weight(self, word: str) -> float:
        if (known := self.words.get(word)) is None:
            if len(self.words) > 500_000:
                self.words.clear()
            known = self.words[word] = sum(self.weights.get(t, 0.0) for t in terms(word))
        return known

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and (start, stop, score) of its offending sentences."""
        text = text or ""
        clean, offending = 0.0, []
        for found in SENTENCE.finditer(text):
            words = set(WORD.findall(found[0].lower()))
            z = sum(map(self.weight, words))
            if not z:
                continue
            z += BIAS
            clean += max(z, 0.0) + math.log1p(math.exp(-abs(z)))
            chance = 1 / (1 + math.exp(-max(z, -50.0)))
            if chance >= OFFENDING:
                offending.append((found.start(), found.end(), chance))
        return -math.expm1(-clean), offending


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    scorer = SentenceScorer(model)
    for batch in batches:
        scored = [scorer.score(t) for t in batch.column(0).to_pylist()]
        offending = [[{"start": a, "stop": b, "score": c} for a, b, c in found] for _, found in scored]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array([x for x, _ in scored], pa.float64()), pa.array(offending, OFFENDING_TYPE)],
            names=[*batch.schema.names[1:], "score", "offending"])


def score_texts(docs: DataFrame, model: Model, *keep: str) -> DataFrame:
    """The columns ``keep`` of every row with score (0 to 1) and the offending sentences.

    ``offending`` lists start, stop (code points) and score of each sentence that alone makes
    the document toxic. Null and empty texts have no sentences and score 0.
    """
    kept = docs.select(*(F.col(quoted(c)) for c in keep))
    added = StructType.fromDDL("score double, offending array<struct<start:int,stop:int,score:double>>")
    return (docs.select(F.col("text").cast("string"), *(F.col(quoted(c)) for c in keep))
            .mapInArrow(partial(_score, model=model), StructType(kept.schema.fields + added.fields)))


def remainder(doc_id: Column, parts: int) -> Column:
    """A stable number from 0 to parts - 1 for each document, by which it is held out or not."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled documents, without those held out for testing."""
    usable = labels.where(remainder(F.col("doc_id"), HELD_OUT) != 0).select("doc_id", F.col("toxic").alias("label"))
    return train(texts_to_learn(docs, usable, MAX_PER_CLASS))


def _clean(batches: Iterator[pa.RecordBatch], model: Model, limit: float) -> Iterator[pa.RecordBatch]:
    scorer = SentenceScorer(model)
    for batch in batches:
        yield batch.filter(pa.array([scorer.score(t)[0] < limit for t in batch.column("text").to_pylist()], pa.bool_()))


def drop_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose score is ``limit`` or more; columns stay as they are."""
    return docs.mapInArrow(partial(_clean, model=model, limit=limit), docs.schema)


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learned from the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    model = train_on_labels(docs, read(spark, tables_dir, "labels"))
    return score_texts(docs, model, "doc_id").select(
        "doc_id", (remainder(F.col("doc_id"), HELD_OUT) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
