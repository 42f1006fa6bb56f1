"""Clusters against the same rounds computed over all vectors at once."""

import hashlib
import math

import numpy as np

from wakelog.llm import centroids


def expected(rows, clusters=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    ids, values = [i for i, _ in kept], np.array([v for _, v in kept])
    ranked = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [np.array(v) for _, v in ranked[:clusters]]

    def squared():
        return ((values[:, None] - np.array(centres)[None]) ** 2).sum(axis=2)

    for _ in range(rounds):
        near = squared().argmin(axis=1)
        centres = [values[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else c
                   for k, c in enumerate(centres)]
    near, far = squared().argmin(axis=1), squared().min(axis=1)
    return sorted((str(i), int(k), int(d), int(far[near == k].sum()), int(far.sum()),
                   hashlib.sha256(",".join(map(str, centres[k].tolist())).encode()).hexdigest())
                  for i, k, d in zip(ids, near, far))


def result(vectors):
    return sorted((str(r[0]), *r[1:]) for r in centroids.cluster_vectors(vectors).collect())


def test_clusters_equal_plain_rounds(spark, sf0001, odd):
    for where in (sf0001, odd):
        vectors = spark.read.parquet(f"{where}/embeddings.parquet")
        assert result(vectors) == expected([(r.vec_id, r.embedding) for r in vectors.collect()])


def test_odd_vectors(spark):
    """Made up: repeated rows, ties, a null id, and vectors that don't count."""
    one, other = [0.5] * 64, [-0.25] * 63 + [1e-9]
    rows = [(1, one), (1, one), (2, other), (None, one), (3, None), (4, []), (5, [1.0] * 63), (6, [float("nan")] * 64),
            (7, [float("inf")] * 64), (8, [None] * 64), (9, [1e30] * 64)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    assert result(vectors) == expected(rows[:4])
    assert centroids.cluster_vectors(vectors.limit(0)).count() == 0
