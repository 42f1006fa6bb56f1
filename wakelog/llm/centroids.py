"""Group embeddings around centroids, with distances gathered from tables instead of computed.

Components become integers, so a dimension holds few different values. In every round a task
tabulates, per dimension, the squared difference of each occurring value to each centroid;
a vector's distances are then sums of table entries. All sums are exact, so a rerun and any
split into tasks give the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakelog.llm.common import read, saved

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
# Beyond this, a squared distance of 64 components could exceed a long.
LARGEST = 1 << 27
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``values`` to every centroid, all integers."""
    found = np.zeros((len(values), len(centroids)), dtype=np.int64)
    for dimension, column in enumerate(values.T):
        occurring, place = np.unique(column, return_inverse=True)
        table = (occurring[:, None] - centroids[None, :, dimension]) ** 2
        found += table[place]
    return found


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(batch.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per cluster and dimension, the sum of a task's vectors and their number."""
    total = np.zeros(centroids.shape, dtype=np.int64)
    count = np.zeros(len(centroids), dtype=np.int64)
    for batch in batches:
        if batch.num_rows:
            values = _vectors(batch)
            nearest = distances(values, centroids).argmin(axis=1)
            np.add.at(total, nearest, values)
            count += np.bincount(nearest, minlength=len(centroids))
    cluster, dimension = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays(
        [pa.array(a.ravel()) for a in (cluster, dimension, total, np.repeat(count, total.shape[1]))],
        names=["cluster", "dimension", "total", "members"])


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            found = distances(_vectors(batch), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(found.argmin(axis=1).astype(np.int32)), pa.array(found.min(axis=1))],
                names=["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = 3) -> DataFrame:
    """Nearest centroid of every vector of ``vectors`` (vec_id, embedding) after ``rounds`` rounds.

    A component x counts as floor(scale * x). Vectors that are null, of another length, or hold
    null or non-finite components (or any too large for exact distances, 131072 at the usual scale)
    are left out. The first centroids are the vectors whose ids have the smallest hashes, ids that
    are null last; with fewer vectors than clusters there are fewer centroids. Repeated rows count
    each time. An empty table gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    component = F.col("embedding").cast("array<double>")
    whole = F.transform(component, lambda x: F.floor(x * scale))
    usable = (F.size(component) == dimensions) & F.forall(component, lambda x: x.isNotNull() & (F.abs(x * scale) < LARGEST))
    kept = saved(vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"),
                                               whole.cast("array<int>").alias("vector")), "integer-vectors")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r.vector for r in first], dtype=np.int64)
    for _ in range(rounds):
        sums = (kept.mapInArrow(partial(_sums, centroids=centroids), "cluster long, dimension long, total long, members long")
                .groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("members").alias("members")))
        centroids = centroids.copy()
        for r in sums.where("members > 0").collect():  # one row per centroid and dimension
            centroids[r.cluster, r.dimension] = r.total // r.members

    assigned = saved(kept.mapInArrow(partial(_assign, centroids=centroids), "vec_id long, cluster int, distance long"),
                      "assigned-vectors")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(k, inertia.get(k, 0), sum(inertia.values()),
              hashlib.sha256(",".join(map(str, centre.tolist())).encode()).hexdigest())
             for k, centre in enumerate(centroids)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(*(part.split()[0] for part in RESULT.split(", ")))


def embeddings_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with distances and inertia."""
    return cluster_vectors(read(spark, tables_dir, "embeddings"))
