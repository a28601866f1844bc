"""Centroid clustering in whole numbers, with the dot products kept between rounds.

Vectors and centroids hold whole numbers, so every distance is exact and a rerun
gives the same clusters on any cluster of machines. Each vector carries its dot
product with every centroid. After a round only the components in which a
centroid changed are multiplied again and added; the nearest centroid then
follows from the products and the centroids' squared lengths. As the centroids
settle, fewer components change and a round costs less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.session import cut_lineage, load_table

# Scaled components beyond this size count as this size, so that all sums fit 64 bits.
LARGEST_COMPONENT = 2**24

STATE_SCHEMA = "vec_id long, v array<int>, dots array<long>, cluster int, distance long"


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, width: int, scale: int) -> DataFrame:
    """``vec_id, v`` with every component as ``floor(scale * x)``, for complete vectors of ``width`` finite components."""
    x = F.col(vector_col)
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    kept = rows.where(F.col(id_col).isNotNull() & (F.size(x) == width)).where(~bad)
    bound = F.lit(float(LARGEST_COMPONENT))
    return kept.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(x, lambda c: F.greatest(F.least(F.floor(c.cast("double") * scale), bound), -bound).cast("int")).alias("v"),
    )


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose seeded ids have the smallest hashes; equal ids go by their components."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn, "v").limit(k).collect()
    return np.array([r["v"] for r in rows], np.int64)


def moved(state: DataFrame, change: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """Every vector's dot products after the centroids changed by ``change``, and its nearest centroid."""
    lengths = (centroids**2).sum(1)
    changed = [(c, np.flatnonzero(row), row[row != 0]) for c, row in enumerate(change) if row.any()]
    k, width = centroids.shape

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            v = batch.column(1).flatten().to_numpy().reshape(n, width).astype(np.int64)
            dots = batch.column(2).flatten().to_numpy().reshape(n, k).copy()
            for c, components, by in changed:
                dots[:, c] += v[:, components] @ by
            gaps = lengths - 2 * dots
            cluster = gaps.argmin(1)
            distance = gaps[np.arange(n), cluster] + (v**2).sum(1)
            ends = pa.array(np.arange(0, n * k + 1, k), pa.int32())
            columns = [
                batch.column(0),
                batch.column(1),
                pa.ListArray.from_arrays(ends, pa.array(dots.ravel())),
                pa.array(cluster, pa.int32()),
                pa.array(distance, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "v", "dots", "cluster", "distance"])

    return state.select("vec_id", "v", "dots").mapInArrow(update, STATE_SCHEMA)


def means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every cluster's exact mean, rounded down; an empty cluster keeps its centroid."""
    sums = [F.sum(F.element_at("v", i + 1).cast("long")) for i in range(centroids.shape[1])]
    out = centroids.copy()
    # One row per cluster.
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums")).collect():
        out[row["cluster"]] = [s // row["n"] for s in row["sums"]]
    return out


def cluster(
    rows: DataFrame,
    k: int = 40,
    rounds: int = 5,
    width: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """The nearest of ``k`` centroids for every vector, and the centroids.

    Returns ``vec_id, cluster, distance`` (squared, in scaled units) and the
    centroids as rows of a matrix. Equally near centroids go by the smaller
    number. Vectors that are null, of another width, or with null or non-finite
    components take no part, nor do rows without an id; further columns are
    ignored. Rows that repeat an id or a vector count once each. With fewer than
    ``k`` vectors there are as many centroids as vectors; an empty table gives
    an empty result.
    """
    vectors = cut_lineage(whole_vectors(rows, id_col, vector_col, width, scale), "cluster-vectors")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids.reshape(0, width)
    # The first products follow from the change from zero. A lost partition is computed again from
    # the stored vectors, through one step per round and without a shuffle.
    state = vectors.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(centroids)))
    change, previous = centroids, None
    for _ in range(rounds):
        state = moved(state, change, centroids).persist(StorageLevel.DISK_ONLY)
        new = means(state, centroids)
        if previous is not None:
            previous.unpersist()
        change, centroids, previous = new - centroids, new, state
    result = cut_lineage(moved(state, change, centroids).select("vec_id", "cluster", "distance"), "clusters")
    if previous is not None:
        previous.unpersist()
    return result, centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster and distance, with how tight its cluster is and a digest of the centroid.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``; an inertia is a sum of squared distances.
    """
    found, centroids = cluster(load_table(spark, tables_dir, "embeddings"))
    # One row per cluster, here and in the table that is joined.
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame(
        [(c, own, total, digests[c]) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
