"""Centroid clustering in exact integers with an incremental distance matrix.

Every vector keeps its integer dot product with every centroid. When a round moves
the centroids, only the components that changed are multiplied and added; the nearest
centroid then follows from the dot products and the centroids' own norms, because
|v - c|^2 = |v|^2 - 2 v.c + |c|^2. Integers leave no room for rounding, so results
don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stage

#: Largest absolute value of a scaled component: squared distances of 64 components then fit a long.
LARGEST = 1 << 27


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """(id, vector) of the vectors that have `dimensions` finite components, each floor(scale * x).

    A component beyond LARGEST after scaling raises an error, as distances could overflow.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("vector", lambda x: F.abs(x) <= LARGEST)
    return rows.filter((F.size(vector_col) == dimensions) & finite) \
        .select(F.col(id_col).alias("id"), scaled.alias("vector")) \
        .select("id", F.when(fits, F.col("vector").cast("array<int>")).otherwise(F.raise_error(
            F.lit(f"a scaled vector component is beyond {LARGEST}"))).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose `seed:id` has the smallest SHA-256 digests, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("-"))), 256)
    rows = vectors.orderBy(order, "vector").limit(clusters).collect()
    return np.array([x.vector for x in rows], np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def move(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """The state after centroids moved: dot products brought up to date, nearest centroids chosen anew.

    A state row has id, vector, dots (with each centroid), cluster (of equally near ones the
    smallest number) and distance (squared).
    """
    clusters, width = new.shape
    norms, changes = (new ** 2).sum(axis=1), new - old

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, dots = _matrix(batch.column(1), width), _matrix(batch.column(2), clusters)
            for k, change in enumerate(changes):
                moved = np.flatnonzero(change)
                if len(moved):
                    dots[:, k] += vectors[:, moved] @ change[moved]
            apart = norms - 2 * dots
            nearest = apart.argmin(axis=1)
            distance = (vectors ** 2).sum(axis=1) + apart[np.arange(len(apart)), nearest]
            offsets = pa.array(np.arange(len(dots) + 1) * clusters, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, pa.array(dots.ravel())),
                 pa.array(nearest, pa.int32()), pa.array(distance)],
                names=["id", "vector", "dots", "cluster", "distance"])

    kind = state.schema["id"].dataType.simpleString()
    return state.select("id", "vector", "dots").mapInArrow(
        update, f"id {kind}, vector array<int>, dots array<bigint>, cluster int, distance bigint")


def mean_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the exact floor of its vectors' mean; one without vectors stays."""
    sums = [F.sum(F.get("vector", F.lit(k)).cast("long")).alias(f"s{k}") for k in range(centroids.shape[1])]
    means = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        means[row.cluster] = [total // row.n for total in row[2:]]
    return means


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = 64,
                    clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Clusters of all usable vectors, as (id, cluster, distance), and the final centroids.

    Vectors that are null, of another length, or hold null or non-finite components are left
    out. With fewer vectors than `clusters`, each is a centroid; without any, both results are
    empty. Repeated rows count as often as they stand there. Other columns are ignored.

    The distance matrix stays in the executors' storage, on disk where memory is short. It
    depends on the staged vectors and the centroids alone, so what a lost executor held is
    made again from its own rows. The matrix of a round replaces the one before.
    """
    vectors = stage(integer_vectors(rows, id_col, vector_col, dimensions, scale), "integer-vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"),
                              F.lit(0).cast("long").alias("distance")), centroids
    zeros = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    before, state = None, move(vectors.withColumn("dots", zeros), np.zeros_like(centroids), centroids)
    for _ in range(rounds):
        state.persist(StorageLevel.MEMORY_AND_DISK)
        means = mean_centroids(state, centroids)
        if before is not None:
            before.unpersist()
        if (means == centroids).all():  # further rounds would change nothing
            break
        before, state, centroids = state, move(state, centroids, means), means
    found = stage(state.select(F.col("id").alias(id_col), "cluster", "distance"), "clusters")
    for frame in (before, state):
        if frame is not None:
            frame.unpersist()
    return found, centroids
