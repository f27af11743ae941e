"""Centroid clustering: exact k-means that rules out most centroids by their mean and deviation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, store_whole_vectors
from tessera.session import run_folder

CLUSTERS = 40
ROUNDS = 5
# Bounds are compared in floating point; a centroid is ruled out only if it fails by more than rounding could do.
_SLACK = 1 + 1e-9


def cluster_vectors(
    rows: DataFrame, vector: str = "embedding", dimensions: int = 64, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every usable vector.

    Components are taken as ``floor(256 * x)`` and distances are squared
    Euclidean ones, so all results are whole numbers.  The vectors whose ids have
    the smallest SHA-256 under ``seed`` are the first centroids; each of
    ``rounds`` rounds assigns all vectors to their nearest centroid, the smaller
    number on ties, and moves the centroids to the floor of their vectors' mean.
    A centroid without vectors stays where it is.

    Vectors that are null, of another length or with a component that is null
    or not finite get no row.  With fewer vectors than ``clusters`` each starts a
    centroid, and a table without any gives no rows.  Repeated rows are assigned
    alike and count each time; rows without an id are clustered but start no
    centroid while others can.

    The centroids are all that passes through Spark's driver: ``clusters`` x
    ``dimensions`` numbers a round, however many vectors there are.
    """
    spark = rows.sparkSession
    vectors = store_whole_vectors(rows, ["vec_id"], vector, dimensions)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(draw.asc_nulls_last(), "components").limit(clusters).select("components").collect()
    centroids = np.array([r["components"] for r in start], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(start) else 0):
        centroids = _moved(vectors, centroids)

    search = CentroidSearch(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = search.nearest(matrix(batch.column("components"), dimensions))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    folder = run_folder(spark, "clusters")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint").write.parquet(folder)
    assigned = spark.read.parquet(folder)

    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(c, own, sum(inertia.values()), names[c]) for c, own in inertia.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: every task sums its own vectors by centroid, and Spark adds up the sums."""
    search, dimensions = CentroidSearch(centroids), centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            x = matrix(batch.column("components"), dimensions)
            if len(x):
                cluster = search.nearest(x)[0]
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                total[found] += np.add.reduceat(x[order], first)
                members += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "members": members[used], "total": total[used].tolist()}, _SUMS)

    partial = vectors.mapInArrow(sums, "cluster int, members bigint, total array<bigint>")
    total = F.array(*(F.sum(F.col("total")[i]) for i in range(dimensions)))
    moved = centroids.copy()
    for r in partial.groupBy("cluster").agg(F.sum("members").alias("members"), total.alias("total")).collect():
        moved[r["cluster"]] = np.array(r["total"], np.int64) // r["members"]
    return moved


_SUMS = pa.schema([("cluster", pa.int32()), ("members", pa.int64()), ("total", pa.list_(pa.int64()))])


class CentroidSearch:
    """Equal-average, equal-variance search for the nearest centroid.

    For vectors x and c of n components with sums s and deviations v (the root
    of n times the sum of squares less the squared sum), n times their squared
    distance is at least ``(s_x - s_c)^2 + (v_x - v_c)^2``.  Centroids are sorted by
    their sum and looked at outward from the vector's.  Once the first term
    alone is too large, so it is for all centroids further out.
    """

    def __init__(self, centroids: np.ndarray):
        self.order = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.order]
        self.sums, self.deviations = _sums_and_deviations(self.centroids)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of every row, the smaller one on ties, and the squared distance."""
        n, k = x.shape[1], len(self.order)
        sums, deviations = _sums_and_deviations(x)
        best, found = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), k)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        on = np.arange(len(x))
        while on.size:
            down = np.where(below[on] >= 0, sums[on] - self.sums[below[on]], np.inf)
            up = np.where(above[on] < k, self.sums[np.minimum(above[on], k - 1)] - sums[on], np.inf)
            gap, limit = np.minimum(down, up), best[on] * (n * _SLACK)
            going = np.isfinite(gap) & (gap * gap <= limit)
            on, down, gap, limit = on[going], (down <= up)[going], gap[going], limit[going]
            at = np.where(down, below[on], above[on])
            below[on] -= down
            above[on] += ~down

            close = gap * gap + (deviations[on] - self.deviations[at]) ** 2 <= limit
            row, at = on[close], at[close]
            apart = x[row] - self.centroids[at]
            distance, number = np.einsum("ij,ij->i", apart, apart), self.order[at]
            better = (distance < best[row]) | ((distance == best[row]) & (number < found[row]))
            best[row[better]], found[row[better]] = distance[better], number[better]
        return found, best


def _sums_and_deviations(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = x.astype(np.float64)
    sums = x.sum(axis=1)
    # From the differences to the mean: squares of large sums would lose the small difference between them.
    return sums, np.sqrt(x.shape[1] * np.square(x - sums[:, None] / max(1, x.shape[1])).sum(axis=1))
