"""k-means over integer vectors, with exact results on any number of machines.

Every component is scaled and rounded down to an integer, so that sums and
squared distances are exact and no order of additions can change a result.
Each round builds a vantage-point tree over the centroids and broadcasts it.
Every vector searches it best first: the branch that may hold the nearest
centroid comes next, and a branch goes only if all of it is farther than the
best centroid found.  Tasks return sums per cluster, never vectors.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidewater.llm.scratch import Scratch

LEAF_SIZE = 4
# Distances between integer vectors are exact; their roots are off by less than this.
ROUNDING = 1e-6


@dataclass
class Node:
    """A leaf with some centroids, or a vantage point with a near and a far branch.

    ``spans`` holds each branch's least and greatest distance from the point.
    """

    centroids: np.ndarray
    branches: tuple[int, ...] = ()
    spans: list[tuple[float, float]] = field(default_factory=list)


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of all ``vectors`` from all ``points``."""
    return np.stack([np.square(vectors - p).sum(axis=1) for p in points], axis=1)


class VantagePointTree:
    """Nearest centroid of integer vectors; the smaller number wins a tie."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.nodes = centroids, []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append(Node(members))
        if len(members) > LEAF_SIZE:
            point, rest = members[:1], members[1:]
            away = np.sqrt(squared_distances(self.centroids[rest], self.centroids[point])[:, 0])
            order = np.argsort(away, kind="stable")
            halves = np.array_split(order, 2)
            spans = [(float(away[h].min()), float(away[h].max())) for h in halves]
            self.nodes[number] = Node(point, tuple(self._grow(rest[h]) for h in halves), spans)
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each vector.

        All vectors search at once, each in its own order.  ``bound`` holds how
        near each vector's open branches can be at best.
        """
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.centroids))
        bound = np.full((len(vectors), len(self.nodes)), np.inf)
        bound[:, 0] = 0.0
        searching = np.arange(len(vectors))
        while len(searching):
            chosen = bound[searching].argmin(axis=1)
            least = bound[searching, chosen]
            # A branch exactly as far as the best may hold an equal, smaller number.
            going = (least < np.inf) & (least <= np.sqrt(best[searching]) + ROUNDING)
            searching, chosen = searching[going], chosen[going]
            for at in np.unique(chosen):
                self._visit(at, searching[chosen == at], vectors, best, number, bound)
        return number, best

    def _visit(self, at: int, rows: np.ndarray, vectors, best, number, bound) -> None:
        node, least = self.nodes[at], bound[rows, at]
        bound[rows, at] = np.inf
        away = squared_distances(vectors[rows], self.centroids[node.centroids])
        for one, distance in zip(node.centroids, away.T, strict=True):
            better = (distance < best[rows]) | ((distance == best[rows]) & (one < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], one
        for branch, (low, high) in zip(node.branches, node.spans, strict=True):
            root = np.sqrt(away[:, 0])
            bound[rows, branch] = np.maximum(least, np.maximum(low - root, root - high))


def integer_vectors(batch: pa.RecordBatch, column: str, size: int, scale: int
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Rows with ``size`` finite components, and floor(scale * x) of these."""
    lists = batch.column(column)
    rows = np.flatnonzero(pc.list_value_length(lists).fill_null(-1).to_numpy(False) == size)
    values = lists.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(False)
    values = values.reshape(-1, size)
    whole = np.isfinite(values).all(axis=1)
    scaled = np.floor(scale * values[whole])
    if scaled.size and np.abs(scaled).max() >= 1 << 27:
        raise OverflowError("components too large for squared distances of 64 bits")
    return rows[whole], scaled.astype(np.int64)


def _first_centroids(rows: DataFrame, k: int, size: int, scale: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose numbers have the smallest hashes, in their order."""
    def finite(x):
        return F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = (rows.where((F.size("vector") == size) & F.forall("vector", finite))
              .orderBy(key, "vector").limit(k).select("vector").collect())
    values = np.array([r.vector for r in chosen], np.float64).reshape(-1, size)
    return np.floor(scale * values).astype(np.int64)


def _moved(rows: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down."""
    k, size = centroids.shape
    tree = rows.sparkSession.sparkContext.broadcast(VantagePointTree(centroids))

    def add_up(batches):
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            _, vectors = integer_vectors(batch, "vector", size, scale)
            nearest, _ = tree.value.nearest(vectors)
            np.add.at(sums, nearest, vectors)
            counts += np.bincount(nearest, minlength=k)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array(counts[found]),
             pa.array(list(sums[found]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = rows.select("vector").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
              .groupBy("cluster", "at")
              .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for r in totals.collect():  # one row per cluster and component
        moved[r.cluster, r["at"]] = int(r.total) // r.n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64,
                    scale: int = 256, seed: int = 2, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` per vector.

    Vectors without exactly ``size`` components, or with a null or non-finite
    one, are left out.  Each component x counts as floor(scale * x).  The first
    centroids are the ``k`` vectors with the smallest SHA-256 of
    ``<seed>:<id>``; fewer vectors give fewer clusters.  ``rounds`` times, every
    vector goes to its nearest centroid, the smaller number winning ties, and
    every centroid with vectors moves to their mean, rounded down.  Then
    vectors are assigned once more.  ``distance`` is squared; both inertias add
    it up.  ``centroid_sha256`` hashes the cluster's final components as
    decimal text, joined by commas.  Repeated rows all count and each get a row.

    ``vectors`` is read anew in every round, so it should be a stored table.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    schema = StructType([StructField("id", vectors.schema[id_col].dataType),
                         StructField("cluster", IntegerType()), StructField("distance", LongType())])
    centroids = _first_centroids(rows, k, size, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids, scale)
    tree = spark.sparkContext.broadcast(VantagePointTree(centroids)) if len(centroids) else None

    def assign(batches):
        for batch in batches:
            kept, whole = integer_vectors(batch, "vector", size, scale)
            if len(kept):
                nearest, distance = tree.value.nearest(whole)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(kept)), pa.array(nearest, pa.int32()),
                     pa.array(distance)], ["id", "cluster", "distance"])

    assigned = Scratch(spark, "vector_clusters").store("assigned", rows.mapInArrow(assign, schema))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(
        F.sum("distance").alias("inertia")).collect()}  # one row per cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # At most k rows.
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia",
        "centroid_sha256")
