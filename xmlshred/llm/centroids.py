"""Cluster vectors around centroids, exactly and without comparing every pair.

A few vectors serve as pivots. Each vector's distances to them are computed once and
kept as its apex: where the vector stands over the simplex of the pivots, as
coordinates along it and a height above it. The distance of two apexes is never
greater than that of their vectors, and with one height turned over it is never
smaller. In each round these bounds leave few centroids for a vector; only those are
compared in full, in whole numbers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .tables import stage, without
from .top_k import matrix

#: Components may lie between minus this and this, so that sums of squares are exact in doubles.
LARGEST = 1 << 22
_SLACK = 1e-6  # how far rounding may shift a bound, relative to the numbers it comes from


def whole(column: str, size: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless there are ``size``, none null or not finite."""
    ok = (F.size(column) == size) & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(ok, F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


class Simplex:
    """Apexes over the simplex that some of ``pivots`` span; those that add no new direction are left out."""

    def __init__(self, pivots: np.ndarray, most: int):
        self.pivots, self.lower = pivots[:1], np.zeros((0, 0))
        for p in pivots[1:]:
            if len(self.pivots) == most:
                break
            apex = self.apexes(p[None, :])[0]
            if apex[-1] > 1e-3 * max(1.0, np.abs(apex).max()):
                n = len(self.lower)
                self.lower = np.block([[self.lower, np.zeros((n, 1))], [apex[None, :]]])
                self.pivots = np.vstack([self.pivots, p])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates along the simplex, then the height, from squared distances to the pivots alone."""
        d = np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], 1)
        side = (self.lower ** 2).sum(1)
        along = np.linalg.solve(self.lower, ((d[:, :1] + side - d[:, 1:]) / 2).T).T if len(side) else np.zeros((len(d), 0))
        return np.hstack([along, np.sqrt(np.maximum(0, d[:, 0] - (along ** 2).sum(1)))[:, None]])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, the squared distance, and how many pairs were compared in full."""
    of = simplex.apexes(centroids)
    along = ((apexes[:, None, :-1] - of[None, :, :-1]) ** 2).sum(2)
    least = along + (apexes[:, -1:] - of[:, -1]) ** 2
    most = along + (apexes[:, -1:] + of[:, -1]) ** 2
    slack = _SLACK * ((apexes ** 2).sum(1)[:, None] + (of ** 2).sum(1) + 1)
    row, number = np.nonzero(least - slack <= (most + slack).min(1)[:, None])
    exact = np.full(least.shape, np.inf)
    exact[row, number] = ((vectors[row] - centroids[number]) ** 2).sum(1)
    best = exact.argmin(1)
    return best, exact[np.arange(len(best)), best], len(row)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, pivots: int = 8) -> DataFrame:
    """``vectors`` with ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers, all of one size; rows with a null
    vector are left out, and other columns are dropped. The ``k`` rows with the smallest SHA-256 of
    ``<seed>:<vec_id>`` are the first centroids (fewer, if there are fewer rows; a null ``vec_id`` counts
    as empty text). Each of ``rounds`` assigns every vector to the nearest centroid, the first one on ties,
    and moves the centroids to the rounded-down means of their vectors; one without vectors stays.
    Distances are squared. Repeated rows count each time.

    Components beyond ``LARGEST`` end the job with an error, as sums would no longer be exact.
    Only ``k`` centroids and sums pass through the driver."""
    rows = without(vectors, "hash").where(F.col("vector").isNotNull()).select(
        "vec_id", "vector", F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256).alias("hash"))
    out = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    start = [r.vector for r in rows.orderBy("hash", "vector").limit(k).collect()]
    if not start:
        return vectors.sparkSession.createDataFrame([], out)
    centroids, width = np.array(start, float), len(start[0])
    simplex = Simplex(centroids, pivots)

    def located(batches):
        for b in batches:
            v = matrix(b.column("vector"), width)
            if len(v) and np.abs(v).max() > LARGEST:
                raise ValueError(f"a vector has a component beyond {LARGEST}")
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), b.column("vector"), _lists(simplex.apexes(v))], ["vec_id", "vector", "apex"])

    known = stage(rows.select("vec_id", "vector").mapInArrow(located, "vec_id long, vector array<long>, apex array<double>"), "located-vectors")
    for _ in range(rounds):
        sums = known.mapInArrow(_sums(centroids, simplex), "cluster int, n long, at int, total decimal(38,0)")
        for r in sums.groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            centroids[r.cluster, r.at] = int(r.total) // r.n
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    placed = stage(known.mapInArrow(_places(centroids, simplex), "vec_id long, cluster int, distance long"), "placed-vectors")
    inertia = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    of = F.element_at(F.array(*[F.struct(F.lit(inertia.get(i, 0)).cast("long").alias("inertia"), F.lit(d).alias("digest"))
                                for i, d in enumerate(digests)]), F.col("cluster") + 1)
    return placed.select("vec_id", "cluster", "distance", of["inertia"].alias("cluster_inertia"),
                         F.lit(sum(inertia.values())).cast("long").alias("inertia"), of["digest"].alias("centroid_sha256"))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1]), pa.int32()), pa.array(rows.reshape(-1)))


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    v = matrix(batch.column("vector"), centroids.shape[1])
    return v, *nearest(v, matrix(batch.column("apex"), len(simplex.pivots)), centroids, simplex)[:2]


def _sums(centroids: np.ndarray, simplex: Simplex):
    """Componentwise sums of each cluster's vectors in a task."""
    def sums(batches):
        total, n = np.zeros(centroids.shape, object), np.zeros(len(centroids), np.int64)
        for b in batches:
            v, best, _ = _assigned(b, centroids, simplex)
            for c in np.unique(best):
                total[c] += v[best == c].sum(0).astype(np.int64)
                n[c] += (best == c).sum()
        c, at = (a.reshape(-1) for a in np.indices(centroids.shape))
        held = n[c] > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[held], pa.int32()), pa.array(n[c][held]), pa.array(at[held], pa.int32()),
             pa.array(total.reshape(-1)[held].tolist(), pa.int64()).cast(pa.decimal128(38, 0))], ["cluster", "n", "at", "total"])
    return sums


def _places(centroids: np.ndarray, simplex: Simplex):
    def places(batches):
        for b in batches:
            _, best, distance = _assigned(b, centroids, simplex)
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance.astype(np.int64))],
                                             ["vec_id", "cluster", "distance"])
    return places
