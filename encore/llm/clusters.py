"""Exact k-means on whole-number vectors, in which Ptolemy's inequality rules out most distances.

For two pivots p and s, a vector o and a centroid q, the distance between o and q is at least
|d(q,p) d(o,s) - d(q,s) d(o,p)| / d(p,s). The starting centroids serve as pivots. Their distances to
each vector are computed once and stored beside it, so a round needs few steps to bound a centroid's
distance from below. The bounds are lowered by more than rounding can have raised them, and whatever
they leave in question is computed in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import stored

# Components beyond this size could make a squared distance too large for 64 bits.
LARGEST = 1 << 27
MOST_COMPONENTS = 64
# Far above the relative error of a bound's few steps in double precision.
SLACK = 1e-9


def squared_distances(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    difference = x - centre
    return np.einsum("ij,ij->i", difference, difference)


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bounds of the squared distances of vectors (rows) to ``centroids``, from their distances to ``pivots``."""
    between = np.sqrt([squared_distances(pivots, p) for p in pivots])
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for bound, centroid in zip(bounds.T, centroids):
        ours = np.sqrt(squared_distances(pivots, centroid))
        p = int(ours.argmin())  # the pairs with the nearest pivot give the highest bounds
        for s in np.flatnonzero(between[p]):
            left, right = to_pivots[:, s] * (ours[p] / between[p, s]), to_pivots[:, p] * (ours[s] / between[p, s])
            np.maximum(bound, np.abs(left - right) - SLACK * (left + right), out=bound)
    return bounds * bounds * (1 - SLACK)


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number wins ties."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    first = bounds.argmin(axis=1)
    cluster, best = first.copy(), squared_distances(x, centroids[first])
    for k, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((bounds[:, k] <= best) & (first != k))
        found = squared_distances(x[open_rows], centroid)
        nearer = (found < best[open_rows]) | (found == best[open_rows]) & (k < cluster[open_rows])
        cluster[open_rows[nearer]], best[open_rows[nearer]] = k, found[nearer]
    return cluster, best


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def whole_numbers(vectors: DataFrame, vector_col: str, components: int, scale: int) -> DataFrame:
    """``vectors`` with ``x``, the components times ``scale``, rounded down. Incomplete vectors are left out."""
    def whole(v: F.Column) -> F.Column:
        scaled = v.cast("double") * scale
        return F.when(F.abs(scaled) < LARGEST, F.floor(scaled).cast("int")).otherwise(
            F.raise_error(F.lit("a vector's component is too large to cluster")).cast("int"))

    v = F.col(vector_col)
    finite = F.forall(v, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    # A single expression, so that only whole vectors are converted.
    return vectors.withColumn("x", F.when((F.size(v) == components) & finite, F.transform(v, whole))).where("x is not null")


def _with_pivot_distances(pivots: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1), batch.num_rows).astype(np.int64)
                distances = np.sqrt(np.stack([squared_distances(x, p) for p in pivots], axis=1))
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, distances.ravel())],
                                                 names=["id", "x", "to_pivots"])
    return measure


def _sums(centroids: np.ndarray, pivots: np.ndarray):
    """Per cluster and place: the sum of the task's vectors; place -1 holds their number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0), batch.num_rows).astype(np.int64)
                cluster, _ = nearest(x, _matrix(batch.column(1), batch.num_rows), centroids, pivots)
                for k in range(len(centroids)):
                    rows = x[cluster == k]
                    total[k] += np.concatenate((rows.sum(axis=0), [len(rows)]))
        at, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(total[at, place])],
                                         names=["cluster", "place", "total"])
    return add


def _assigned(centroids: np.ndarray, pivots: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_matrix(batch.column(1), batch.num_rows).astype(np.int64),
                                            _matrix(batch.column(2), batch.num_rows), centroids, pivots)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 names=["id", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, components: int = 64, scale: int = 1024,
                    seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: ``id_col``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    A vector is usable if it has ``components`` components, none of them null or not finite. Components
    are multiplied by ``scale`` and rounded down; one of 2^27 or more is an error. The vectors with the
    smallest SHA-256 of '<seed>:<id>' are the first centroids. Each round moves every centroid to the
    rounded-down mean of the vectors nearest to it; one without vectors stays. ``distance`` is squared,
    ``cluster_inertia`` and ``inertia`` are its sums, and ``centroid_sha256`` is the digest of the
    centroid's comma-joined components.

    Repeated ids are separate vectors, and null ids come last in the choice of centroids. With fewer
    vectors than ``clusters`` there are fewer clusters, and none gives an empty result. Other columns
    are ignored.
    """
    if components > MOST_COMPONENTS:
        raise ValueError(f"at most {MOST_COMPONENTS} components keep squared distances exact")
    kept = whole_numbers(vectors.select(F.col(id_col).cast("long").alias("id"), vector_col), vector_col, components, scale).select("id", "x")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    if not first:
        return _described(kept.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), {}, np.zeros((0, 0))
                          ).withColumnRenamed("id", id_col)
    pivots = np.array([r.x for r in first], dtype=np.int64)
    table = stored(kept.mapInArrow(_with_pivot_distances(pivots), "id long, x array<int>, to_pivots array<double>"), "vectors")

    centroids = pivots.copy()
    for _ in range(rounds):
        sums = (table.select("x", "to_pivots").mapInArrow(_sums(centroids, pivots), "cluster int, place int, total long")
                .groupBy("cluster", "place").agg(F.sum("total")).collect())
        total = np.zeros((len(centroids), components + 1), dtype=np.int64)
        for cluster, place, value in sums:
            total[cluster, place] = value
        filled = total[:, -1] > 0
        moved = centroids.copy()
        moved[filled] = total[filled, :-1] // total[filled, -1:]
        if (moved == centroids).all():  # all further rounds would repeat this one
            break
        centroids = moved

    assigned = stored(table.mapInArrow(_assigned(centroids, pivots), "id long, cluster int, distance long"), "assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    return _described(assigned, inertia, centroids).withColumnRenamed("id", id_col)


def _described(assigned: DataFrame, inertia: dict[int, int], centroids: np.ndarray) -> DataFrame:
    rows = [(k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
            for k in sorted(inertia)]
    about = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return assigned.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
