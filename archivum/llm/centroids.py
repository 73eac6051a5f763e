"""Exact k-means in integers, with the nearest centroid found by the threshold algorithm."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivum.session import materialize

# Integer components stay below this size, so that a squared distance over 64 of them fits 64 bits.
LARGEST = 1 << 27
FAR = np.int64(1 << 28)
ROWS_AT_ONCE = 2048


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point and its squared distance; of equally near ones, the first.

    Each dimension has its centroids in order of value. All these lists are walked outward from the point's value
    together, one entry a turn, and every centroid met is compared in full. A centroid not met yet is at least as far
    in each dimension as the entry just reached, so the walk ends when the squares of those distances add up to more
    than the best full one. An equal sum goes on: a centroid of smaller number may be as near.
    """
    n, k = len(points), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    values, column = np.take_along_axis(centroids, order, axis=0), np.arange(points.shape[1])
    right = np.stack([np.searchsorted(values[:, j], points[:, j]) for j in column], axis=1)
    left, met_before = right - 1, np.zeros((n, k), bool)
    best, label, open_ = np.full(n, np.iinfo(np.int64).max), np.full(n, k), np.arange(n)
    for _ in range(k):
        at = points[open_]
        below = np.where(left >= 0, at - values[np.maximum(left, 0), column], FAR)
        above = np.where(right < k, values[np.minimum(right, k - 1), column] - at, FAR)
        down = below <= above
        met = np.zeros((len(open_), k), bool)
        np.put_along_axis(met, order[np.where(down, left, right), column], True, axis=1)
        fresh = met & ~met_before
        for c in np.flatnonzero(fresh.any(axis=0)):
            rows = np.flatnonzero(fresh[:, c])
            distance = ((at[rows] - centroids[c]) ** 2).sum(axis=1)
            which = open_[rows]
            nearer = (distance < best[which]) | ((distance == best[which]) & (c < label[which]))
            best[which[nearer]], label[which[nearer]] = distance[nearer], c
        reached = np.where(down, below, above)
        going = (reached ** 2).sum(axis=1) <= best[open_]
        if not going.any():
            break
        left, right, met_before = (left - down)[going], (right + ~down)[going], (met_before | met)[going]
        open_ = open_[going]
    return label, best


def as_integers(vector: Column, dimensions: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null for vectors that take no part."""
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.when(usable, F.transform(scaled, lambda x: x.try_cast("int")))


def _points(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(np.int64)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of its vectors; one without vectors stays.

    Tasks send one row of sums for each centroid; the driver gets one row for each.
    """
    k, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = _points(batch.column("point")[start:start + ROWS_AT_ONCE], dimensions)
                label, _ = nearest_centroids(part, centroids)
                member = (label == np.arange(k)[:, None]).astype(np.int64)
                counts, sums = counts + member.sum(axis=1), sums + member @ part
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), *map(pa.array, sums[held].T)],
                                         ["cluster", "n", *[f"s{j}" for j in range(dimensions)]])

    names = ["n", *[f"s{j}" for j in range(dimensions)]]
    partial = points.select("point").mapInArrow(add, "cluster long, " + ", ".join(f"{c} long" for c in names))
    moved = centroids.copy()
    for cluster, n, *sums in partial.groupBy("cluster").agg(*[F.sum(F.col(c).cast("decimal(38,0)")) for c in names]).collect():
        moved[cluster] = [int(s) // int(n) for s in sums]
    return moved


def cluster_vectors(vectors: DataFrame, *, centroids: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Group vectors around ``centroids`` means, exactly and alike on every run, whatever the partitions.

    Components become the integers ``floor(scale * x)``. The vectors whose ids have the smallest hashes under ``seed``
    are the first centroids. Each round assigns all vectors and moves the centroids; rounds that would change nothing
    are left out. Returns per vector its id, ``cluster``, squared ``distance``, the distances summed over its cluster
    (``cluster_inertia``) and over all vectors (``inertia``; null if a sum passes 64 bits), and a digest of its centroid.

    Vectors that are null, of another length, hold null or non-finite components or components of 2^27 or more after
    scaling take no part. Fewer vectors than centroids: each starts one. A row without an id is clustered, but starts
    a centroid only if too few others exist. Repeated rows count each time. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    points = materialize(vectors.select(F.col(id_column).alias("id"),
                                        as_integers(F.col(vector_column), dimensions, scale).alias("point"))
                         .where(F.col("point").isNotNull()))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = points.orderBy(hashed.asc_nulls_last(), "point").limit(centroids).select("point").collect()
    schema = f"id {dict(points.dtypes)['id']}, cluster int, distance long"
    at = np.array([row.point for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(at) else 0):
        before, at = at, _moved(points, at)
        if (before == at).all():
            break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                label, distance = nearest_centroids(_points(part.column("point"), dimensions), at)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(label, pa.int32()), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    assigned = materialize(points.mapInArrow(assign, schema))
    sums = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in at.tolist()]
    known = spark.createDataFrame([(c, sums.get(c), sum(sums.values()), digests[c]) for c in range(len(at))],
                                  "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid_sha256 string")
    return (assigned.join(F.broadcast(known), "cluster")
            .select(F.col("id").alias(id_column), "cluster", "distance",
                    *[F.col(c).try_cast("long").alias(c) for c in ("cluster_inertia", "inertia")], "centroid_sha256"))
