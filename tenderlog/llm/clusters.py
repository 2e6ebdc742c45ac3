"""Clusters of vectors around moving centroids, with distances to fixed pivots stored once.

The distance from a vector to a centroid is at least the difference of their
distances to any pivot. Only centroids that this bound leaves in question are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlog.llm.storage import stored
from tenderlog.llm.vectors import matrix, whole_vectors

FAR = np.iinfo(np.int64).max


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each vector (row) to each pivot (column)."""
    return np.sqrt(np.stack([((vectors - p) ** 2).sum(axis=1) for p in pivots], axis=1))


def spread_out(points: np.ndarray, number: int) -> np.ndarray:
    """Up to ``number`` of the points: the first, then always the one farthest from those chosen."""
    chosen = [0]
    while len(chosen) < min(number, len(points)):
        chosen.append(int(pivot_distances(points, points[chosen]).min(axis=1).argmax()))
    return points[chosen]


def nearest_centroids(
    vectors: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller one) and its squared distance."""
    own = pivot_distances(centroids, pivots)
    bound = np.zeros((len(vectors), len(centroids)))
    for at in range(len(pivots)):
        np.maximum(bound, np.abs(table[:, at, None] - own[:, at]), out=bound)
    # Roots are rounded: a bound must exceed the distance by more than that to decide.
    bound = bound * (1 - 1e-9) - 1e-6
    first = bound.argmin(axis=1)
    reach = np.sqrt(((vectors - centroids[first]) ** 2).sum(axis=1))
    found = np.full(bound.shape, FAR)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(bound[:, number] <= reach)
        found[rows, number] = ((vectors[rows] - centroid) ** 2).sum(axis=1)
    return found.argmin(axis=1), found.min(axis=1)


def _measure(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pivot_distances(matrix(batch.column(1), pivots.shape[1]), pivots)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "cells", "pivots"])


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = matrix(batch.column("cells"), centroids.shape[1])
    table = batch.column("pivots").flatten().to_numpy().reshape(len(vectors), -1)
    return vectors, *nearest_centroids(vectors, table, centroids, pivots)


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for batch in batches:
        vectors, cluster, _ = _assigned(batch, centroids, pivots)
        np.add.at(total[:, :-1], cluster, vectors)
        total[:, -1] += np.bincount(cluster, minlength=len(centroids))
    yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})


def _labels(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, cluster, distance = _assigned(batch, centroids, pivots)
        columns = [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, size: int = 64, pivots: int = 8
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster and squared distance to its centroid, and all centroids.

    ``vectors`` has vec_id and embedding; which vectors count is told by
    :func:`~tenderlog.llm.vectors.whole_vectors`, and rows without vec_id do not.
    Centroids start as the vectors whose ids have the smallest hashes and move to
    the means of their vectors, rounded down; empty ones stay. With fewer vectors
    than ``clusters`` there are fewer centroids. Repeated rows are vectors of
    their own; other columns are left out.
    """
    result = "vec_id long, cluster int, distance long"
    whole = whole_vectors(vectors.where("vec_id is not null"), scale, size, F.col("vec_id").cast("long").alias("vec_id"))
    hashed = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(hashed, "cells").limit(clusters).collect()
    centroids = np.array([r["cells"] for r in first], np.int64).reshape(-1, size)
    if not first:
        return vectors.sparkSession.createDataFrame([], result), centroids
    fixed = spread_out(centroids, pivots)
    table = stored(whole.mapInArrow(lambda b: _measure(b, fixed), "vec_id long, cells array<int>, pivots array<double>"), "pivots")
    for _ in range(rounds):
        own = centroids
        total = np.zeros((len(own), size + 1), np.int64)
        sums = table.mapInArrow(lambda b: _sums(b, own, fixed), "place long, total long")
        for place, number in sums.groupBy("place").agg(F.sum("total")).collect():
            total.flat[place] = number
        number = total[:, -1:]
        centroids = np.where(number > 0, total[:, :-1] // np.maximum(number, 1), own)
    return table.mapInArrow(lambda b: _labels(b, centroids, fixed), result), centroids
