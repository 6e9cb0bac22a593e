"""Clusters around integer centroids, with a table of pivot distances.

The squared distances of each vector to a few fixed pivots are stored once. In every
round the same distances are computed for the centroids. The differences between a
vector's and a centroid's pivot distances give how far apart the two are within the space
that the pivots span, and what is left of their lengths bounds the rest, so
together they are a lower bound of their distance. Only centroids whose bound does not
exceed the best distance found are compared, with exact integers.

The bounds are tight if the pivots lie near the centroids to come. So the pivots are
the centroids that a bounded sample of the vectors leads to. They affect the speed only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.llm.storage import keep

#: Components beyond this could overflow a squared distance of 64 bits.
MAX_COMPONENT = 1 << 20
#: Most vectors that the choice of pivots looks at, and its rounds.
SAMPLE, SAMPLE_ROUNDS = 20_000, 3
#: Vectors handled at once.
BLOCK = 4096


@dataclass
class Clusters:
    """``assigned`` has (id, cluster, distance), ``centroids`` a row of integers for each cluster."""

    assigned: DataFrame
    centroids: np.ndarray


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``a`` to those of ``b``, or to one vector."""
    return ((a - b) ** 2).sum(axis=1)


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([_squared(vectors, p) for p in pivots], axis=1)


def moved(vectors: np.ndarray, centroids: np.ndarray, rounds: int) -> np.ndarray:
    """Centroids after some rounds over a few vectors, for which rounding does not matter."""
    centroids = centroids.copy()
    for _ in range(rounds):
        near = ((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)
        for number in np.unique(near):
            centroids[number] = vectors[near == number].mean(axis=0)
    return centroids


class Span:
    """Places of vectors in the space that pivots span, from their squared pivot distances."""

    def __init__(self, pivots: np.ndarray):
        edges = (pivots - pivots[0]).astype(float)
        self.edges = (edges**2).sum(axis=1)
        values, vectors = np.linalg.eigh(edges @ edges.T)
        kept = values > max(1e-4 * values[-1], 0.5)
        self.turn = vectors[:, kept] / np.sqrt(values[kept])

    def place(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates within the space, then the distance from it."""
        inside = (distances[:, :1] - distances + self.edges) / 2 @ self.turn
        return np.column_stack([inside, np.sqrt(np.maximum(distances[:, 0] - (inside**2).sum(axis=1), 0))])


class Nearest:
    """Finds the nearest centroid of vectors with known pivot distances."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids, self.span = centroids, Span(pivots)
        self.places = self.span.place(_to_pivots(centroids, pivots))
        self.compared = 0

    def __call__(self, vectors: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to each vector's nearest centroid; ties to smaller numbers."""
        ours, theirs = self.span.place(distances), self.places
        sizes = (ours**2).sum(axis=1)[:, None] + (theirs**2).sum(axis=1)
        low = sizes - 2 * ours @ theirs.T - 1e-6 * sizes  # the last term is more than rounding can add
        cluster = low.argmin(axis=1)
        best = _squared(vectors, self.centroids[cluster])
        self.compared += len(vectors)
        start = cluster.copy()
        for number, centroid in enumerate(self.centroids):
            rows = np.flatnonzero((low[:, number] <= best) & (start != number))
            found = _squared(vectors[rows], centroid)
            better = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
            best[rows[better]], cluster[rows[better]] = found[better], number
            self.compared += len(rows)
        return cluster, best


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            yield batch.slice(start, BLOCK)


def _with_distances(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            vectors = _matrix(block["v"])
            if np.abs(vectors).max() > MAX_COMPONENT:
                raise ValueError(f"a vector has a component beyond {MAX_COMPONENT}")
            distances = pa.array(list(_to_pivots(vectors, pivots)), pa.list_(pa.int64()))
            small = pa.array(list(vectors.astype("i4")), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([block["id"], small, distances], names=["id", "v", "distances"])

    return run


def _found(find: Nearest, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(block["v"]).astype(np.int64)
    return vectors, *find(vectors, _matrix(block["distances"]))


def _totals(centroids: np.ndarray, pivots: np.ndarray):
    """The task's number and componentwise sum of vectors for each cluster it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, sums = Nearest(centroids, pivots), np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for block in _blocks(batches):
            vectors, cluster, _ = _found(find, block)
            for number in np.unique(cluster):
                mine = vectors[cluster == number]
                sums[number] += [len(mine), *mine.sum(axis=0)]
        seen = np.flatnonzero(sums[:, 0])
        columns = [pa.array(seen, pa.int32()), pa.array(list(sums[seen]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "sums"])

    return run


def _assign(centroids: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Nearest(centroids, pivots)
        for block in _blocks(batches):
            _, cluster, distance = _found(find, block)
            columns = [block["id"], pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int = 0) -> Clusters:
    """Assign vectors to ``k`` centroids after ``rounds`` of moving these to their means.

    ``vectors`` has ``id`` and ``v``, integer arrays of one length; rows with a null
    in either take no part. The first centroids are the vectors whose id has the
    smallest SHA-256 digest after the seed, so fewer than ``k`` vectors give fewer
    clusters. Means are rounded down; a centroid without vectors stays. Repeated
    rows count each time. Without vectors both results are empty. Centroids and
    pivots, ``k`` rows each, are sent to every task.
    """
    vectors = vectors.select("id", F.col("v").cast("array<long>").alias("v")).dropna()
    kind = vectors.schema["id"].dataType.simpleString()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = vectors.orderBy(order, "v").limit(k).collect()
    if not start:
        return Clusters(vectors.selectExpr("id", "0 as cluster", "0L as distance").limit(0), np.zeros((0, 0), np.int64))
    centroids = np.array([row.v for row in start], np.int64)
    share = vectors.count() // SAMPLE + 1
    sample = vectors.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(share)) == 0).select("v").limit(SAMPLE).toPandas()
    fixed = moved(np.stack(sample["v"]), centroids, SAMPLE_ROUNDS) if len(sample) else centroids
    table = keep(vectors.mapInArrow(_with_distances(fixed), f"id {kind}, v array<int>, distances array<long>"), "pivots")
    for _ in range(rounds):
        sums = table.mapInArrow(_totals(centroids, fixed), "cluster int, sums array<long>")
        sums = sums.select("cluster", F.posexplode("sums").alias("at", "part"))
        sums = sums.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        total = {(row.cluster, row.at): int(row.total) for row in sums.collect()}
        for number in {cluster for cluster, _ in total}:
            count = total[number, 0]
            centroids[number] = [total[number, at + 1] // count for at in range(centroids.shape[1])]
    return Clusters(table.mapInArrow(_assign(centroids, fixed), f"id {kind}, cluster int, distance long"), centroids)
