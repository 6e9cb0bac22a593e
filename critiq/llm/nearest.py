"""Exact top-k search by inner product, as a join over Voronoi groups.

Vectors fall into the cells of pivot vectors, and each cell is summed up by its centre
``c``, its radius ``r`` and its number of vectors. For a query ``q``, every vector of the cell has a
score between ``c.q - r|q|`` and ``c.q + r|q|``. The cells with the highest lower
bounds that together hold k vectors give a score that the query reaches, and it is
sent only to cells whose upper bound comes up to that. The vectors themselves are not
copied, unless a cell gets very many queries. Cells are solved in blocks of bounded size, and the blocks' best
scores are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critiq.llm.storage import keep

#: Largest number of pivots; with their summaries they are sent to every task.
MAX_PIVOTS = 256
#: Vectors for which one more pivot is taken.
CELL_VECTORS = 2_000
#: Vectors and queries in one block of a cell, and queries whose scores are held at once.
BLOCK_VECTORS, BLOCK_QUERIES, SCORED = 20_000, 20_000, 500


def scaled(vector: Column, factor: int = 1024) -> Column:
    """Integer components ``floor(factor * x)``; null if any is not finite."""
    whole = F.transform(vector, lambda x: x.cast("double") * factor)
    bad = F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~F.coalesce(bad, F.lit(True)), F.transform(whole, lambda x: F.floor(x).cast("long")))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.int64)


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``a`` with all rows of ``b``."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return np.rint(a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _cell_of(pivots: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = _matrix(rows["v"]).astype(float)
                far = (pivots**2).sum(axis=1)[None, :] - 2 * x @ pivots.T
                cell = far.argmin(axis=1)
                distance = np.linalg.norm(x - pivots[cell], axis=1)
                yield rows.assign(cell=cell.astype(np.int32), distance=distance)

    return run


def cells_needed(queries: np.ndarray, copies: np.ndarray, cells: pd.DataFrame, k: int) -> np.ndarray:
    """Which cells can hold one of each query's ``k`` best vectors.

    ``copies`` is how many vectors have the query's own id, which do not count.
    """
    centres, radii = np.stack(cells["centre"]), cells["radius"].to_numpy()
    size = np.linalg.norm(queries, axis=1)[:, None]
    middle, reach = queries @ centres.T, size * radii
    # Widened by more than rounding errors.
    reach = reach + 1e-9 * size * (np.linalg.norm(centres, axis=1) + radii) + 1e-6
    low = middle - reach
    order = np.argsort(-low, axis=1)
    held = np.cumsum(cells["n"].to_numpy()[order], axis=1) >= k + copies[:, None]
    last = np.take_along_axis(order, held.argmax(axis=1)[:, None], axis=1)
    floor = np.where(held[:, -1:], np.take_along_axis(low, last, axis=1), -np.inf)
    return middle + reach >= floor


def _send(cells: pd.DataFrame, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), 1000):
                part = rows.iloc[start : start + 1000]
                at, cell = np.nonzero(cells_needed(_matrix(part["v"]).astype(float), part["copies"].to_numpy(), cells, k))
                yield part.iloc[at][["id", "v"]].assign(cell=cells["cell"].to_numpy()[cell])

    return run


def _solve(k: int):
    def solve(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            ids, wanted, matrix = vectors["id"].to_numpy(), queries["id"].to_numpy(), _matrix(vectors["v"])
            for start in range(0, len(queries), SCORED):
                scores = _dot(_matrix(queries["v"].iloc[start : start + SCORED]), matrix)
                for query, row in zip(wanted[start : start + SCORED], scores):
                    others = np.flatnonzero(ids != query)
                    best = others[_best(row[others], ids[others], k)]
                    found.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": row[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    return solve


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` highest inner products with other vectors.

    Both inputs have the columns ``id`` (long) and ``v`` (array of long), all
    arrays of one length. Rows with nulls take no part, nor do rows with the
    query's own id. Returns ``query_id``, ``rank`` (from 1), ``id``, ``score``;
    ties go to smaller ids, and queries with fewer than ``k`` candidates return
    all. A repeated query id gives one result, a repeated vector row takes one
    rank each time. Without queries or vectors the result is empty.
    """
    queries = queries.select("id", "v").dropna().dropDuplicates(["id"])
    vectors = keep(vectors.select("id", "v").dropna(), "vectors")
    wanted = max(1, min(MAX_PIVOTS, vectors.count() // CELL_VECTORS))
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).toPandas()
    if chosen.empty:
        return queries.selectExpr("id as query_id", "1 as rank", "id", "0L as score").limit(0)
    pivots = _matrix(chosen["v"]).astype(float)
    placed = keep(vectors.mapInPandas(_cell_of(pivots), "id long, v array<long>, cell int, distance double"), "cells")
    cells = placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).toPandas()
    cells["centre"] = list(pivots[cells["cell"]])

    own = vectors.join(queries.select("id"), "id", "left_semi").groupBy("id").agg(F.count("*").alias("copies"))
    queries = queries.join(own, "id", "left").fillna(0, ["copies"])
    sent = keep(queries.mapInPandas(_send(cells, k), "id long, v array<long>, cell int"), "sent")

    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("vector_blocks"))
    blocks = sent.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks"))
    sizes = F.broadcast(keep(sizes.join(blocks, "cell"), "blocks"))  # at most MAX_PIVOTS rows
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    left = sent.join(sizes, "cell").withColumn("a", own("query_blocks")).withColumn("b", every("vector_blocks"))
    right = placed.join(sizes, "cell").withColumn("b", own("vector_blocks")).withColumn("a", every("query_blocks"))
    keys = ["cell", "a", "b"]
    pairs = left.select(*keys, "id", "v").groupBy(*keys).cogroup(right.select(*keys, "id", "v").groupBy(*keys))
    best = pairs.applyInPandas(_solve(k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
