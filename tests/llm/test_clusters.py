"""Clusters against a version that compares every vector with every centroid."""

import hashlib
import random

import pytest

from critiq.llm import clusters


def _plain(rows, k, rounds, seed):
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in first[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        places = [near(v)[1] for _, v in rows]
        for n in set(places):
            mine = [v for (_, v), place in zip(rows, places) if place == n]
            centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in rows), centroids


@pytest.mark.parametrize("size, spread, k", [(1, 9, 3), (5, 0, 3), (300, 3, 7), (400, 900_000, 12)])
def test_equals_all_comparisons(spark, monkeypatch, size, spread, k):
    monkeypatch.setattr(clusters, "SAMPLE", 50)
    monkeypatch.setattr(clusters, "BLOCK", 64)
    pick = random.Random(size)
    rows = [(i, [pick.randint(-spread, spread) for _ in range(5)]) for i in range(size)]
    rows += rows[: size // 4]  # repeated rows, and so ties
    table = spark.createDataFrame([(*r, 0) for r in [*rows, (None, [0] * 5), (-1, None)]], "id long, v array<long>, cluster int")
    found = clusters.cluster_vectors(table, k=k, rounds=3, seed=4)
    assigned, centroids = _plain(rows, k, 3, 4)
    assert sorted(map(tuple, found.assigned.collect())) == assigned
    assert found.centroids.tolist() == centroids


def test_without_vectors_and_beyond_the_limit(spark):
    table = spark.createDataFrame([(1, [1 << 30])], "id long, v array<long>")
    found = clusters.cluster_vectors(table.where("id = 0"), k=3, rounds=2)
    assert found.assigned.collect() == [] and len(found.centroids) == 0
    with pytest.raises(Exception, match="component beyond"):
        clusters.cluster_vectors(table, k=3, rounds=2).assigned.collect()
