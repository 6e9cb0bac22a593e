"""Recommendations: new to the reviewer, better than average, and exactly the best by the model."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from critiq.operators import recommendations
from critiq.sources.tables import read_reviews


@pytest.mark.parametrize("block", [7, 4096])
def test_blocks_give_the_best_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(recommendations, "BLOCK", block)
    pick = random.Random(4)
    vector = lambda: [pick.uniform(-1, 1) for _ in range(3)]
    users, businesses = {u: vector() for u in range(20)}, {b: (pick.uniform(1, 5), vector()) for b in range(60)}
    pairs = {(u, b) for u in users for b in businesses if pick.random() < (0.9 if u == 0 else 0.1)}
    best = recommendations.best_unrated(
        spark.createDataFrame(list(users.items()), "user int, factors array<float>"),
        spark.createDataFrame([(b, *v) for b, v in businesses.items()], "business int, base double, factors array<float>"),
        spark.createDataFrame(sorted(pairs), "user int, business int"), 8,
    )
    found = {r.user: [b.business for b in r.best] for r in best.collect()}
    for u, f in users.items():
        rating = {b: base + np.dot(f, g) for b, (base, g) in businesses.items() if (u, b) not in pairs}
        assert found[u] == sorted(rating, key=rating.get, reverse=True)[:8]


def test_without_reviews(spark, data_dir):
    assert recommendations.recommend_businesses(read_reviews(spark, data_dir).where(F.lit(False))).collect() == []
