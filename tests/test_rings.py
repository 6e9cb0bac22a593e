"""Reviewer rings against a comparison of all pairs."""

import random

import pytest

from critiq.operators.rings import reviewer_rings
from critiq.sources.tables import read_reviews


def _plain(rows, min_ratings, min_share):
    given = {}
    for user, business, stars in rows:
        if user and business and stars is not None and 1 <= stars <= 5:
            given.setdefault(user, set()).add((business, stars))
    given = {u: r for u, r in given.items() if len(r) >= min_ratings}
    ring, closest, users = {u: u for u in given}, {}, sorted(given)
    for at, a in enumerate(users):
        for b in users[at + 1 :]:
            share = len(given[a] & given[b]) / len(given[a] | given[b])
            if share >= min_share:
                closest[a], closest[b] = max(share, closest.get(a, 0)), max(share, closest.get(b, 0))
                old, new = max(ring[a], ring[b]), min(ring[a], ring[b])
                ring = {u: new if r == old else r for u, r in ring.items()}
    sizes = [ring[u] for u in closest]
    return {(u, ring[u], sizes.count(ring[u]), len(given[u]), share) for u, share in closest.items()}


def _check(reviews, min_ratings, min_share):
    found = reviewer_rings(reviews, min_ratings, min_share).collect()
    wanted = _plain([tuple(r) for r in reviews.select("user_id", "business_id", "stars").collect()], min_ratings, min_share)
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted
    return found


def test_equals_all_pairs_on_tables(spark, data_dir):
    _check(read_reviews(spark, data_dir), 3, 0.4)
    _check(read_reviews(spark, data_dir), 2, 0.2)


@pytest.mark.parametrize("min_share", [0.3, 0.4, 0.5, 2 / 3, 1.0])
def test_equals_all_pairs_on_close_ratings(spark, min_share):
    pick = random.Random(3)
    rows = [(f"u{pick.randrange(60):02}", f"b{int(pick.paretovariate(0.6)) % 40}", float(pick.randrange(3, 6))) for _ in range(500)]
    rows += [(f"copy{i}", business, 5.0) for i in range(5) for business in ("b1", "b2", "x")]
    rows += [("", "b1", 5.0), (None, "b1", 5.0), ("u01", None, 5.0), ("u01", "b1", None), ("u01", "b1", 0.0)]
    found = _check(spark.createDataFrame(rows, "user_id string, business_id string, stars double"), 3, min_share)
    assert {r.closest_share for r in found if r.user_id.startswith("copy")} == {1.0}


def test_empty_table_and_bad_share(spark):
    empty = spark.createDataFrame([], "user_id string, business_id string, stars double")
    assert reviewer_rings(empty).collect() == []
    with pytest.raises(ValueError):
        reviewer_rings(empty, min_share=0.0)
