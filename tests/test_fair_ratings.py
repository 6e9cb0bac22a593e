"""Reviewer-adjusted ratings against a direct solution of the same equations."""

import random

import numpy as np
import pytest

from critiq.operators.fair_ratings import reviewer_adjusted_ratings
from critiq.sources.tables import read_reviews


def _direct(rows, penalty):
    """Both effects of every row's business and reviewer, solved at once."""
    businesses, users = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    at = {b: i for i, b in enumerate(businesses)}, {u: len(businesses) + i for i, u in enumerate(users)}
    mean = sum(r[2] for r in rows) / len(rows)
    left, right = penalty * np.eye(len(businesses) + len(users)), np.zeros(len(businesses) + len(users))
    for business, user, stars in rows:
        places = [at[0][business], at[1][user]]
        left[np.ix_(places, places)] += 1
        right[places] += stars - mean
    return dict(zip(businesses, mean + np.linalg.solve(left, right)))


def _check(reviews, penalty):
    rows = [tuple(r) for r in reviews.select("business_id", "user_id", "stars").collect() if r[0] and r[1] and r[2] is not None]
    found = {r.business_id: r for r in reviewer_adjusted_ratings(reviews, penalty).collect()}
    wanted = _direct(rows, penalty)
    assert found.keys() == wanted.keys()
    for business, rating in wanted.items():
        stars = [r[2] for r in rows if r[0] == business]
        assert found[business].ratings == len(stars) and found[business].avg_rating == pytest.approx(np.mean(stars))
        assert found[business].adjusted_rating == pytest.approx(rating, abs=2e-6)


def test_equals_direct_solution(spark, data_dir):
    _check(read_reviews(spark, data_dir), 5.0)


def test_harsh_reviewers_are_corrected(spark):
    pick = random.Random(1)
    rows = [(pick.choice("abcdef"), f"u{pick.randrange(9)}", float(pick.randrange(6))) for _ in range(200)]
    rows += [("good", "harsh", 3.0), ("poor", "kind", 3.0)]
    rows += [(pick.choice("abcdef"), user, stars) for user, stars in [("harsh", 1.0), ("kind", 5.0)] for _ in range(30)]
    rows += [(None, "u1", 1.0), ("", "u1", 1.0), ("a", "", 1.0), ("a", None, 1.0), ("only", "u1", None)]
    reviews = spark.createDataFrame(rows, "business_id string, user_id string, stars double")
    _check(reviews, 0.5)
    found = {r.business_id: r.adjusted_rating for r in reviewer_adjusted_ratings(reviews).collect()}
    assert found["good"] > found["poor"] and "only" not in found
    assert reviewer_adjusted_ratings(reviews.where("stars > 9")).collect() == []
