"""Businesses that a reviewer has not rated yet and would probably like.

The expected rating is the business's adjusted rating, plus how the reviewer departs from
such ratings on average, plus the product of two factor vectors that alternating least squares
(ALS) fits to what is left.

The best businesses are found without rating all pairs. A product is no larger than
that of the vectors' lengths, which bounds what a business can reach with any
reviewer. Businesses are taken in blocks from the highest bound on, and a reviewer is
done as soon as the bound of the next block does not exceed their k-th best
rating. Blocks have a set size, so each can be sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critiq.functions.ranking import dense_index, global_rank, sorted_partitions
from critiq.functions.text import has_business
from critiq.operators.fair_ratings import reviewer_adjusted_ratings
from critiq.session import materialised

#: Businesses that are rated for all remaining reviewers at once.
BLOCK = 4096
PENALTY = 5.0

_BEST = "user int, factors array<float>, best array<struct<rating:double,business:int>>, done boolean"


def _numbered(pairs: DataFrame, column: str, name: str) -> DataFrame:
    parts = pairs.sparkSession.sparkContext.defaultParallelism
    table = dense_index(sorted_partitions(pairs.select(column).distinct(), [F.col(column)], parts), name)
    return materialised(table.withColumn(name, F.col(name).cast("int")))


def _length(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def _rate_block(block: pd.DataFrame, k: int, bound: float):
    """Rate one block for each reviewer; ``bound`` is what no later business exceeds."""
    base, numbers = block["base"].to_numpy(), block["business"].to_numpy()
    factors = np.stack(block["factors"]).astype(float)
    place = {number: at for at, number in enumerate(numbers)}

    def rate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best, done = [], []
            for user_factors, before, known in zip(frame["factors"], frame["best"], frame["known"]):
                ratings = base + factors @ np.asarray(user_factors, float)
                if known is not None:
                    ratings[[place[number] for number in known]] = -np.inf
                top = np.argsort(-ratings, kind="stable")[:k]
                found = [(float(ratings[at]), int(numbers[at])) for at in top if ratings[at] > -np.inf]
                merged = sorted([*((b["rating"], b["business"]) for b in before), *found], key=lambda b: (-b[0], b[1]))[:k]
                best.append([{"rating": rating, "business": number} for rating, number in merged])
                done.append(len(merged) == k and merged[-1][0] >= bound)
            yield pd.DataFrame({"user": frame["user"], "factors": frame["factors"], "best": best, "done": done})

    return rate


def best_unrated(users: DataFrame, businesses: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` highest ``base + factors . factors`` over businesses not paired with them.

    ``users`` has (user, factors), ``businesses`` (business, base, factors) and ``pairs``
    (user, business). Returns (user, best), the best as an array in order.
    """
    longest = users.agg(F.max(_length(F.col("factors")))).first()[0]
    bounded = businesses.withColumn("bound", F.col("base") + F.lit(longest or 0.0) * _length(F.col("factors")) + 1e-6)
    ranked = materialised(global_rank(bounded, [F.col("bound").desc(), F.col("business").asc()]))
    total, first, finished = ranked.count(), 0, []
    waiting = users.select("user", "factors", F.array().cast("array<struct<rating:double,business:int>>").alias("best"))
    while first < total:
        block = ranked.where(F.col("rank").between(first + 1, first + BLOCK)).orderBy("rank").toPandas()
        first += BLOCK
        after = ranked.where(F.col("rank") == first + 1).select("bound").first()
        inside = F.broadcast(ranked.where(F.col("rank").between(first - BLOCK + 1, first)).select("business"))  # BLOCK rows
        known = pairs.join(inside, "business").groupBy("user").agg(F.collect_set("business").alias("known"))
        rate = _rate_block(block, k, after["bound"] if after else -np.inf)
        rated = materialised(waiting.join(known, "user", "left").mapInPandas(rate, _BEST))
        finished.append(rated.where("done") if after else rated)
        waiting = rated.where("not done").drop("done")
        if after and waiting.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select("user", "best")


def recommend_businesses(reviews: DataFrame, k: int = 10, rank: int = 8, rounds: int = 5, seed: int = 1) -> DataFrame:
    """Up to ``k`` businesses for each reviewer: (user_id, rank, business_id, predicted_stars).

    Learns from rows with stars from 1 to 5, a business and a reviewer; rows with equal
    ``review_id`` count once. Ratings are neither rounded nor cut to the scale.
    """
    rated = reviews.where(F.col("stars").between(1.0, 5.0) & has_business(F.col("business_id")) & has_business(F.col("user_id")))
    rated = materialised(rated.select("review_id", "user_id", "business_id", "stars").dropDuplicates(["review_id"]))
    if rated.isEmpty():
        return rated.selectExpr("user_id", "0 as rank", "business_id", "stars as predicted_stars")
    users, businesses = _numbered(rated, "user_id", "user"), _numbered(rated, "business_id", "business")
    fair = reviewer_adjusted_ratings(rated, PENALTY).select("business_id", F.col("adjusted_rating").alias("base"))
    businesses = materialised(businesses.join(fair, "business_id"))
    pairs = rated.groupBy("user_id", "business_id").agg(F.count("*").alias("n"), F.avg("stars").alias("stars"))
    pairs = materialised(pairs.join(users, "user_id").join(businesses, "business_id").withColumn("rest", F.col("stars") - F.col("base")))
    habits = pairs.groupBy("user").agg((F.sum(F.col("n") * F.col("rest")) / (F.sum("n") + PENALTY)).alias("habit"))
    rest = pairs.join(habits, "user").select("user", "business", (F.col("rest") - F.col("habit")).cast("float").alias("rest"))

    als = ALS(rank=rank, maxIter=rounds, regParam=0.5, userCol="user", itemCol="business", ratingCol="rest", seed=seed)
    model = als.fit(rest)
    renamed = lambda table, name: table.select(F.col("id").alias(name), F.col("features").alias("factors"))
    items = businesses.select("business", "base").join(renamed(model.itemFactors, "business"), "business")
    best = best_unrated(renamed(model.userFactors, "user"), items, pairs.select("user", "business"), k)

    rows = best.select("user", F.posexplode("best").alias("place", "found")).select("user", (F.col("place") + 1).alias("rank"), "found.*")
    named = rows.join(habits, "user").join(users, "user").join(businesses.select("business", "business_id"), "business")
    return named.select("user_id", "rank", "business_id", (F.col("rating") + F.col("habit")).alias("predicted_stars"))
