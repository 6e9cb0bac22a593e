"""Ratings of businesses corrected for how harsh or generous their reviewers are.

A rating is modelled as the overall mean plus an effect of the business and one of
the reviewer. The effects minimise the squared errors plus a penalty on their
squares, which pulls those with few ratings towards zero. Given the businesses'
effects, the reviewers' follow directly, so the method of conjugate gradients runs over the
businesses alone. A step joins the rated pairs with the businesses and with the
reviewers once each. All vectors are tables; the driver gets single sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critiq.functions.text import has_business
from critiq.session import materialised


def _through_reviewers(pairs: DataFrame, values: DataFrame, value: Column, penalty: float) -> DataFrame:
    """Per business, the part of its sum that its reviewers' effects explain."""
    reviewers = values.groupBy("user_id").agg((F.sum(value) / (F.sum("n") + penalty)).alias("effect"))
    shares = pairs.join(reviewers, "user_id")
    return shares.groupBy("business_id").agg(F.sum(F.col("n") * F.col("effect")).alias("explained"))


def reviewer_adjusted_ratings(reviews: DataFrame, penalty: float = 5.0, tolerance: float = 1e-6) -> DataFrame:
    """``ratings``, ``avg_rating`` and ``adjusted_rating`` of each business.

    Rows without stars, business or reviewer take no part; repeated rows count each
    time. ``tolerance`` bounds the error of every adjusted rating: the smallest
    eigenvalue of the equations is at least ``penalty``, so the solution is no farther
    off than the length of the residual divided by it.
    """
    rated = reviews.where(F.col("stars").isNotNull() & has_business(F.col("business_id")) & has_business(F.col("user_id")))
    pairs = materialised(rated.groupBy("business_id", "user_id").agg(F.count("*").alias("n"), F.sum("stars").alias("stars")))
    mean = F.lit(pairs.agg(F.sum("stars") / F.sum("n")).first()[0])

    explained = _through_reviewers(pairs, pairs, F.col("stars") - mean * F.col("n"), penalty)
    sums = pairs.groupBy("business_id").agg(F.sum("n").alias("ratings"), F.sum("stars").alias("stars"))
    weight = F.col("ratings") + penalty
    residual = F.col("stars") - mean * F.col("ratings") - F.col("explained")
    table = sums.join(explained, "business_id").withColumn("residual", residual).withColumn("effect", F.lit(0.0))
    table = materialised(table.withColumn("direction", F.col("residual") / weight).drop("explained"))

    def lengths(residual: Column) -> tuple[float, float]:
        return tuple(v or 0.0 for v in table.agg(F.sum(residual * residual), F.sum(residual * residual / weight)).first())

    error, size = lengths(F.col("residual"))
    while error > (penalty * tolerance) ** 2:
        placed = pairs.join(table.select("business_id", "direction"), "business_id")
        explained = _through_reviewers(pairs, placed, F.col("n") * F.col("direction"), penalty)
        image = weight * F.col("direction") - F.col("explained")
        table = materialised(table.join(explained, "business_id").withColumn("image", image).drop("explained"))
        step = size / table.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        residual = F.col("residual") - step * F.col("image")
        before, (error, size) = size, lengths(residual)
        table = table.withColumn("effect", F.col("effect") + step * F.col("direction")).withColumn("residual", residual)
        turned = F.col("residual") / weight + size / before * F.col("direction")
        table = table.withColumn("direction", turned).drop("image")
    return table.select(
        "business_id", "ratings", (F.col("stars") / F.col("ratings")).alias("avg_rating"), (mean + F.col("effect")).alias("adjusted_rating")
    )
