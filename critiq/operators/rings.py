"""Groups of accounts that give the same stars to the same businesses.

Reviewers with exactly the same ratings become one class first, so a ring of thousands of copies costs
one row. Classes are then compared by prefix filtering: if two sets share enough, they also share one
of their rarest ratings. Ratings that very many reviewers gave therefore hardly ever bring a pair
together, yet no link is lost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.text import has_business
from critiq.operators.graph import connected_components
from critiq.session import materialised


def _alike(classes: DataFrame, min_share: float) -> DataFrame:
    """Pairs of classes ``a`` < ``b`` with a ``share`` of at least ``min_share``."""
    each = classes.select("class", "size", F.explode("ratings").alias("rating"))
    common = each.groupBy("rating").agg(F.count("*").alias("classes")).where("classes > 1")
    # The bounds allow for rounding; the share itself decides in the end.
    needed = lambda size: F.ceil(size * min_share - 1e-9)
    rare_first = Window.partitionBy("class").orderBy(F.col("classes").asc_nulls_first(), "rating")
    placed = each.join(common, "rating", "left").withColumn("place", F.row_number().over(rare_first)).where("classes is not null")
    prefix = placed.where(F.col("place") <= F.col("size") - needed(F.col("size")) + 1)
    prefix = materialised(prefix.select("rating", "class", "size", "place"))

    side = lambda name: prefix.select("rating", *[F.col(c).alias(f"{name}_{c}") for c in ("class", "size", "place")])
    smaller, larger = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    left_over = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place")) + 1
    enough = F.ceil((smaller + larger) * (min_share / (1 + min_share)) - 1e-9)
    possible = (F.col("a_class") < F.col("b_class")) & (smaller >= needed(larger))
    near = side("a").join(side("b"), "rating").where(possible).groupBy("a_class", "b_class")
    # The first rating that both prefixes hold leaves the most to share.
    near = near.agg(F.max(left_over).alias("most"), F.first(enough).alias("enough")).where("most >= enough")
    sets = lambda name: classes.select(F.col("class").alias(f"{name}_class"), F.col("ratings").alias(f"{name}_ratings"))
    both = near.join(sets("a"), "a_class").join(sets("b"), "b_class")
    shared = F.size(F.array_intersect("a_ratings", "b_ratings")).alias("shared")
    counted = both.select("a_class", "b_class", shared, (F.size("a_ratings") + F.size("b_ratings")).alias("sizes"))
    share = F.col("shared") / (F.col("sizes") - F.col("shared"))
    return counted.select(F.col("a_class").alias("a"), F.col("b_class").alias("b"), share.alias("share")).where(F.col("share") >= min_share)


def reviewer_rings(reviews: DataFrame, min_ratings: int = 3, min_share: float = 0.4) -> DataFrame:
    """Reviewers linked by equal ratings: (user_id, ring_id, ring_size, ratings, closest_share).

    A rating is a business with its stars, and repeated ones count once. Two reviewers with ``min_ratings``
    or more are linked if they share ``min_share`` (above 0) of the ratings that either gave. Linked reviewers form a
    ring, named after its smallest ``user_id``; reviewers without a link have no row. Rows without
    reviewer, business or stars from 1 to 5 take no part. Ratings are compared by 64-bit hashes.
    """
    if not 0 < min_share <= 1 or math.isnan(min_share):
        raise ValueError("min_share must be above 0 and at most 1")
    rated = reviews.where(F.col("stars").between(1.0, 5.0) & has_business(F.col("business_id")) & has_business(F.col("user_id")))
    given = rated.select("user_id", F.xxhash64("business_id", "stars").alias("rating")).distinct()
    users = given.groupBy("user_id").agg(F.sort_array(F.collect_list("rating")).alias("ratings"))
    users = materialised(users.where(F.size("ratings") >= max(min_ratings, 1)))
    classes = users.groupBy("ratings").agg(F.min("user_id").alias("class"), F.count("*").alias("members"))
    classes = materialised(classes.withColumn("size", F.size("ratings")))

    links = materialised(_alike(classes, min_share))
    ends = links.select(F.explode(F.array("a", "b")).alias("class"), "share")
    closest = ends.groupBy("class").agg(F.max("share").alias("share"))
    rings = connected_components(links.select("a", "b")).withColumnsRenamed({"node": "class", "component": "ring_id"})
    linked = classes.join(closest, "class", "left").join(rings, "class", "left").where("members > 1 or share is not null")
    linked = linked.withColumn("ring_id", F.coalesce("ring_id", "class"))
    linked = linked.withColumn("closest_share", F.when(F.col("members") > 1, 1.0).otherwise(F.col("share")))
    sizes = linked.groupBy("ring_id").agg(F.sum("members").alias("ring_size"))
    named = users.join(linked.select("ratings", "ring_id", "closest_share"), "ratings").join(sizes, "ring_id")
    return named.select("user_id", "ring_id", "ring_size", F.size("ratings").cast("long").alias("ratings"), "closest_share")
