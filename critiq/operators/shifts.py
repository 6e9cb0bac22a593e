"""When the ratings of a business changed level most clearly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.dates import review_time
from critiq.functions.text import has_business
from critiq.session import materialised

#: Differences of squared errors up to this size are taken for rounding.
TOLERANCE = 1e-6


def _running(df: DataFrame, group: list[str], order: str, prefix: str) -> DataFrame:
    """Sums of ``n`` and ``stars`` over the rows of the group before each row."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns({f"{prefix}_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("n", "stars")})


def rating_shifts(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Per business, the split of its reviews by time that explains its stars best.

    Both parts hold ``min_reviews`` or more. Businesses that cannot be split so have no row;
    among equally good splits the earliest counts. Rows with equal ``review_id`` count once, and rows
    without business, date or stars from 1 to 5 take no part.

    Running sums are taken over the days of a business and over the times of a day, so
    that a business with very many reviews is not summed up in one task.
    """
    rated = reviews.where(F.col("stars").between(1.0, 5.0) & has_business(F.col("business_id")))
    rated = rated.select("review_id", "business_id", "stars", "date").dropDuplicates(["review_id"])
    timed = rated.select("business_id", "stars", review_time(F.col("date")).alias("at")).where("at is not null")
    sums = [F.count("*").alias("n"), F.sum("stars").alias("stars")]
    day = F.floor(F.unix_seconds("at") / 86400).alias("day")
    times = materialised(timed.groupBy("business_id", day, "at").agg(*sums))

    days = times.groupBy("business_id", "day").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    whole = Window.partitionBy("business_id")
    days = _running(days, ["business_id"], "day", "earlier").withColumns({f"all_{c}": F.sum(c).over(whole) for c in ("n", "stars")})
    placed = _running(times, ["business_id", "day"], "at", "today").drop("n", "stars").join(days.drop("n", "stars"), ["business_id", "day"])

    before, stars_before = F.col("earlier_n") + F.col("today_n"), F.col("earlier_stars") + F.col("today_stars")
    splits = placed.select(
        "business_id",
        "day",
        F.col("at").alias("shifted_at"),
        before.alias("reviews_before"),
        (F.col("all_n") - before).alias("reviews_after"),
        stars_before.alias("stars_before"),
        (F.col("all_stars") - stars_before).alias("stars_after"),
    ).where((F.col("reviews_before") >= max(min_reviews, 1)) & (F.col("reviews_after") >= max(min_reviews, 1)))
    left, right = F.col("reviews_before"), F.col("reviews_after")
    splits = splits.withColumns({"rating_before": F.col("stars_before") / left, "rating_after": F.col("stars_after") / right})
    # The squared errors of the parts are those of the whole less this.
    gain = left * (right / (left + right)) * F.pow(F.col("rating_before") - F.col("rating_after"), F.lit(2))
    # What falls behind the best of its day cannot be chosen, which leaves about a row for each day.
    of_day = F.max("gain").over(Window.partitionBy("business_id", "day"))
    splits = splits.withColumn("gain", gain).withColumn("of_day", of_day)
    splits = materialised(splits.where(F.col("gain") >= F.col("of_day") - TOLERANCE))
    best = splits.groupBy("business_id").agg(F.max("gain").alias("best"))
    columns = ["shifted_at", "reviews_before", "reviews_after", "rating_before", "rating_after"]
    chosen = splits.join(best, "business_id").where(F.col("gain") >= F.col("best") - TOLERANCE)
    return chosen.groupBy("business_id").agg(F.min(F.struct(*columns)).alias("first")).select("business_id", "first.*")
