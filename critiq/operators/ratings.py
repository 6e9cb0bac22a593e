"""Star-rating aggregates per business, year and month.

Every aggregate is a sum and a count combined map-side before the shuffle, so a
business holding a large share of the reviews costs one partial row per input
partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.dates import with_review_time
from critiq.functions.text import has_business


def with_business(reviews: DataFrame) -> DataFrame:
    """Rows whose business id is neither null nor empty."""
    return reviews.where(has_business(F.col("business_id")))


def avg_rating_by_business(reviews: DataFrame) -> DataFrame:
    """Mean of the non-null stars of each business, unrounded."""
    return with_business(reviews).groupBy("business_id").agg(
        F.avg("stars").alias("avg_rating")
    )


def dated(reviews: DataFrame, year: bool = True, month: bool = False) -> DataFrame:
    """Rows whose date parses, with ``event_ts`` and UTC ``year``/``month``."""
    out = with_review_time(
        reviews,
        year_col="year" if year else None,
        month_col="month" if month else None,
    )
    return out.where(F.col("event_ts").isNotNull())


def rating_by_business_year(reviews: DataFrame) -> DataFrame:
    """Mean stars per business and calendar year; undated rows left out."""
    return (
        dated(with_business(reviews).select("business_id", "stars", "date"))
        .groupBy("business_id", "year")
        .agg(F.avg("stars").alias("avg_rating"))
    )


def rating_by_business_month(reviews: DataFrame) -> DataFrame:
    """Review count and mean stars per business and calendar month."""
    return (
        dated(with_business(reviews).select("business_id", "stars", "date"), month=True)
        .groupBy("business_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_rating"))
    )


def rating_year_over_year(yearly: DataFrame) -> DataFrame:
    """Change of each yearly mean against the business's previous rated year.

    ``yearly`` is the output of ``rating_by_business_year``; it holds one row
    per business and year, so each window partition is a few dozen rows.
    """
    w = Window.partitionBy("business_id").orderBy("year")
    rated = yearly.where(F.col("avg_rating").isNotNull())
    return (
        rated.withColumn("prev_year", F.lag("year").over(w))
        .withColumn("prev_avg_rating", F.lag("avg_rating").over(w))
        .where(F.col("prev_year").isNotNull())
        .select(
            "business_id",
            "year",
            "prev_year",
            "avg_rating",
            "prev_avg_rating",
            (F.col("avg_rating") - F.col("prev_avg_rating")).alias("change"),
        )
    )


def business_review_profile(reviews: DataFrame) -> DataFrame:
    """Review count, star distribution, mean and first/last review time."""
    timed = with_review_time(with_business(reviews).select("business_id", "stars", "date"))
    star_counts = [
        F.count(F.when(F.col("stars") == float(s), 1)).alias(f"stars_{s}") for s in range(1, 6)
    ]
    return timed.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars").alias("rated"),
        *star_counts,
        F.avg("stars").alias("avg_rating"),
        F.min("event_ts").alias("first_review"),
        F.max("event_ts").alias("last_review"),
    )


def distinct_business_count(reviews: DataFrame) -> DataFrame:
    """Exact number of distinct non-empty business ids, and of rows."""
    biz = F.when(has_business(F.col("business_id")), F.col("business_id"))
    return reviews.agg(
        F.count_distinct(biz).alias("businesses"), F.count(F.lit(1)).alias("reviews")
    )


def approx_distinct_businesses(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct business ids, and the exact row count.

    The sketch has a fixed size set by ``rsd``, whatever the input size.
    """
    biz = F.when(has_business(F.col("business_id")), F.col("business_id"))
    return reviews.agg(
        F.approx_count_distinct(biz, rsd).alias("businesses"),
        F.count(F.lit(1)).alias("reviews"),
    )


def approx_distinct_users_by_business(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers of each business, with its exact row count."""
    return with_business(reviews).groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.count(F.lit(1)).alias("reviews"),
    )


def approx_median_rating_by_business(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of the non-null stars of each business.

    ``percentile_approx`` keeps a bounded quantile sketch per group with rank
    error at most ``1/accuracy`` of the group size.
    """
    return with_business(reviews).groupBy("business_id").agg(
        F.percentile_approx("stars", 0.5, accuracy).alias("median_stars"),
        F.count("stars").alias("rated"),
    )


def business_rating_trend(yearly: DataFrame) -> DataFrame:
    """Least-squares slope of each business's yearly mean ratings over its rated years.

    ``yearly`` is the output of ``rating_by_business_year``.  Businesses rated
    in fewer than two years get a null slope.  Positive slopes mark improving
    businesses, negative ones declining businesses.
    """
    rated = yearly.where(F.col("avg_rating").isNotNull())
    return rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("rated_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope("avg_rating", F.col("year").cast("double")).alias("slope_per_year"),
    )
