"""Queries over the review table (``business_reviews``).

Each function takes a session and the folder that holds the tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.operators import fair_ratings, keywords, labels, phrases, quality, ratings, rings, search, shifts
from critiq.operators.histograms import equal_width_histogram
from critiq.session import job_dir
from critiq.sources.tables import read_reviews

SAMPLE_PHRASES = ("cold pizza", "rude staff slow service", "parking")


def avg_rating_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.avg_rating_by_business(read_reviews(spark, data_dir))


def rating_by_business_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.rating_by_business_year(read_reviews(spark, data_dir))


def rating_by_business_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.rating_by_business_month(read_reviews(spark, data_dir))


def rating_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.rating_year_over_year(
        ratings.rating_by_business_year(read_reviews(spark, data_dir))
    )


def business_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.business_review_profile(read_reviews(spark, data_dir))


def distinct_business_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.distinct_business_count(read_reviews(spark, data_dir))


def approx_distinct_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.approx_distinct_businesses(read_reviews(spark, data_dir))


def approx_distinct_users_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.approx_distinct_users_by_business(read_reviews(spark, data_dir))


def approx_median_rating_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.approx_median_rating_by_business(read_reviews(spark, data_dir))


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.review_keywords(read_reviews(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.keyword_counts(read_reviews(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return keywords.top_keywords(read_reviews(spark, data_dir), k)


def top_keywords_by_business(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return keywords.top_keywords_by_business(read_reviews(spark, data_dir), k)


def keyword_counts_by_year(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    return keywords.keyword_counts_by_year(read_reviews(spark, data_dir), min_count)


def keywords_by_label(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return keywords.keywords_by_label(read_reviews(spark, data_dir), k)


def approx_keyword_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.approx_keyword_vocabulary(read_reviews(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return keywords.approx_top_keywords(read_reviews(spark, data_dir), k)


def review_cue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.review_cue_labels(read_reviews(spark, data_dir))


def cue_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.cue_label_counts(read_reviews(spark, data_dir))


def label_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_share_by_year(read_reviews(spark, data_dir))


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_reviews(read_reviews(spark, data_dir))


def review_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.review_field_audit(read_reviews(spark, data_dir))


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_format_audit(read_reviews(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    per_business = ratings.avg_rating_by_business(read_reviews(spark, data_dir))
    return equal_width_histogram(per_business, "avg_rating", bins)


def trend_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    yearly = ratings.rating_by_business_year(read_reviews(spark, data_dir))
    return equal_width_histogram(yearly, "avg_rating", bins)


def business_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.business_rating_trend(ratings.rating_by_business_year(read_reviews(spark, data_dir)))


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ratings corrected for how harsh or generous each business's reviewers are elsewhere."""
    return fair_ratings.reviewer_adjusted_ratings(read_reviews(spark, data_dir))


def keyword_lift_by_stars(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Complaint and praise vocabularies: the keywords that stand out at each star value."""
    return keywords.keyword_lift_by_stars(read_reviews(spark, data_dir), k)


def key_phrases(spark: SparkSession, data_dir: str, k: int = 100, min_count: int = 5) -> DataFrame:
    """The two-word phrases that the reviews use far more often than chance explains."""
    return phrases.key_phrases(read_reviews(spark, data_dir), k, min_count)


def rating_shifts(spark: SparkSession, data_dir: str, min_reviews: int = 10) -> DataFrame:
    """When each business's ratings changed level most clearly, as after a new owner, and by how much."""
    return shifts.rating_shifts(read_reviews(spark, data_dir), min_reviews)


def reviewer_rings(spark: SparkSession, data_dir: str, min_ratings: int = 3, min_share: float = 0.4) -> DataFrame:
    """Accounts that rate the same businesses alike, as one person or a paid group would."""
    return rings.reviewer_rings(read_reviews(spark, data_dir), min_ratings, min_share)


def review_search(spark: SparkSession, data_dir: str, asked: tuple[str, ...] = SAMPLE_PHRASES, k: int = 10) -> DataFrame:
    """Index all reviews in a new folder below the shared one and find those that match the phrases best."""
    index = job_dir(spark, "review-index")
    search.write_index(read_reviews(spark, data_dir), index)
    return search.search(spark, index, asked, k)
