"""Keyword occurrence statistics over review texts.

Keywords are the lower-cased word tokens of a text without stop words and
without tokens that contain ``_`` (see ``critiq.functions.text``).  Counts are
occurrences, not numbers of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.functions.ranking import top_k, top_k_per_group
from critiq.functions.text import ENGLISH_STOP_WORDS, cue_label, has_business, keyword_tokens
from critiq.operators.ratings import dated


def by_count() -> list:
    """Count descending, then keyword ascending by code point: a total order."""
    return [F.col("count").desc(), F.col("keyword").asc()]


def review_keywords(reviews: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """One row per keyword occurrence with its 0-based position in the review."""
    return reviews.select(
        "review_id",
        "business_id",
        F.posexplode(keyword_tokens(F.col("text"), stop_words)).alias("position", "keyword"),
    )


def keyword_occurrences(
    reviews: DataFrame, keep: list[str] | None = None, stop_words=ENGLISH_STOP_WORDS
) -> DataFrame:
    """One row per keyword occurrence, carrying the columns in ``keep``."""
    cols = [F.col(c) for c in (keep or [])]
    return reviews.select(*cols, F.explode(keyword_tokens(F.col("text"), stop_words)).alias("keyword"))


def keyword_counts(reviews: DataFrame) -> DataFrame:
    """Corpus-wide occurrence count of every keyword."""
    return keyword_occurrences(reviews).groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))


def top_keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords; ties by keyword code point."""
    ranked = top_k(keyword_counts(reviews), by_count(), k)
    return ranked.select("rank", "keyword", "count")


def top_keywords_by_business(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords of each business."""
    counts = (
        keyword_occurrences(reviews.where(has_business(F.col("business_id"))), ["business_id"])
        .groupBy("business_id", "keyword")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k_per_group(counts, ["business_id"], by_count(), k).select(
        "business_id", "rank", "keyword", "count"
    )


def keyword_counts_by_year(reviews: DataFrame, min_count: int = 1) -> DataFrame:
    """Keyword occurrences per UTC calendar year of the dated reviews."""
    counts = (
        keyword_occurrences(dated(reviews.select("text", "date")), ["year"])
        .groupBy("year", "keyword")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.where(F.col("count") >= min_count)


def keywords_by_label(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords within good, bad and neutral reviews."""
    labelled = reviews.select("text", cue_label(F.col("text")).alias("label"))
    counts = (
        keyword_occurrences(labelled, ["label"])
        .groupBy("label", "keyword")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k_per_group(counts, ["label"], by_count(), k).select(
        "label", "rank", "keyword", "count"
    )


def approx_keyword_vocabulary(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct keywords and the exact occurrence count."""
    return keyword_occurrences(reviews).agg(
        F.approx_count_distinct("keyword", rsd).alias("keywords"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def approx_top_keywords(reviews: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Approximate ``k`` most frequent keywords from a frequent-items sketch.

    Each task keeps at most ``tracked`` keywords, whatever the size of the
    vocabulary.  Estimates are off by at most 3.5 / ``tracked`` of all occurrences.
    """
    sketched = keyword_occurrences(reviews).agg(F.expr(f"approx_top_k(keyword, {int(k)}, {int(tracked)})").alias("top"))
    found = sketched.select(F.inline("top")).select(F.col("item").alias("keyword"), "count")
    return top_k(found, by_count(), k).select("rank", "keyword", "count")


STAR_VALUES = (1.0, 2.0, 3.0, 4.0, 5.0)


def rating_lexicon(reviews: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Valence of each keyword: the mean stars of its reviews less the mean of all reviews.

    A keyword counts once for each review row and needs ``min_reviews`` of them. Rows
    without whole stars from 1 to 5 take no part; rows without text count in the overall mean.
    """
    rated = reviews.where(F.col("stars").between(1.0, 5.0))
    overall = rated.select(F.avg("stars")).scalar()
    words = rated.select("stars", F.explode(F.array_distinct(keyword_tokens(F.col("text")))).alias("token"))
    found = words.groupBy("token").agg(F.count("*").alias("reviews"), F.avg("stars").alias("mean"))
    return found.where(F.col("reviews") >= min_reviews).select("token", "reviews", (F.col("mean") - overall).alias("mean_valence"))


def keyword_lift_by_stars(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per star value, the ``k`` keywords whose share of its reviews most exceeds their share of all reviews.

    Shares count review rows with the keyword. For one star value the difference of
    the two shares has a fixed denominator, so keywords are ranked by its numerator, a
    whole number, and ties are exact.
    """
    rated = reviews.where(F.col("stars").isin(*STAR_VALUES)).select("stars", "text")
    per_star = lambda count: [count(F.when(F.col("stars") == s, 1)).alias(f"s{i}") for i, s in enumerate(STAR_VALUES)]
    totals = rated.agg(*per_star(F.count)).first()
    words = rated.select("stars", F.explode(F.array_distinct(keyword_tokens(F.col("text")))).alias("keyword"))
    counts = words.groupBy("keyword").agg(F.count("*").alias("all"), *per_star(F.count))
    stars = [
        F.struct(F.lit(s).alias("stars"), F.col(f"s{i}").alias("reviews"), F.lit(totals[i]).alias("of"))
        for i, s in enumerate(STAR_VALUES)
        if totals[i]
    ]
    if not stars:
        return counts.selectExpr("0D stars", "0 rank", "keyword", "all reviews", "0D share", "0D overall_share", "0D lift").limit(0)
    rows = counts.select("keyword", "all", F.inline(F.array(*stars)))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    excess = exact("reviews") * F.lit(sum(totals)).cast("decimal(19,0)") - exact("all") * exact("of")
    ahead = rows.withColumn("excess", excess).where("excess > 0")
    ranked = top_k_per_group(ahead, ["stars"], [F.col("excess").desc(), F.col("keyword").asc()], k)
    share, overall = F.col("reviews") / F.col("of"), F.col("all") / F.lit(sum(totals))
    return ranked.select("stars", "rank", "keyword", "reviews", share.alias("share"), overall.alias("overall_share"), (share / overall).alias("lift"))
