"""The batch review report as key-value result items.

Mean rating, mean sentiment, top keywords and yearly mean rating per business,
each as rows ``(analysis_type, key, value)`` with the value as decimal text.
Ratings come from one aggregate of sums and counts per (business, year) that
is rolled up to the business, undated rows included.  These sums are computed
once and kept, so the review table is aggregated once for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.functions.dates import with_review_time
from critiq.functions.text import has_business
from critiq.operators.keywords import top_keywords
from critiq.operators.quality import clean_reviews
from critiq.operators.sentiment import review_scores
from critiq.session import materialised


def _mean(s: str, n: str) -> F.Column:
    return F.when(F.col(n) > 0, F.col(s) / F.col(n))


def yearly_sums(reviews: DataFrame, missing_stars: float | None = None) -> DataFrame:
    """Sum and count of stars per (business, year); year null for undated rows.

    With ``missing_stars`` set, absent or null stars count as that value.
    """
    cleaned = clean_reviews(reviews, missing_stars=missing_stars, require_business=True)
    timed = with_review_time(cleaned.select("business_id", "stars", "date"), year_col="year")
    return timed.groupBy("business_id", "year").agg(
        F.sum("stars").alias("s"), F.count("stars").alias("n")
    )


def items(df: DataFrame, analysis_type: str, key: F.Column, value: F.Column) -> DataFrame:
    return df.select(
        F.lit(analysis_type).alias("analysis_type"),
        key.cast("string").alias("key"),
        value.cast("string").alias("value"),
    )


def rating_items(sums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``avg_rating`` and ``temporal_trends`` items from ``yearly_sums``."""
    sums = materialised(sums)
    per_business = sums.groupBy("business_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    avg = items(per_business, "avg_rating", F.col("business_id"), _mean("s", "n"))
    dated = sums.where(F.col("year").isNotNull())
    trends = items(
        dated,
        "temporal_trends",
        F.concat_ws("_", F.col("business_id"), F.col("year").cast("string")),
        _mean("s", "n"),
    )
    return avg, trends


def keyword_items(reviews: DataFrame, k: int = 10) -> DataFrame:
    return items(top_keywords(reviews, k), "keywords", F.col("keyword"), F.col("count"))


def sentiment_items(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    scored = review_scores(reviews.where(has_business(F.col("business_id"))), lexicon, ["business_id"])
    per_business = scored.groupBy("business_id").agg(F.avg("sentiment").alias("avg_sentiment"))
    return items(per_business, "sentiment", F.col("business_id"), F.col("avg_sentiment"))


def batch_report_parts(reviews: DataFrame, lexicon: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    avg, trends = rating_items(yearly_sums(reviews))
    return {
        "avg_rating": avg,
        "sentiment": sentiment_items(reviews, lexicon),
        "keywords": keyword_items(reviews, k),
        "temporal_trends": trends,
    }


def union_all(parts: dict[str, DataFrame]) -> DataFrame:
    frames = list(parts.values())
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def batch_report(reviews: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """All four analyses as one DataFrame of result items."""
    return union_all(batch_report_parts(reviews, lexicon, k))


def raw_line_report_parts(records: DataFrame, counts: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The single-pass report over valid raw records: missing stars count as 0.0.

    ``counts`` is the one-row output of ``ingest_counts``.
    """
    avg, trends = rating_items(yearly_sums(records, missing_stars=0.0))
    ingest = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("valid_records").alias("key"), F.col("valid").alias("value")),
                F.struct(F.lit("invalid_records").alias("key"), F.col("invalid").alias("value")),
            )
        ).alias("c")
    )
    return {
        "avg_rating": avg,
        "keywords": keyword_items(records, k),
        "temporal_trends": trends,
        "ingest": items(ingest, "ingest", F.col("c.key"), F.col("c.value")),
    }
