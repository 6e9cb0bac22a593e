"""Sentiment queries over reviews and the valence lexicon (``sentiment_lexicon``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.operators import keywords, sentiment
from critiq.session import job_dir
from critiq.sources.lexicons import read_lexicon, write_lexicon
from critiq.sources.tables import read_reviews, read_table


def _lexicon(spark: SparkSession, data_dir: str, file: str | None = None) -> DataFrame:
    return read_lexicon(spark, file) if file else read_table(spark, data_dir, "sentiment_lexicon")


def review_sentiment_scores(spark: SparkSession, data_dir: str, lexicon_file: str | None = None) -> DataFrame:
    """Scores of all reviews, by the lexicon table or by a tab-separated file in its place."""
    return sentiment.review_scores(read_reviews(spark, data_dir), _lexicon(spark, data_dir, lexicon_file))


def business_avg_sentiment(spark: SparkSession, data_dir: str, lexicon_file: str | None = None) -> DataFrame:
    """Mean score of each business, by the lexicon table or by a tab-separated file in its place."""
    return sentiment.business_avg_sentiment(read_reviews(spark, data_dir), _lexicon(spark, data_dir, lexicon_file))


def rating_lexicon(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Learn a lexicon from the reviews' own stars and write it to ``path`` as a tab-separated file."""
    lexicon = keywords.rating_lexicon(read_reviews(spark, data_dir))
    write_lexicon(lexicon, path or f"{job_dir(spark, 'lexicon')}/valence.tsv")
    return lexicon


def lexicon_token_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.lexicon_token_hits(read_reviews(spark, data_dir), _lexicon(spark, data_dir))
