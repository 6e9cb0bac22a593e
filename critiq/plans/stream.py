"""Queries over the record stream table (``review_stream``), read as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.sources.tables import read_table
from critiq.streaming import analyses, decode


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_stream")


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decoded_reviews(decode.classify_records(_records(spark, data_dir)))


def stream_decoded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decoded(spark, data_dir)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.quarantine(decode.classify_records(_records(spark, data_dir)))


def stream_trending_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return analyses.trending_keywords(_decoded(spark, data_dir), k)


def stream_trending_keywords_per_window(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return analyses.trending_keywords_per_window(_decoded(spark, data_dir), k)


def stream_sliding_trending_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return analyses.sliding_trending_keywords(_decoded(spark, data_dir), k)


def stream_realtime_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.realtime_ratings(_decoded(spark, data_dir))


def stream_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.sentiment_counts(_decoded(spark, data_dir))


def stream_label_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.label_counts_by_window(_decoded(spark, data_dir))


def stream_approx_distinct_users_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.approx_distinct_users_by_window(_decoded(spark, data_dir))


def stream_replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.replayed_records(_records(spark, data_dir))


def stream_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.distinct_reviews(_decoded(spark, data_dir))


def stream_late_reviews(spark: SparkSession, data_dir: str, threshold_s: float = 3600.0) -> DataFrame:
    return analyses.late_reviews(_decoded(spark, data_dir), threshold_s)


def stream_arrivals_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.arrivals_by_minute(_records(spark, data_dir))


def stream_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.partition_skew(_records(spark, data_dir))
