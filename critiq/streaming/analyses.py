"""Analyses of decoded stream reviews.

Each function takes decoded reviews (``decoded_reviews``) or raw records and
computes the result over all the rows it is given.  Applied to the whole
record table they give the final result of the streaming job, which does not
depend on how records split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.functions.ranking import top_k, top_k_per_group
from critiq.functions.text import cue_label, has_business, word_tokens
from critiq.sources.ingest import digest

WINDOW = "5 minutes"


def window_token_counts(decoded: DataFrame, duration: str = WINDOW, slide: str | None = None) -> DataFrame:
    """Token counts per (window, token); stop words and '_' tokens are kept."""
    timed = decoded.where(F.col("event_ts").isNotNull())
    win = F.window("event_ts", duration, slide) if slide else F.window("event_ts", duration)
    return (
        timed.select(win.alias("w"), F.explode(word_tokens(F.col("text"))).alias("keyword"))
        .groupBy("w", "keyword")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "keyword",
            "count",
        )
    )


def trending_order():
    return [F.col("count").desc(), F.col("window_start").asc(), F.col("keyword").asc()]


def top_pairs(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest (window, token) pairs across all windows."""
    return top_k(counts, trending_order(), k).select(
        "rank", "window_start", "window_end", "keyword", "count"
    )


def trending_keywords(decoded: DataFrame, k: int = 5) -> DataFrame:
    return top_pairs(window_token_counts(decoded), k)


def trending_keywords_per_window(
    decoded: DataFrame, k: int = 5, duration: str = WINDOW, slide: str | None = None
) -> DataFrame:
    counts = window_token_counts(decoded, duration, slide)
    order = [F.col("count").desc(), F.col("keyword").asc()]
    return top_k_per_group(counts, ["window_start"], order, k).select(
        "window_start", "window_end", "rank", "keyword", "count"
    )


def sliding_trending_keywords(decoded: DataFrame, k: int = 5) -> DataFrame:
    """Top tokens of each 10-minute window starting every 5 minutes."""
    return trending_keywords_per_window(decoded, k, "10 minutes", "5 minutes")


def realtime_ratings(decoded: DataFrame) -> DataFrame:
    return decoded.where(has_business(F.col("business_id"))).groupBy("business_id").agg(
        F.avg("stars").alias("avg_rating")
    )


def sentiment_counts(decoded: DataFrame) -> DataFrame:
    return (
        decoded.where(has_business(F.col("business_id")))
        .select("business_id", cue_label(F.col("text")).alias("label"))
        .groupBy("business_id", "label")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def label_counts_by_window(decoded: DataFrame) -> DataFrame:
    return (
        decoded.where(F.col("event_ts").isNotNull())
        .select(F.window("event_ts", WINDOW).alias("w"), cue_label(F.col("text")).alias("label"))
        .groupBy("w", "label")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "label",
            "count",
        )
    )


def approx_distinct_users_by_window(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        decoded.where(F.col("event_ts").isNotNull())
        .groupBy(F.window("event_ts", WINDOW).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("user_id", rsd).alias("users"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "records",
            "users",
        )
    )


def _arrival_order():
    # Sequence numbers are decimal digits without leading zeros, so comparing
    # (length, text) compares them as numbers, at any length.
    return F.struct(
        F.col("arrival_ts"), F.length("sequence_number"), F.col("sequence_number")
    )


def replayed_records(records: DataFrame) -> DataFrame:
    """Groups of byte-identical payloads with equal key that arrived more than once.

    Payloads are compared by SHA-256 digest, which keeps them out of the shuffle.
    """
    return (
        records.groupBy(digest(F.col("data")), "partition_key")
        .agg(
            F.min_by("sequence_number", _arrival_order()).alias("first_sequence_number"),
            F.count(F.lit(1)).alias("copies"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
        .select("first_sequence_number", "partition_key", "copies", "first_arrival", "last_arrival")
    )


def distinct_reviews(decoded: DataFrame) -> DataFrame:
    """One row per review_id, its earliest arrival kept, plus rows without id."""
    cols = ["sequence_number", "arrival_ts", "review_id", "business_id", "stars", "event_ts"]
    keyed = (
        decoded.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(
            F.min_by(F.struct(*cols), _arrival_order()).alias("r"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(*[F.col(f"r.{c}").alias(c) for c in cols], "copies")
    )
    unkeyed = decoded.where(F.col("review_id").isNull()).select(*cols, F.lit(1).cast("long").alias("copies"))
    return keyed.unionByName(unkeyed)


def late_reviews(decoded: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    lateness = (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    return (
        decoded.where(F.col("event_ts").isNotNull())
        .select("sequence_number", "business_id", "event_ts", "arrival_ts", lateness.alias("lateness_s"))
        .where(F.col("lateness_s") > threshold_s)
    )


def arrivals_by_minute(records: DataFrame) -> DataFrame:
    minute_us = F.floor(F.unix_micros("arrival_ts") / F.lit(60_000_000)) * F.lit(60_000_000)
    return (
        records.select("shard_id", F.timestamp_micros(minute_us).alias("minute"), F.length("data").alias("n"))
        .groupBy("shard_id", "minute")
        .agg(F.count(F.lit(1)).alias("records"), F.sum("n").cast("long").alias("bytes"))
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Records, share of all records and shards per partition key."""
    total = records.select(F.count(F.lit(1))).scalar()
    return (
        records.groupBy("partition_key")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("shard_id").alias("shards"))
        .select("partition_key", "records", (F.col("records") / total).alias("share"), "shards")
    )
