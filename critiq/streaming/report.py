"""The streaming review job: trending keywords, ratings and label counts.

One Structured Streaming query reads the record stream from its oldest record.
Every record becomes a few countable facts, and one grouped aggregation in
update mode sums them over the whole stream.  Its totals live in Spark's state
store, so results do not depend on how records split into micro-batches, and a
batch costs what its own keys cost, however long the stream has run.

Each micro-batch hands the keys it changed, at their new totals, to
``StreamReport.process``, which writes them under ``<analysis>/batch_<id>``,
puts them into the result store under ``store/batch=<id>/analysis_type=<analysis>``
and logs the batch.
A replayed batch gets the same totals and overwrites the same folders.

Undecodable records go to their own folder by ``run_quarantine``, a second
query without state.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from critiq.functions.dates import utc_text
from critiq.functions.text import cue_label, has_business, word_tokens
from critiq.operators.report import items, union_all
from critiq.operators.results import CSV_WRITE_OPTIONS
from critiq.sources.results import ItemStore, put_items
from critiq.streaming import analyses, decode

ANALYSES = ("trending_keywords", "realtime_ratings", "sentiment_counts")
WINDOW_US = 5 * 60 * 1_000_000
STORE_SCHEMA = "analysis_type string, key string, value string, batch long"
FACT = "struct<analysis:string,moment:timestamp,name:string,label:string,stars:double>"


def facts(classified: DataFrame) -> DataFrame:
    """One row for everything that a record adds to: tokens, ratings, labels, records.

    ``moment`` is the start of a token's five-minute window.  For the count of
    records it is the micro-batch's own time, which a replay repeats.
    """

    def fact(analysis, moment=None, name=None, label=None, stars=None):
        values = [F.lit(None) if v is None else v for v in (moment, name, label, stars)]
        return F.struct(F.lit(analysis), *values).cast(FACT)

    none = F.array().cast(f"array<{FACT}>")
    valid = F.col("status") == "valid"
    business = F.col("business_id")
    start = F.timestamp_micros(F.floor(F.unix_micros("event_ts") / WINDOW_US) * WINDOW_US)
    tokens = F.transform(word_tokens(F.col("text")), lambda t: fact("trending_keywords", start, t))
    per_business = F.array(
        fact("realtime_ratings", name=business, stars=F.col("stars")),
        fact("sentiment_counts", name=business, label=cue_label(F.col("text"))),
    )
    return classified.select(
        F.inline(
            F.concat(
                F.array(fact("records", F.current_timestamp())),
                F.coalesce(F.when(valid & F.col("event_ts").isNotNull(), tokens), none),
                F.when(valid & has_business(business), per_business).otherwise(none),
            )
        )
    )


def totals(records: DataFrame) -> DataFrame:
    """Running sums of all facts of a stream (or table) of raw records."""
    return (
        facts(decode.classify_records(records))
        .groupBy("analysis", "moment", "name", "label")
        .agg(F.sum("stars").alias("stars"), F.count("stars").alias("rated"), F.count(F.lit(1)).alias("count"))
    )


def result_frames(changed: DataFrame, k: int) -> dict[str, DataFrame]:
    """The three results held by rows of ``totals``."""

    def of(analysis):
        return changed.where(F.col("analysis") == analysis)

    pairs = of("trending_keywords").select(
        F.col("moment").alias("window_start"),
        F.timestamp_micros(F.unix_micros("moment") + WINDOW_US).alias("window_end"),
        F.col("name").alias("keyword"),
        "count",
    )
    return {
        "trending_keywords": analyses.top_pairs(pairs, k),
        "realtime_ratings": of("realtime_ratings").select(
            F.col("name").alias("business_id"),
            F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("avg_rating"),
        ),
        "sentiment_counts": of("sentiment_counts").select(F.col("name").alias("business_id"), "label", "count"),
    }


def analysis_items(name: str, result: DataFrame) -> DataFrame:
    """One of the results as key-value items of the stream result store."""
    if name == "trending_keywords":
        return items(result, name, F.concat_ws("_", utc_text(F.col("window_start")), F.col("keyword")), F.col("count"))
    if name == "realtime_ratings":
        return items(result, name, F.col("business_id"), F.col("avg_rating"))
    return items(result, name, F.concat_ws("_", F.col("business_id"), F.col("label")), F.col("count"))


def result_items(results: dict[str, DataFrame]) -> DataFrame:
    """The results as key-value items of the stream result store."""
    return union_all({name: analysis_items(name, result) for name, result in results.items()})


class StreamReport:
    """What the job does with each micro-batch's changed totals, below ``out_dir``.

    With a ``store_factory``, items also go to the external store it opens.
    """

    def __init__(self, out_dir: str, k: int = 5, store_factory: Callable[[], ItemStore] | None = None):
        self.out = out_dir.rstrip("/")
        self.k = k
        self.store_factory = store_factory

    def process(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        start = time.time()
        changed = changed.persist()
        try:
            records = changed.where(F.col("analysis") == "records").agg(F.sum("count")).first()[0]
            if not records:
                return
            results = result_frames(changed, self.k)
            for name, result in results.items():
                result.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{self.out}/{name}/batch_{batch_id}")
                # Each analysis alone: in a union of them, Spark would compute the changed totals again instead of reading the cached ones.
                puts = analysis_items(name, result)
                puts.drop("analysis_type").write.mode("overwrite").parquet(f"{self.out}/store/batch={batch_id}/analysis_type={name}")
                if self.store_factory:
                    put_items(puts, self.store_factory)
            latency = time.time() - start
            spark.createDataFrame(
                [(f"Batch {batch_id} Total", batch_id, records, latency, records / latency)],
                "task string, batch_id long, processed_count long, latency_s double, throughput double",
            ).write.mode("overwrite").parquet(f"{self.out}/run_log/batch={batch_id}")
        finally:
            changed.unpersist()


def run_stream_report(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    k: int = 5,
    available_now: bool = True,
    processing_time: str | None = None,
    store_factory: Callable[[], ItemStore] | None = None,
) -> StreamingQuery:
    """Start the streaming job over a streaming DataFrame of raw records."""
    job = StreamReport(out_dir, k, store_factory)
    writer = (
        totals(records)
        .writeStream.foreachBatch(job.process)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("update")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_quarantine(records: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append undecodable records, with the reason, to a Parquet folder exactly once."""
    return (
        decode.quarantine(decode.classify_records(records))
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_store_items(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stream result store: for every item, the value of its latest batch."""
    try:
        puts = spark.read.schema(STORE_SCHEMA).parquet(f"{out_dir.rstrip('/')}/store")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        puts = spark.createDataFrame([], STORE_SCHEMA)
    return puts.groupBy("analysis_type", "key").agg(
        F.max_by("value", "batch").alias("value"), F.max("batch").alias("batch_id")
    )


def current_report(spark: SparkSession, out_dir: str, k: int = 5) -> DataFrame:
    """The job's current results as (analysis_type, key, value) rows.

    Token counts only grow.  A pair among the ``k`` largest now was therefore
    among the ``k`` largest changed pairs of the batch that last changed it,
    so the store holds it at its present count.
    """
    stored = current_store_items(spark, out_dir).select("analysis_type", "key", "value")
    trending = F.col("analysis_type") == "trending_keywords"
    # Keys start with the window in fixed-width text, so they sort as (window, keyword).
    top = stored.where(trending).orderBy(F.col("value").cast("long").desc(), "key").limit(k)
    return stored.where(~trending).unionByName(top)


def window_ratings_with_watermark(decoded: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Mean rating per business and 5-minute window of review time.

    The watermark trails the largest review time seen by ``delay``.  A window
    is emitted once the watermark passes its end, and records for windows that
    ended before the watermark of the previous micro-batch are dropped, so
    state stays bounded on an endless stream.
    """
    return (
        decoded.where(has_business(F.col("business_id")) & F.col("event_ts").isNotNull())
        .withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", analyses.WINDOW).alias("w"), "business_id")
        .agg(F.avg("stars").alias("avg_rating"), F.count(F.lit(1)).alias("reviews"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "business_id",
            "avg_rating",
            "reviews",
        )
    )


def run_window_ratings(
    records: DataFrame, out_dir: str, checkpoint_dir: str, delay: str = "10 minutes"
) -> StreamingQuery:
    """Append finished windows to a Parquet folder (exactly once via the file sink)."""
    decoded = decode.decoded_reviews(decode.classify_records(records))
    return (
        window_ratings_with_watermark(decoded, delay)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
