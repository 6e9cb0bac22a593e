"""The results of each micro-batch alone, without totals of earlier ones.

Where ``critiq.streaming.report`` keeps results over the whole stream, this job
reports what a batch of records says by itself: its trending keywords, the mean
ratings of its businesses and its label counts. It holds no state, so a replayed
batch gives the same results and replaces its own folders.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from critiq.operators.results import CSV_WRITE_OPTIONS
from critiq.operators.runlog import throughput
from critiq.streaming import analyses, decode, report

RESULT_SCHEMA = "analysis_type string, key string, value double, batch_id long"


def arrival_day(records: DataFrame, first: str) -> int:
    """The number of days from the UTC date ``first`` to the records' earliest arrival."""
    day = F.floor(F.unix_seconds(F.min("arrival_ts")) / 86_400)
    return records.select((day - F.datediff(F.lit(first), F.lit("1970-01-01"))).alias("day")).first()["day"]


class BatchReport:
    """Reports each micro-batch below ``out_dir``, numbered by ``number`` or else as Spark does.

    Layout: ``<analysis>/batch_<n>`` as CSV, and ``results``, ``quarantine`` and
    ``run_log`` with a folder ``batch_id=<n>`` each.
    """

    def __init__(self, out_dir: str, k: int = 5, number: Callable[[DataFrame], int] | None = None):
        self.out, self.k, self.number = out_dir.rstrip("/"), k, number

    def process(self, records: DataFrame, batch_id: int) -> None:
        start = time.time()
        classified = decode.classify_records(records).persist()
        try:
            counted = classified.count()
            if not counted:
                return
            batch_id = self.number(classified) if self.number else batch_id
            decoded = decode.decoded_reviews(classified)
            results = {
                "trending_keywords": analyses.trending_keywords(decoded, self.k),
                "realtime_ratings": analyses.realtime_ratings(decoded),
                "sentiment_counts": analyses.sentiment_counts(decoded),
            }
            for name, result in results.items():
                result.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{self.out}/{name}/batch_{batch_id}")
            items = report.result_items(results).withColumn("value", F.col("value").cast("double"))
            self._write(items, "results", batch_id)
            self._write(decode.quarantine(classified), "quarantine", batch_id)
            log = records.sparkSession.createDataFrame([(counted, time.time() - start)], "processed_count long, latency_s double")
            rate = throughput(F.col("processed_count"), F.col("latency_s")).alias("throughput")
            self._write(log.select("*", rate), "run_log", batch_id)
        finally:
            classified.unpersist()

    def _write(self, table: DataFrame, name: str, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(f"{self.out}/{name}/batch_id={batch_id}")


def run_batch_reports(records: DataFrame, job: BatchReport, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the job over a streaming DataFrame of raw records."""
    writer = records.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_batch_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The results of every batch as (batch_id, analysis_type, key, value)."""
    results = spark.read.schema(RESULT_SCHEMA).parquet(f"{out_dir.rstrip('/')}/results")
    return results.select("batch_id", "analysis_type", "key", "value")
