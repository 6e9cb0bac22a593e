"""Streaming jobs run to completion over the record table, returning their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.operators.ratings import avg_rating_by_business
from critiq.session import job_dir
from critiq.sources.tables import read_reviews, table_path
from critiq.streaming import alerts, decode, report

#: A micro-batch has costs of its own, so it takes many files when they are small.
BATCH_BYTES = 256 << 20


def stream_review_report(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Run the streaming job over ``review_stream`` and return its final items."""
    root = job_dir(spark, "stream-report")
    records = decode.read_record_stream(spark, table_path(data_dir, "review_stream"), max_bytes_per_trigger=BATCH_BYTES)
    jobs = [
        report.run_stream_report(records, f"{root}/out", f"{root}/checkpoint", k),
        report.run_quarantine(records, f"{root}/quarantine", f"{root}/quarantine-checkpoint"),
    ]
    for job in jobs:
        job.awaitTermination()
    return report.current_report(spark, f"{root}/out", k)


def stream_rating_alerts(spark: SparkSession, data_dir: str, n: int = 5, drop: float = 1.0) -> DataFrame:
    """Watch ``review_stream`` for businesses whose latest ``n`` ratings fall ``drop`` stars below their past average.

    The averages of ``business_reviews`` are computed once and kept as a table, which every micro-batch joins.
    """
    root = job_dir(spark, "rating-alerts")
    avg_rating_by_business(read_reviews(spark, data_dir)).write.parquet(f"{root}/past")
    records = decode.read_record_stream(spark, table_path(data_dir, "review_stream"), max_bytes_per_trigger=BATCH_BYTES)
    past = spark.read.parquet(f"{root}/past")
    alerts.run_rating_alerts(records, past, f"{root}/alerts", f"{root}/checkpoint", n, drop).awaitTermination()
    return alerts.current_alerts(spark, f"{root}/alerts")
