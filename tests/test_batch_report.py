"""Reports of single micro-batches: nothing carries over, and a replay replaces its folders."""

import json
import os

from pyspark.sql import functions as F

from critiq.schema import STREAM_RECORD_SCHEMA
from critiq.streaming import batch_report, decode

from .compare import rows_of_spark


def _records(spark, first, texts):
    """Made-up records that arrive on one day, numbered from ``first``."""
    data = [t if isinstance(t, bytes) else json.dumps({"business_id": "b", "stars": s, "text": t, "date": "2024-01-01"}).encode() for s, t in texts]
    rows = [(str(first + i), "s", "b", first, d) for i, d in enumerate(data)]
    table = spark.createDataFrame(rows, "sequence_number string, shard_id string, partition_key string, day long, data binary")
    return table.select(*[F.timestamp_seconds(F.col("day") * 86_400).alias(f.name) if f.name == "arrival_ts" else f.name for f in STREAM_RECORD_SCHEMA])


def test_batches_stand_alone_and_replays_replace(spark, scratch):
    _records(spark, 10, [(5.0, "good food"), (None, "good"), (1.0, b"{")]).write.parquet(f"{scratch}/in/0")
    job = batch_report.BatchReport(f"{scratch}/out", k=1, number=lambda batch: batch_report.arrival_day(batch, "1970-01-11"))

    def run():
        stream = decode.read_record_stream(spark, f"{scratch}/in/*")
        batch_report.run_batch_reports(stream, job, f"{scratch}/ck").awaitTermination()
        return sorted(rows_of_spark(batch_report.read_batch_results(spark, f"{scratch}/out")))

    first = [
        (0, "realtime_ratings", "b", 5.0), (0, "sentiment_counts", "b_good", 2.0),
        (0, "trending_keywords", "2024-01-01 00:00:00_good", 2.0),
    ]
    assert run() == first
    _records(spark, 13, [(1.0, "bad")]).write.parquet(f"{scratch}/in/1")
    second = [
        (3, "realtime_ratings", "b", 1.0), (3, "sentiment_counts", "b_bad", 1.0),
        (3, "trending_keywords", "2024-01-01 00:00:00_bad", 1.0),
    ]
    assert run() == first + second
    for name in ("1", ".1.crc"):  # without the mark of its commit, the batch is replayed
        os.remove(f"{scratch}/ck/commits/{name}")
    assert run() == first + second
    log = spark.read.parquet(f"{scratch}/out/run_log").orderBy("batch_id").collect()
    assert [(r.batch_id, r.processed_count) for r in log] == [(0, 3), (3, 1)]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == ["not_json"]
    assert sorted(os.listdir(f"{scratch}/out/trending_keywords")) == ["batch_0", "batch_3"]
