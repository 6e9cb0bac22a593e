"""The streaming job handles micro-batches without anything to count."""

import datetime
import json

import pytest

from critiq.functions.dates import utc_from_text, utc_text
from critiq.streaming.decode import read_record_stream
from critiq.streaming.report import current_report, run_quarantine, run_stream_report

SCHEMA = "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data binary"


def record(number, data):
    """A made-up stream record."""
    return str(number), "s", "k", datetime.datetime(2024, 11, 5), bytearray(data)


def review(**fields):
    return json.dumps({"business_id": "b", "stars": 4.0, "text": "great coffee", **fields}).encode()


DATED, UNDATED, BROKEN = review(date="2024-11-05 10:00:00"), review(), b"\xff{"


@pytest.mark.parametrize("order", [[UNDATED], [BROKEN], [DATED, UNDATED, BROKEN, DATED], [BROKEN, UNDATED, DATED]])
def test_batches_of_one_record(spark, scratch, order):
    for number, data in enumerate(order):
        spark.createDataFrame([record(number, data)], SCHEMA).coalesce(1).write.parquet(f"{scratch}/records/{number}")
    records = read_record_stream(spark, f"{scratch}/records/*", max_files_per_trigger=1)
    run_stream_report(records, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    run_quarantine(records, f"{scratch}/quarantine", f"{scratch}/quarantine-checkpoint").awaitTermination()
    found = {(r.analysis_type, r.key): r.value for r in current_report(spark, f"{scratch}/out").collect()}
    assert spark.read.schema(SCHEMA).parquet(f"{scratch}/quarantine").count() == order.count(BROKEN)
    log = spark.read.parquet(f"{scratch}/out/run_log").collect()
    assert sorted((r.batch_id, r.processed_count) for r in log) == [(n, 1) for n in range(len(order))]
    dated, decoded = order.count(DATED), len(order) - order.count(BROKEN)
    words = {k: v for k, v in found.items() if k[0] == "trending_keywords"}
    assert set(words.values()) == ({str(dated)} if dated else set())
    assert ("realtime_ratings", "b") in found or not decoded


def test_utc_text_ignores_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = "2024-03-10 02:30:00"
        row = spark.createDataFrame([(text,)], "t string").select(utc_text(utc_from_text("t")).alias("t"), utc_from_text("t").cast("long").alias("s")).first()
        assert row.t == text
        assert row.s == 1710037800
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
