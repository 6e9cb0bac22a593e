"""The watermarked window query drops records that arrive too late."""

import datetime
import json

from critiq.streaming import decode, report

UTC = datetime.timezone.utc


def _records(spark, rows, start_seq):
    # Made-up stream records for the test: (review time, stars) pairs.
    out = []
    for i, (when, stars) in enumerate(rows):
        data = json.dumps({"review_id": f"r{start_seq + i}", "business_id": "b1", "stars": stars, "date": when})
        out.append((str(start_seq + i), "shard-0", "b1", datetime.datetime(2024, 11, 4, 13, 0, tzinfo=UTC), data.encode()))
    return spark.createDataFrame(out, "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data binary")


def test_late_record_is_dropped(spark, scratch):
    src = scratch + "/records"
    _records(spark, [("2024-11-04 12:00:10", 5.0), ("2024-11-04 12:40:00", 4.0)], 0).coalesce(1).write.parquet(src + "/b0")
    _records(spark, [("2024-11-04 12:41:00", 2.0)], 2).coalesce(1).write.parquet(src + "/b1")
    # Late rows are filtered with the watermark of the batch before (12:30 here):
    # a review of 12:01 is dropped.
    _records(spark, [("2024-11-04 12:01:00", 1.0)], 3).coalesce(1).write.parquet(src + "/b2")
    # Moves the watermark past the 12:40 window so that it is emitted.
    _records(spark, [("2024-11-04 13:30:00", 3.0)], 4).coalesce(1).write.parquet(src + "/b3")
    stream = decode.read_record_stream(spark, src + "/*", max_files_per_trigger=1)
    q = report.run_window_ratings(stream, scratch + "/out", scratch + "/ck", delay="10 minutes")
    q.awaitTermination()
    got = {(r.window_start.strftime("%H:%M"), r.avg_rating, r.reviews) for r in spark.read.parquet(scratch + "/out").collect()}
    dropped = sum(p["stateOperators"][0]["numRowsDroppedByWatermark"] for p in q.recentProgress if p["stateOperators"])
    assert dropped == 1
    assert ("12:00", 5.0, 1) in got
    assert ("12:40", 3.0, 2) in got
