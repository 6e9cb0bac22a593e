"""Rating alerts: the same for any split of the stream, after restarts and replays."""

import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from critiq.plans import streaming_jobs
from critiq.plans.stream_sql import STREAM_JOB_SQL
from critiq.schema import STREAM_RECORD_SCHEMA
from critiq.streaming import alerts, decode

from .compare import rows_of_duck, rows_of_spark, same_rows
from .conftest import duck_for


def test_matches_sql(spark, data_dir):
    got = rows_of_spark(streaming_jobs.stream_rating_alerts(spark, data_dir))
    same_rows(got, rows_of_duck(duck_for(data_dir), STREAM_JOB_SQL["stream_rating_alerts"]))


def test_low_begins_once_until_recovery():
    stars = np.array([5, 1, 1, 1, 5, 5, 5, 1, 1], float)
    found = alerts.low_starts(stars, past=4.0, n=2, drop=1.0)
    assert np.flatnonzero(~np.isnan(found)).tolist() == [1, 7] and found[1] == 3.0
    assert np.isnan(alerts.low_starts(stars[:1], 4.0, 2, 1.0)).all()


@pytest.fixture(scope="module")
def ratings(spark):
    """Made-up live ratings of three businesses; one has no past average."""
    pick = random.Random(8)
    rows = []
    for i in range(400):
        review = {"business_id": pick.choice("abc"), "stars": pick.choice([1, 1, 2, 5, None])}
        rows.append((str(i * 7), "s", "k", i // 3 * 1_000_000, json.dumps(review).encode()))
    table = spark.createDataFrame(rows, "sequence_number string, shard_id string, partition_key string, us long, data binary")
    return table.select(*[F.timestamp_micros("us").alias(f.name) if f.name == "arrival_ts" else f.name for f in STREAM_RECORD_SCHEMA])


def _run(spark, folder, root, **options):
    past = spark.createDataFrame([("a", 3.5), ("b", 3.0), ("c", None)], "business_id string, avg_rating double")
    records = decode.read_record_stream(spark, f"{folder}/*", max_files_per_trigger=1)
    alerts.run_rating_alerts(records, past, f"{root}/out", f"{root}/ck", **options).awaitTermination()
    return sorted(rows_of_spark(alerts.current_alerts(spark, f"{root}/out")))


def test_any_split_gives_the_same_alerts(spark, ratings, scratch):
    ratings.coalesce(1).write.parquet(f"{scratch}/whole/0")
    whole = _run(spark, f"{scratch}/whole", f"{scratch}/a")
    assert len(whole) > 5 and {row[1] for row in whole} == {"a", "b"}
    for part in range(4):
        mixed = F.pmod(F.xxhash64("sequence_number"), F.lit(4)) == part
        ratings.where(mixed).coalesce(1).write.parquet(f"{scratch}/split/{part}")
        if part == 1:
            _run(spark, f"{scratch}/split", f"{scratch}/b")
    assert _run(spark, f"{scratch}/split", f"{scratch}/b") == whole
    for name in ("3", ".3.crc"):  # without the mark of its commit, the last micro-batch is replayed
        os.remove(f"{scratch}/b/ck/commits/{name}")
    assert _run(spark, f"{scratch}/split", f"{scratch}/b") == whole


def test_state_is_bounded_and_later_ratings_are_reported(spark, ratings, scratch):
    ratings.coalesce(1).write.parquet(f"{scratch}/whole/0")
    whole = _run(spark, f"{scratch}/whole", f"{scratch}/a")
    second = F.unix_seconds("arrival_ts")
    parts = [(second < 100) & (second != 20), second >= 100, second == 20]
    for i, part in enumerate(parts):
        ratings.where(part).coalesce(1).write.parquet(f"{scratch}/days/{i}")
        _run(spark, f"{scratch}/days", f"{scratch}/b", reorder_days=30 / 86_400)
    late = spark.read.parquet(f"{scratch}/b/out").where("change = 'late'")
    assert 0 < late.count() <= 3
    after = [row for row in rows_of_spark(alerts.current_alerts(spark, f"{scratch}/b/out")) if row[2].minute * 60 + row[2].second > 40]
    assert sorted(after) == [row for row in whole if row[2].minute * 60 + row[2].second > 40]


def test_past_averages_do_not_pass_through_the_driver(spark, ratings, scratch, capsys):
    ratings.coalesce(1).write.parquet(f"{scratch}/whole/0")
    spark.createDataFrame([("a", 3.5), ("b", 3.0)], "business_id string, avg_rating double").write.parquet(f"{scratch}/past")
    records = decode.read_record_stream(spark, f"{scratch}/whole/*")
    query = alerts.run_rating_alerts(records, spark.read.parquet(f"{scratch}/past"), f"{scratch}/out", f"{scratch}/ck")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
