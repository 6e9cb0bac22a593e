"""The streaming job: results accumulate, restarts and replays change nothing."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from critiq.session import shared_dir
from critiq.sources.tables import read_table
from critiq.streaming import analyses, decode, report

from critiq.plans import streaming_jobs
from critiq.plans.stream_sql import STREAM_JOB_SQL

from .compare import rows_of_duck, rows_of_spark, same_rows
from .conftest import duck_for


@pytest.fixture(scope="module")
def split_stream(spark, tmp_path_factory):
    """The sf0.01 record table cut into three files in arrival order."""
    src = str(tmp_path_factory.mktemp("records"))
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    records = read_table(spark, data, "review_stream")
    bounds = records.select(F.percentile_approx(F.unix_micros("arrival_ts"), [0.33, 0.66])).first()[0]
    cut = F.unix_micros("arrival_ts")
    parts = [cut <= bounds[0], (cut > bounds[0]) & (cut <= bounds[1]), cut > bounds[1]]
    for i, cond in enumerate(parts):
        records.where(cond).coalesce(1).write.parquet(f"{src}/part{i}")
    return src, records


def _expected(records, k=5):
    decoded = decode.decoded_reviews(decode.classify_records(records))
    return report.result_items(
        {
            "trending_keywords": analyses.trending_keywords(decoded, k),
            "realtime_ratings": analyses.realtime_ratings(decoded),
            "sentiment_counts": analyses.sentiment_counts(decoded),
        }
    )


def _run(spark, src, out, ck):
    stream = decode.read_record_stream(spark, src + "/*", max_files_per_trigger=1)
    q = report.run_stream_report(stream, out, ck)
    q.awaitTermination()
    return q


def test_final_result_equals_whole_stream(spark, split_stream, scratch):
    src, records = split_stream
    out, ck = scratch + "/out", scratch + "/ck"
    _run(spark, src, out, ck)
    got = rows_of_spark(report.current_report(spark, out))
    same_rows(got, rows_of_spark(_expected(records)))
    store = {(r.analysis_type, r.key): r.value for r in report.current_store_items(spark, out).collect()}
    for t, k, v in got:
        assert store[(t, k)] == v
    batches = {r.batch_id for r in spark.read.parquet(out + "/run_log").collect()}
    assert batches == {0, 1, 2}
    for name in report.ANALYSES:
        assert all(os.path.isdir(f"{out}/{name}/batch_{b}") for b in batches)

    # A restart on the same checkpoint processes nothing new.
    q = _run(spark, src, out, ck)
    assert q.lastProgress is None or q.lastProgress["numInputRows"] == 0
    same_rows(rows_of_spark(report.current_report(spark, out)), got)

    # Without the mark of its commit, the last micro-batch is replayed.
    for name in ("2", ".2.crc"):
        os.remove(f"{ck}/commits/{name}")
    _run(spark, src, out, ck)
    same_rows(rows_of_spark(report.current_report(spark, out)), got)
    log_rows = spark.read.parquet(out + "/run_log").count()
    assert log_rows == 3


def _parsed(rows):
    return [(t, k, None if v is None else float(v)) for t, k, v in rows]


def test_registered_job_matches_sql(spark, data_dir):
    got = rows_of_spark(streaming_jobs.stream_review_report(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), STREAM_JOB_SQL["stream_review_report"])
    same_rows(_parsed(got), _parsed(want))


def test_small_files_share_a_micro_batch(spark, split_stream, scratch):
    split_stream[1].repartition(3).write.parquet(f"{scratch}/review_stream.parquet")
    runs = lambda: set(glob.glob(f"{shared_dir(spark)}/stream-report-*"))
    before = runs()
    got = rows_of_spark(streaming_jobs.stream_review_report(spark, scratch))
    same_rows(_parsed(got), _parsed(rows_of_spark(_expected(split_stream[1]))))
    [run] = runs() - before
    assert spark.read.parquet(f"{run}/out/run_log").count() == 1
