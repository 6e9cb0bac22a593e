"""The producer: framing, request limits, retries and the delivery report."""

import json
import os

import pytest

from critiq.plans import publish as plans
from critiq.plans.publish_sql import PUBLISH_QUERY_SQL
from critiq.streaming import publish

from .compare import rows_of_duck, rows_of_spark, same_rows
from .conftest import duck_for


def test_report_matches_sql(spark, data_dir):
    got = rows_of_spark(plans.publish_review_stream(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), PUBLISH_QUERY_SQL["publish_review_stream"])
    same_rows([(a, b, c, bytes(d) if d is not None else None) for a, b, c, d in got],
              [(a, b, c, bytes(d) if d is not None else None) for a, b, c, d in want])


class LoggingSink:
    """Test sink: acknowledges records, logging each request's keys and line ids to a file."""

    def __init__(self, path, refuse=()):
        self.path, self.refuse = path, set(refuse)

    def put_records(self, records):
        with open(self.path, "a") as f:
            f.write(json.dumps([json.loads(d)["n"] for _, d in records]) + "\n")
        return [json.loads(d)["n"] not in self.refuse for _, d in records]


def _lines(spark, n, key="b1"):
    rows = [(i, json.dumps({"business_id": key, "n": i})) for i in range(n)]
    return spark.createDataFrame(rows, "line_id long, line string")


def test_requests_of_at_most_500(spark, scratch):
    log = os.path.join(scratch, "requests.jsonl")
    report = publish.publish_lines(_lines(spark, 1201), lambda: LoggingSink(log), partitions=1)
    assert report.where("status = 'sent'").count() == 1201
    requests = [json.loads(x) for x in open(log)]
    assert [len(r) for r in requests] == [500, 500, 201]
    assert sum(requests, []) == list(range(1201))


def test_job_sends_once_however_its_report_is_read(spark, scratch):
    log = os.path.join(scratch, "requests.jsonl")
    _lines(spark, 700).selectExpr("line_id", "'f' AS source_file", "line").write.parquet(f"{scratch}/review_lines.parquet")
    report = plans.publish_review_stream(spark, scratch, lambda: LoggingSink(log))
    assert len(report.limit(5).collect()) == 5
    assert report.where("status = 'sent'").count() == 700
    assert sorted(n for request in open(log) for n in json.loads(request)) == list(range(700))


def test_refused_record_retried_then_failed(spark, scratch):
    log = os.path.join(scratch, "requests.jsonl")
    pauses = []
    report = publish.publish_lines(
        _lines(spark, 3), lambda: LoggingSink(log, refuse={1}), partitions=1, sleep=pauses.append
    )
    status = {r.line_id: r.status for r in report.collect()}
    assert status == {0: "sent", 1: "failed", 2: "sent"}
    requests = [json.loads(x) for x in open(log)]
    assert requests == [[0, 1, 2], [1], [1], [1], [1]]


def test_pauses_grow_and_are_capped():
    pauses = []

    class Refuse:
        def put_records(self, records):
            return [False] * len(records)

    out = publish.send_with_retries(Refuse(), [(7, "k", b"x")], sleep=pauses.append, base_pause_s=4.0)
    assert out == {7: False}
    assert pauses == [8.0, 16.0, 30.0, 30.0]


def test_framing_limits_and_default_key(spark):
    exact = '{"text":"' + "a" * (1_048_576 - 11) + '"}'
    assert len(exact.encode()) == 1_048_576
    over = '{"text":"' + "a" * (1_048_576 - 10) + '"}'
    # Made-up lines for the test.
    rows = [(0, exact), (1, over), (2, '{"stars": 4}'), (3, '{"business_id": ""}'), (4, "  "), (5, "[1]"),
            (6, '{"business_id": 12}'), (7, ' {"business_id": "b_9"}\r')]
    framed = {r.line_id: (r.status, r.partition_key) for r in
              publish.frame_lines(spark.createDataFrame(rows, "line_id long, line string")).collect()}
    assert framed == {
        0: ("framed", "default_partition"), 1: ("oversized", None), 2: ("framed", "default_partition"),
        3: ("framed", "default_partition"), 5: ("invalid", None), 6: ("framed", "default_partition"),
        7: ("framed", "b_9"),
    }


class StoppingSink:
    """Notes what it gets in a file and breaks down at one made-up line, until told not to."""

    def __init__(self, path):
        self.path = path

    def put_records(self, records):
        if any(b"stop" in data for _, data in records) and not os.path.exists(f"{self.path}.mended"):
            os._exit(1)
        with open(self.path, "ab") as f:
            f.writelines(data + b"\n" for _, data in records)
        return [True] * len(records)


def test_a_stop_inside_a_file_resumes_after_the_last_reported_step(spark, scratch):
    rows = [(i, "f", "" if i == 7 else f'{{"n": {i}, "at": "{"stop" if i == 65 else "go"}"}}') for i in range(100)]
    spark.createDataFrame(rows, publish.LINE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/lines")
    path = f"{scratch}/sent"
    run = lambda: publish.run_resumable_publish(
        spark, f"{scratch}/lines", f"{scratch}/report", f"{scratch}/ck", lambda: StoppingSink(path), step_lines=10
    )
    with pytest.raises(Exception):
        run().awaitTermination()
    before = open(path).read().splitlines()
    assert 40 < len(before) < 70
    open(f"{path}.mended", "w").close()
    run().awaitTermination()
    after = open(path).read().splitlines()[len(before) :]
    assert len(before) + len(after) == 99 and set(before) | set(after) == {line for _, _, line in rows if line}
    report = publish.read_report(spark, f"{scratch}/report").collect()
    assert sorted(r.line_id for r in report) == [i for i in range(100) if i != 7] and {r.status for r in report} == {"sent"}
