"""Valid review lines pass whatever their length, depth or key order."""

import json

import pytest
from pyspark.sql import functions as F

from critiq.schema import STREAM_RECORD_SCHEMA
from critiq.sources.ingest import classify_lines
from critiq.streaming import decode, publish


def test_unusual_valid_lines(spark):
    deep = '{"review_id":"b","other":' + '{"a":' * 1100 + "1" + "}" * 1101
    lines = {
        1: json.dumps({"review_id": "a", "text": "LONG"}),
        2: deep,
        3: '{"review_id":"c","other":' + "1" * 1200 + "}",
        4: '{"review_id":"a","review_id":"d"}',
        5: '{"review_id":"e"} {}',
    }
    table = spark.createDataFrame(list(lines.items()), "line_id long, line string")
    table = table.withColumn("line", F.expr("replace(line, 'LONG', repeat('x', 21 << 20))"))
    found = classify_lines(table).select("line_id", "status", "review_id", F.length("text").alias("n"))
    assert {r.line_id: (r.status, r.review_id, r.n) for r in found.collect()} == {
        1: ("valid", "a", 21 << 20),
        2: ("valid", "b", None),
        3: ("valid", "c", None),
        4: ("valid", "d", None),
        5: ("invalid", None, None),
    }


@pytest.mark.parametrize("text", ["{'stars': 4}", '{"stars": NaN}', '{"stars": -INF}', '{"extra": [Infinity]}', '\f{"stars": 4}', '{"stars": 4}\v', "\f"])
def test_text_that_is_not_json_is_rejected_everywhere(spark, text):
    lines = spark.createDataFrame([(1, "a", text)], "line_id long, source_file string, line string")
    assert classify_lines(lines).first()["reason"] == "not_json"
    assert publish.frame_lines(lines).first()["status"] == "invalid"
    record = spark.createDataFrame([("1", "s", "k", None, text.encode())], STREAM_RECORD_SCHEMA)
    assert decode.classify_records(record).first()["reason"] == "not_json"


def test_outer_spaces_tabs_and_line_ends_are_ignored(spark):
    lines = spark.createDataFrame([(1, "a", ' \t{"stars": 4} \t\r'), (2, "a", " \t\r")], "line_id long, source_file string, line string")
    assert [r.status for r in classify_lines(lines).orderBy("line_id").collect()] == ["valid", "blank"]
