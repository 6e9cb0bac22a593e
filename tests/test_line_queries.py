"""Raw-line queries against their DuckDB statements, and hand-made lines."""

import pytest
from pyspark.sql import functions as F

from critiq.plans import lines
from critiq.plans.lines_sql import LINE_QUERY_SQL
from critiq.sources import ingest

from .compare import rows_of_duck, rows_of_spark, same_rows
from .conftest import duck_for


@pytest.mark.parametrize("name", sorted(LINE_QUERY_SQL))
def test_matches_sql(spark, data_dir, name):
    got = rows_of_spark(getattr(lines, name)(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), LINE_QUERY_SQL[name])
    same_rows(got, want)


CASES = [
    ('{"review_id":"r1","stars":5,"useful":1,"text":"Gr\\u00e9at"}', "valid"),
    (' \t{"stars": 4.5, "extra": {"nested": [1, 2]}}\r', "valid"),
    ('{"stars":null,"text":null}', "valid"),
    ("", "blank"),
    ("   \t", "blank"),
    ('{"review_id":"r8","business_id":', "not_json"),
    ('{"a":1} trailing', "not_json"),
    ('{"a":1}]', "not_json"),
    ("[1, 2]", "not_object"),
    ('"just a string"', "not_object"),
    ("null", "not_object"),
    ('{"stars":"4"}', "bad_type"),
    ('{"useful":"3"}', "bad_type"),
    ('{"useful":3.0}', "bad_type"),
    ('{"text":12}', "bad_type"),
    ('{"business_id":{"id":"b1"}}', "bad_type"),
]


def test_line_classes(spark):
    df = spark.createDataFrame([(i, "f", s) for i, (s, _) in enumerate(CASES)], "line_id long, source_file string, line string")
    got = {r.line_id: (r.status if r.status != "invalid" else r.reason) for r in ingest.classify_lines(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_typed_fields_decoded(spark):
    df = spark.createDataFrame([(0, "f", CASES[0][0])], "line_id long, source_file string, line string")
    row = ingest.valid_records(ingest.classify_lines(df)).collect()[0]
    assert (row.review_id, row.stars, row.useful, row.text, row.date) == ("r1", 5.0, 1, "Gréat", None)


def test_oversized_is_by_trimmed_bytes(spark):
    body = '{"text":"' + "é" * 10 + '"}'
    exact = body + " " * 3
    df = spark.createDataFrame([(0, "f", exact)], "line_id long, source_file string, line string")
    out = ingest.classify_lines(df).select("oversized", F.col("status")).collect()[0]
    assert out.oversized is False and out.status == "valid"
