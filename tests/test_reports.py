"""Batch and raw-line reports: DuckDB statements, and the batch job's sinks."""

import json
import os

from critiq.plans import reports
from critiq.sources.tables import read_review_json
from critiq.plans.reports_sql import BATCH_REVIEW_REPORT_WITHOUT_SENTIMENT_SQL, REPORT_QUERY_SQL

from .compare import rows_of_duck, same_rows
from .conftest import duck_for


def _as_numbers(rows):
    out = []
    for t, k, v in rows:
        out.append((t, k, None if v is None else float(v)))
    return out


def test_raw_line_report_matches_sql(spark, data_dir):
    got = [tuple(r) for r in reports.raw_line_review_report(spark, data_dir).collect()]
    want = rows_of_duck(duck_for(data_dir), REPORT_QUERY_SQL["raw_line_review_report"])
    same_rows(_as_numbers(got), _as_numbers(want))


def test_batch_report_matches_sql_apart_from_scores(spark, data_dir):
    got = [tuple(r) for r in reports.batch_review_report(spark, data_dir).collect()]
    scores = [r for r in got if r[0] == "sentiment"]
    assert all(-1.0 <= float(v) <= 1.0 for _, _, v in scores)
    rest = [r for r in got if r[0] != "sentiment"] + [(t, k, None) for t, k, _ in scores]
    want = rows_of_duck(duck_for(data_dir), BATCH_REVIEW_REPORT_WITHOUT_SENTIMENT_SQL)
    same_rows(_as_numbers(rest), _as_numbers(want))


def test_batch_job_writes_folders_store_and_log(spark, scratch):
    # Made-up reviews for the test.
    rows = [
        {"review_id": "r1", "business_id": "b1", "stars": 5, "text": "Great food, great staff!", "date": "2018-07-07 22:09:59"},
        {"review_id": "r2", "business_id": "b1", "stars": 2, "text": "Good food but slow", "date": "2018-07-07 22:10:00"},
        {"review_id": "r3", "business_id": "b_2", "stars": 4, "text": "bad", "date": "junk"},
    ]
    src = os.path.join(scratch, "reviews.json")
    with open(src, "w") as f:
        f.write("\n".join(json.dumps(r) for r in rows) + "\n")
    lexicon = spark.createDataFrame([("great", 3.1), ("bad", -2.5)], "token string, mean_valence double")
    out = os.path.join(scratch, "out")
    log = reports.run_batch_report(read_review_json(spark, src), lexicon, out, run_id=1)
    assert {r.analysis_type for r in log.collect()} == {"avg_rating", "sentiment", "keywords", "temporal_trends", "MapReduce Total"}
    for name in ("avg_rating", "sentiment", "keywords", "temporal_trends"):
        assert os.path.isdir(os.path.join(out, name))
    store = spark.read.parquet(out + "/store").where("run_id = 1").collect()
    items = {(r.analysis_type, r.key): r.value for r in store}
    assert items[("avg_rating", "b1")] == "3.5"
    assert items[("temporal_trends", "b1_2018")] == "3.5"
    assert ("temporal_trends", "b_2_None") not in items
