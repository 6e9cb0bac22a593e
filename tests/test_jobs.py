"""Sinks of the raw-line job and the command-line runner."""

import glob
import json
import os

from critiq.__main__ import main
from critiq.operators.results import CSV_READ_OPTIONS
from critiq.plans import reports
from critiq.sources import ingest
from critiq.sources.tables import read_table


def test_raw_line_job_writes_its_sinks(spark, data_dir, scratch):
    lines = read_table(spark, data_dir, "review_lines")
    log = reports.run_raw_line_report(spark, lines, scratch + "/out")
    counts = ingest.ingest_counts(ingest.classify_lines(lines)).first()
    assert spark.read.parquet(scratch + "/out/skipped_lines").count() == counts["invalid"]
    for name in ("avg_rating", "keywords", "temporal_trends", "ingest"):
        parts = glob.glob(f"{scratch}/out/{name}/part-*")
        assert len(parts) == 1
        assert open(parts[0]).readline().strip() == "analysis_type,key,value"
    ingest_rows = spark.read.options(**CSV_READ_OPTIONS).csv(scratch + "/out/ingest").collect()
    assert {r.key: int(r.value) for r in ingest_rows} == {"valid_records": counts["valid"], "invalid_records": counts["invalid"]}
    text = "".join(open(p).read() for p in glob.glob(scratch + "/out/run_log/part-*"))
    written = json.loads(text)
    assert written == log and [e["analysis_type"] for e in written][-1] == "Total"
    assert all(e["processed_count"] == counts["valid"] for e in written)


def test_command_line_runner_writes_parquet(spark, scratch):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["reviews.top_keywords", data, "--out", scratch + "/top"])
    rows = spark.read.parquet(scratch + "/top").collect()
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, 11))
