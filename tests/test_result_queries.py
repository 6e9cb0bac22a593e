"""Result-store queries against their DuckDB statements, and store laws."""

import datetime

import pytest

from critiq.operators import results
from critiq.plans import results as plans
from critiq.plans.results_sql import RESULT_QUERY_SQL
from critiq.sources.tables import read_table

from .compare import rows_of_duck, rows_of_spark, same_rows
from .conftest import duck_for


@pytest.mark.parametrize("name", sorted(RESULT_QUERY_SQL))
def test_matches_sql(spark, data_dir, name):
    got = rows_of_spark(getattr(plans, name)(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), RESULT_QUERY_SQL[name])
    same_rows(got, want)


def test_merge_in_rounds_equals_merge_at_once(spark, data_dir):
    writes = read_table(spark, data_dir, "result_writes")
    at_once = rows_of_spark(results.current_items(writes))
    early = writes.where("write_id % 3 = 0")
    late = writes.where("write_id % 3 <> 0")
    rounds = results.upsert(results.current_items(late), early)
    same_rows(rows_of_spark(rounds), at_once)


def test_older_write_changes_nothing(spark):
    t0 = datetime.datetime(2024, 1, 1)
    cur = spark.createDataFrame(
        [("s", "avg_rating", "b1", "4.0", t0, 5)],
        "store string, analysis_type string, key string, value string, written_at timestamp, write_id long",
    )
    older = spark.createDataFrame(
        [(9, 1, t0 - datetime.timedelta(days=1), "s", "avg_rating", "'b1", "1.0"),
         (1, 1, t0, "s", "avg_rating", "b1", "2.0")],
        "write_id long, run_id long, written_at timestamp, store string, analysis_type string, key string, value string",
    )
    out = results.upsert(cur, older).collect()
    assert [(r.key, r.value, r.write_id) for r in out] == [("b1", "4.0", 5)]


def test_export_round_trip_keeps_awkward_values(spark, scratch):
    rows = [
        ("s", "a", "k1", None), ("s", "a", "k2", ""), ("s", "a", "k3", 'say "hi", ok'),
        ("s", "a", "k4", "two\nlines"), ("s", "a", "k5", " pad "), ("s", "b", "'k6", "ünï ’"),
        ("s2", "a", "k7", "\\"),
    ]
    df = spark.createDataFrame(rows, "store string, analysis_type string, key string, value string")
    results.export_items(df, scratch + "/export")
    same_rows(rows_of_spark(results.read_export(spark, scratch + "/export")), rows)
