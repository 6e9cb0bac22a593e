"""Run-log queries against their DuckDB statements and hand-worked cases."""

import pytest

from critiq.operators import runlog
from critiq.plans import runlog as plans
from critiq.plans.runlog_sql import RUNLOG_QUERY_SQL

from .compare import rows_of_duck, rows_of_spark, same_rows
from .conftest import duck_for


@pytest.mark.parametrize("name", sorted(RUNLOG_QUERY_SQL))
def test_matches_sql(spark, data_dir, name):
    got = rows_of_spark(getattr(plans, name)(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), RUNLOG_QUERY_SQL[name])
    same_rows(got, want)


def test_throughput_cases(spark):
    df = spark.createDataFrame(
        [(1, 1, "t", 100, 4.0), (2, 1, "t", 100, 0.0), (3, 1, "t", 100, -0.1), (4, 1, "t", None, 4.0)],
        "log_id long, run_id long, task string, processed_count long, latency_s double",
    )
    got = {r.log_id: r.throughput for r in runlog.run_throughput(df).collect()}
    assert got == {1: 25.0, 2: 0.0, 3: 0.0, 4: None}
