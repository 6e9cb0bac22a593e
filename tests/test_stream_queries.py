"""Whole-stream queries against their DuckDB statements."""

import pytest

from critiq.plans import stream
from critiq.plans.stream_sql import DECODED, STREAM_QUERY_SQL

from .compare import rows_of_duck, rows_of_spark, same_rows
from .conftest import duck_for


@pytest.mark.parametrize("name", sorted(STREAM_QUERY_SQL))
def test_matches_sql(spark, data_dir, name):
    got = rows_of_spark(getattr(stream, name)(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), STREAM_QUERY_SQL[name])
    same_rows(got, want)


def test_approx_users_within_bounds(spark, data_dir):
    got = {r.window_start: (r.records, r.users) for r in stream.stream_approx_distinct_users_by_window(spark, data_dir).collect()}
    sql = f"""WITH {DECODED}
      SELECT make_timestamp(CAST(floor(epoch_us(event_ts) / 300000000) * 300000000 AS BIGINT)) AS w,
             count(*), count(DISTINCT user_id) FROM decoded WHERE event_ts IS NOT NULL GROUP BY 1"""
    want = {r[0]: (r[1], r[2]) for r in duck_for(data_dir).sql(sql).fetchall()}
    assert set(got) == set(want)
    for w, (records, users) in want.items():
        assert got[w][0] == records
        assert abs(got[w][1] - users) <= max(1, 0.05 * users)
