"""Review-table queries against their DuckDB statements, on clean and odd data."""

import pytest

from critiq.plans import reviews
from critiq.plans.reviews_sql import REVIEW_QUERY_SQL

from .compare import rows_of_duck, rows_of_spark, same_rows
from .conftest import duck_for


@pytest.mark.parametrize("name", sorted(REVIEW_QUERY_SQL))
def test_matches_sql(spark, data_dir, name):
    got = rows_of_spark(getattr(reviews, name)(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), REVIEW_QUERY_SQL[name])
    same_rows(got, want)
