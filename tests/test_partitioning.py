"""Results do not depend on how the input is cut into partitions."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from critiq.operators import keywords, ratings, sentiment
from critiq.sources.tables import read_reviews, read_table

from .compare import rows_of_spark, same_rows


@pytest.fixture(scope="module")
def base(spark, request):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return read_reviews(spark, d).cache(), read_table(spark, d, "sentiment_lexicon")


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=13))
def test_repartitioned_input_gives_same_results(spark, base, n):
    reviews, lexicon = base
    cut = reviews.repartition(n)
    for op in (ratings.avg_rating_by_business, ratings.rating_by_business_year, keywords.keyword_counts):
        same_rows(rows_of_spark(op(cut)), rows_of_spark(op(reviews)))
    same_rows(rows_of_spark(sentiment.review_scores(cut, lexicon)), rows_of_spark(sentiment.review_scores(reviews, lexicon)))
