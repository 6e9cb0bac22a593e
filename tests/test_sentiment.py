"""Lexicon sentiment: hand-worked scores, ranges and lexicon hit counts."""

import pytest

from critiq.operators import sentiment
from critiq.plans import sentiment as plans
from critiq.plans.sentiment_sql import SENTIMENT_QUERY_SQL

from .compare import rows_of_duck, rows_of_spark, same_rows
from .conftest import duck_for


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame([("good", 2.0), ("bad", -2.5)], "token string, mean_valence double")


def scores(spark, lexicon, texts):
    rows = [(str(i), "b", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "review_id string, business_id string, text string")
    return {r.review_id: r.sentiment for r in sentiment.review_scores(df, lexicon).collect()}


def test_hand_worked_scores(spark, lexicon):
    got = scores(spark, lexicon, ["good", "not good", "table", None, ""])
    assert got == {"0": 0.4588, "1": -0.357, "2": 0.0, "3": 0.0, "4": 0.0}


def test_rules_move_scores_the_right_way(spark, lexicon):
    got = scores(spark, lexicon, ["good", "very good", "slightly good", "good!!", "GOOD food", "bad but good"])
    assert got["1"] > got["0"] > got["2"] > 0
    assert got["3"] > got["0"]
    assert got["4"] > got["0"]
    assert got["5"] > 0


def test_scores_lie_in_range(spark, data_dir):
    for r in plans.review_sentiment_scores(spark, data_dir).collect():
        assert -1.0 <= r.sentiment <= 1.0
    for r in plans.business_avg_sentiment(spark, data_dir).collect():
        assert -1.0 <= r.avg_sentiment <= 1.0


def test_one_score_per_review_row(spark, data_dir):
    from critiq.sources.tables import read_reviews

    assert plans.review_sentiment_scores(spark, data_dir).count() == read_reviews(spark, data_dir).count()


def test_lexicon_hits_match_sql(spark, data_dir):
    got = rows_of_spark(plans.lexicon_token_hits(spark, data_dir))
    want = rows_of_duck(duck_for(data_dir), SENTIMENT_QUERY_SQL["lexicon_token_hits"])
    same_rows(got, want)
