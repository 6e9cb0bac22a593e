"""Physical plans keep the properties the jobs rely on at scale."""

import re

import pytest

from critiq.plans import lines, reports, reviews, runlog, sentiment, stream


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE = [
    reviews.avg_rating_by_business, reviews.rating_by_business_year, reviews.keyword_counts,
    reviews.top_keywords_by_business, reviews.keywords_by_label, reviews.review_field_audit,
    lines.raw_review_ingest, lines.line_validation_audit, stream.stream_decoded_reviews,
    stream.stream_trending_keywords, sentiment.business_avg_sentiment, reports.batch_review_report,
    runlog.run_summary,
]


@pytest.mark.parametrize("query", NATIVE, ids=lambda q: q.__name__)
def test_no_python_in_native_queries(spark, data_dir, query):
    plan = _plan(query(spark, data_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = reviews.avg_rating_by_business(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.replace(" ", "").split(",")) == {"business_id:string", "stars:double"} for s in schemas)


def test_lexicon_is_broadcast(spark, data_dir):
    assert "BroadcastHashJoin" in _plan(sentiment.business_avg_sentiment(spark, data_dir))
    assert "BroadcastHashJoin" in _plan(sentiment.lexicon_token_hits(spark, data_dir))


def test_top_k_per_group_limits_before_the_shuffle(spark, data_dir):
    for df in (reviews.top_keywords_by_business(spark, data_dir), stream.stream_trending_keywords_per_window(spark, data_dir)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan


def test_global_top_k_is_bounded(spark, data_dir):
    assert "TakeOrderedAndProject" in _plan(reviews.top_keywords(spark, data_dir))
    assert "TakeOrderedAndProject" in _plan(stream.stream_trending_keywords(spark, data_dir))


def test_no_cross_products(spark, data_dir):
    for q in NATIVE:
        plan = _plan(q(spark, data_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
