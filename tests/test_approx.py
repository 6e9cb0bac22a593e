"""Approximate queries stay within their error bounds of the exact answers."""

from critiq.plans import reviews, stream
from critiq.plans.reviews_sql import _KEYWORDS

from .conftest import duck_for


def test_distinct_businesses(spark, data_dir):
    got = reviews.approx_distinct_businesses(spark, data_dir).first()
    exact = reviews.distinct_business_count(spark, data_dir).first()
    assert got.reviews == exact.reviews
    assert abs(got.businesses - exact.businesses) <= 0.05 * exact.businesses


def test_distinct_users_by_business(spark, data_dir):
    con = duck_for(data_dir)
    exact = {r[0]: (r[1], r[2]) for r in con.sql(
        "SELECT business_id, count(DISTINCT user_id), count(*) FROM business_reviews "
        "WHERE business_id IS NOT NULL AND business_id <> '' GROUP BY 1").fetchall()}
    got = {r.business_id: (r.users, r.reviews) for r in reviews.approx_distinct_users_by_business(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for b, (users, n) in exact.items():
        assert got[b][1] == n
        assert abs(got[b][0] - users) <= max(1, 0.05 * users)


def test_median_rank_error(spark, data_dir):
    con = duck_for(data_dir)
    stars = {}
    for b, s in con.sql("SELECT business_id, stars FROM business_reviews WHERE business_id IS NOT NULL "
                        "AND business_id <> ''").fetchall():
        stars.setdefault(b, [])
        if s is not None:
            stars[b].append(s)
    for r in reviews.approx_median_rating_by_business(spark, data_dir).collect():
        vals = stars[r.business_id]
        assert r.rated == len(vals)
        if not vals:
            assert r.median_stars is None
            continue
        assert r.median_stars in vals
        n = len(vals)
        assert sum(v <= r.median_stars for v in vals) >= 0.49 * n
        assert sum(v >= r.median_stars for v in vals) >= 0.49 * n


def test_vocabulary_and_top_keywords(spark, data_dir):
    con = duck_for(data_dir)
    counts = dict(con.sql(f"WITH {_KEYWORDS} SELECT keyword, count(*) FROM (SELECT unnest(keywords) AS keyword FROM kw) GROUP BY 1").fetchall())
    total = sum(counts.values())
    v = reviews.approx_keyword_vocabulary(spark, data_dir).first()
    assert v.occurrences == total
    assert abs(v.keywords - len(counts)) <= 0.05 * len(counts)
    top = reviews.approx_top_keywords(spark, data_dir).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1)) and len(top) == min(10, len(counts))
    for r in top:
        assert abs(r["count"] - counts[r.keyword]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    reported = {r.keyword for r in top}
    for k, c in counts.items():
        if c > kth + 0.002 * total:
            assert k in reported
    order = [(-r["count"], r.keyword) for r in top]
    assert order == sorted(order)


def test_stream_users_by_window_records_exact(spark, data_dir):
    rows = stream.stream_approx_distinct_users_by_window(spark, data_dir).collect()
    decoded = stream.stream_decoded_reviews(spark, data_dir).where("event_ts IS NOT NULL").count()
    assert sum(r.records for r in rows) == decoded
