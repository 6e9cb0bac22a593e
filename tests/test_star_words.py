"""Words learned from stars, against plain versions with exact fractions."""

from collections import Counter
from fractions import Fraction

import pytest

from critiq.operators.keywords import keyword_lift_by_stars, rating_lexicon, review_keywords
from critiq.plans import sentiment
from critiq.sources.lexicons import read_lexicon
from critiq.sources.tables import read_reviews
from pyspark.sql import functions as F


def _rows(reviews):
    """(stars, set of keywords) of every review row."""
    numbered = reviews.select(F.monotonically_increasing_id().alias("review_id"), "business_id", "stars", "text").cache()
    words = {}
    for r in review_keywords(numbered).select("review_id", "keyword").collect():
        words.setdefault(r.review_id, set()).add(r.keyword)
    return [(r.stars, words.get(r.review_id, set())) for r in numbered.select("review_id", "stars").collect()]


def test_lift_equals_exact_fractions(spark, data_dir):
    reviews = read_reviews(spark, data_dir)
    rows = [(s, words) for s, words in _rows(reviews) if s in (1, 2, 3, 4, 5)]
    overall, wanted = Counter(w for _, words in rows for w in words), []
    for stars in sorted({s for s, _ in rows}):
        mine = [words for s, words in rows if s == stars]
        counts = Counter(w for words in mine for w in words)
        gain = {w: Fraction(n, len(mine)) - Fraction(overall[w], len(rows)) for w, n in counts.items()}
        best = sorted((w for w in gain if gain[w] > 0), key=lambda w: (-gain[w], w))[:10]
        wanted += [(stars, rank, w, counts[w], counts[w] / len(mine), overall[w] / len(rows)) for rank, w in enumerate(best, 1)]
    found = sorted(map(tuple, keyword_lift_by_stars(reviews).collect()))
    assert [row[:4] for row in found] == [row[:4] for row in wanted]
    for row, want in zip(found, wanted):
        assert row[4:] == pytest.approx((*want[4:], want[4] / want[5]))
    assert keyword_lift_by_stars(reviews.where("stars > 9")).collect() == []


def test_lexicon_equals_plain_means_and_scores_sentiment(spark, data_dir, scratch):
    reviews = read_reviews(spark, data_dir)
    rows = [(s, words) for s, words in _rows(reviews) if s is not None and 1 <= s <= 5]
    mean, counts, sums = sum(s for s, _ in rows) / len(rows), Counter(), Counter()
    for stars, words in rows:
        counts.update(words)
        sums.update({w: stars for w in words})
    wanted = {w: (n, pytest.approx(sums[w] / n - mean, abs=1e-9)) for w, n in counts.items() if n >= 10}
    path = f"{scratch}/valence.tsv"
    learned = sentiment.rating_lexicon(spark, data_dir, path)
    assert {r.token: (r.reviews, r.mean_valence) for r in learned.collect()} == wanted
    assert {r.token: r.mean_valence for r in read_lexicon(spark, path).collect()} == {w: v for w, (_, v) in wanted.items()}
    scores = sentiment.review_sentiment_scores(spark, data_dir, lexicon_file=path)
    assert scores.join(reviews.select("review_id", "stars").distinct(), "review_id").agg(F.corr("sentiment", "stars")).first()[0] > 0.2


def test_lexicon_files_keep_emoticons(spark, scratch):
    with open(f"{scratch}/lexicon.txt", "w") as f:
        f.write("good\t1.9\t0.5\t[1, 2]\n\":'(\t-2.2\nheader\tvalence\n\n")
    assert sorted(map(tuple, read_lexicon(spark, f"{scratch}/lexicon.txt").collect())) == [("\":'(", -2.2), ("good", 1.9)]
    assert rating_lexicon(spark.createDataFrame([], "stars double, text string")).collect() == []
