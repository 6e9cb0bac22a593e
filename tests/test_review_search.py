"""Searching the review index, against a plain version of the same ranking."""

import math
from collections import Counter

import pytest

from critiq.functions.text import with_word_counts
from critiq.operators.keywords import review_keywords
from critiq.operators.search import search, write_index
from critiq.plans.reviews import SAMPLE_PHRASES, review_search
from critiq.sources.tables import read_reviews


def test_ranks_as_plain_version(spark, data_dir):
    reviews = read_reviews(spark, data_dir).dropDuplicates(["review_id"]).cache()
    documents = {}
    for row in review_keywords(reviews).collect():
        documents.setdefault(row.review_id, Counter())[row.keyword] += 1
    mean = sum(d.total() for d in documents.values()) / len(documents)
    wanted = {}
    for phrase in SAMPLE_PHRASES:
        scores = Counter()
        for word in set(phrase.split()):
            having = {i: d for i, d in documents.items() if word in d}
            rarity = math.log(1 + (len(documents) - len(having) + 0.5) / (len(having) + 0.5))
            for i, d in having.items():
                scores[i] += rarity * 2.2 * d[word] / (d[word] + 1.2 * (0.25 + 0.75 * d.total() / mean))
        best = sorted(scores, key=lambda i: (-round(scores[i], 6), i))[:10]
        wanted |= {(phrase, rank): (i, pytest.approx(scores[i], abs=2e-6)) for rank, i in enumerate(best, 1)}
    assert {(r.phrase, r.rank): (r.review_id, r.score) for r in review_search(spark, data_dir).collect()} == wanted


def test_further_phrases_from_the_index(spark, scratch):
    # Made-up reviews.
    rows = [("a", "b1", 4.0, "Cold pizza, cold"), ("a", "b1", 4.0, "Cold pizza, cold"), ("b", None, None, "pizza"), ("c", "b2", 1.0, "the"), ("d", "b2", 1.0, None)]
    write_index(spark.createDataFrame(rows, "review_id string, business_id string, stars double, text string"), f"{scratch}/index")
    find = lambda *phrases: [r[:4] for r in search(spark, f"{scratch}/index", phrases).orderBy("phrase", "rank").collect()]
    assert find("PIZZA cold", "the", "", "absent") == [("PIZZA cold", 1, "a", "b1"), ("PIZZA cold", 2, "b", None)]
    assert find("cold pizza", "cold pizza") == [("cold pizza", 1, "a", "b1"), ("cold pizza", 2, "b", None)]
    assert find() == []


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "review_id string, business_id string, stars double, text string")
    write_index(empty, f"{scratch}/index")
    assert search(spark, f"{scratch}/index", ["pizza"]).collect() == []


def test_words_are_counted_within_their_row(spark, capsys):
    rows = [(1, ["b", "a", "b"]), (2, []), (3, ["c"]), (3, ["c", "é", "c", "c"])]
    counted = with_word_counts(spark.createDataFrame(rows, "id int, words array<string>"), "words")
    assert [(r.words, r.counts) for r in counted.collect()] == [(["a", "b"], [1, 2]), ([], []), (["c"], [1]), (["c", "é"], [3, 1])]
    counted.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and "Exchange" not in plan
