"""Similarity groups equal those of a comparison of all pairs."""

import random
import re

import pytest

from critiq.llm.ngram_join import jaccard_groups, one_per_group


def word_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}
    return runs or ({tuple(words)} if words else set())


def expected(rows, n, percent):
    sets = [word_set(text, n) for _, text in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((d, len(s), least[g], k) for (d, _), s, g, k in zip(rows, sets, group, links))


@pytest.fixture(scope="module")
def rows():
    """Made-up word sequences with copies, edited copies and odd texts."""
    rng = random.Random(1)
    bases = [[f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 120))] for _ in range(12)]
    texts = []
    for base in bases * 6:
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ["", None, " \n\t", "one", "ONE", "one two", "É é", "a " * 3000]
    return list(enumerate(texts)) + [(3, texts[3])]


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, rows, words, percent):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_groups(docs, words=words, percent=percent).collect()
    assert sorted(map(tuple, found)) == expected(rows, words, percent)


def test_one_stays_of_each_group(spark, rows):
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, component_id long")
    left = one_per_group(docs)
    assert left.columns == docs.columns
    groups = expected(rows, 5, 80)
    wanted = {doc_id for doc_id, size, group, _ in groups if doc_id == group or not size}
    assert sorted(r.doc_id for r in left.collect()) == sorted(wanted)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_groups(docs).count() == 0
    assert one_per_group(docs).count() == 0
