"""The line model of the quality rules: decoding, fitting and what it decides."""

import itertools

import numpy as np
import pytest

from critiq.llm import quality


@pytest.mark.parametrize("seed", range(20))
def test_decoding_equals_trying_all_labels(seed):
    pick = np.random.default_rng(seed)
    model = quality.LineModel(pick.normal(size=quality.N_FEATURES), pick.normal(size=(2, 2)) * 2)
    features = pick.random((1 + seed % 9, quality.N_FEATURES)) < 0.4
    scores = features @ model.weights

    def score(labels):
        return sum(s for s, label in zip(scores, labels) if label) + sum(model.moves[a, b] for a, b in zip(labels, labels[1:]))

    best = max(itertools.product([0, 1], repeat=len(features)), key=score)
    assert score(model.decode(features).astype(int)) == pytest.approx(score(best))


def test_fitting_finds_planted_labels():
    pick = np.random.default_rng(1)
    texts = [pick.random((12, quality.N_FEATURES)) < 0.5 for _ in range(200)]
    good = [i % 2 == 0 for i in range(200)]
    for text, label in zip(texts, good):
        text[:, 3] = pick.random(12) < (0.9 if label else 0.1)
    model = quality.fit_line_model(texts[:100], good[:100])
    right = [(model.decode(text).mean() > 0.5) == label for text, label in zip(texts[100:], good[100:])]
    assert np.mean(right) > 0.95
    assert quality.fit_line_model(texts, [True] * 200) is quality.ALL_CONTENT


def test_boilerplate_texts_are_dropped(spark):
    """Made-up prose against made-up menus, with labels for half of them."""
    pick = np.random.default_rng(2)
    words = [f"word{i}" for i in range(300)]
    prose = lambda: "\n".join(" ".join(pick.choice(words, 14)) + "." for _ in range(8))
    menu = lambda: "\n".join(f"{a} | {b} > 20% #{n}" for n, (a, b) in enumerate(pick.choice(words, (16, 2))))
    rows = [(i, menu() if i % 2 else prose(), "clash") for i in range(120)] + [(500, None, None), (None, prose(), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(None, 1), (7, None)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    found = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert np.mean([i % 2 == 0 for i in found]) > 0.95 and len(found) > 55
    assert quality.keep_good(docs.where("doc_id < 0"), labels.where("doc_id < 0")).collect() == []
