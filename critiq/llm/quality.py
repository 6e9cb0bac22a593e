"""Quality rules: text statistics and a line model that finds boilerplate.

A linear-chain conditional random field labels each line of a text as content
or boilerplate; Viterbi decoding finds the best label sequence. A document stays
if its base statistics pass and at least half of its words are in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.llm.arrow import with_text_columns
from critiq.llm.words import TextBatch, mix

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
#: Labelled documents of each class that the line model is fitted on.
FIT_DOCUMENTS = 1000
#: Labelled documents with more lines than this are not used for fitting.
FIT_LINES = 1000
SEGMENT = 64

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, content_words long"
)


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


SYMBOLS = _class(b"#*$%&|<>")
_UPPER = _class(bytes(range(65, 91)))
_LOWER = _class(bytes(range(97, 123)))
_DIGIT = _class(b"0123456789")
_LOUD = _class(b"!?")
_CONTINUED = np.arange(256) & 0xC0 == 0x80
#: Indicators that describe a line to the model; the first is always set.
N_FEATURES = 12


class Lines:
    """The lines with words of a text batch, and what the model sees of them."""

    def __init__(self, batch: TextBatch):
        data, new = batch.data, batch.data == 10
        edge = np.union1d(batch.text_at, np.flatnonzero(new) + 1)
        start, stop = edge[:-1], edge[1:]
        words = np.diff(np.searchsorted(batch.word_start, edge))
        full = words > 0
        self.words, start, stop = words[full], start[full], stop[full]
        self.text = np.searchsorted(batch.text_at, start, side="right") - 1
        #: Index of each text's first line; one more entry for the end.
        self.at = np.searchsorted(self.text, np.arange(batch.size + 1))
        end = stop - new[stop - 1] if len(stop) else stop
        key = mix(batch.span_hashes(start, end) + self.text.astype(np.uint64))
        _, first = np.unique(key, return_index=True)
        self.repeated = np.ones(len(key), dtype=bool)
        self.repeated[first] = False

        def count(table: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(data) + 1, dtype=np.int64)
            np.cumsum(table[data], out=sums[1:])
            return sums[stop] - sums[start]

        upper, lower = count(_UPPER), count(_LOWER)
        symbols, loud, digits = count(SYMBOLS), count(_LOUD), count(_DIGIT)
        size = stop - start
        self.features = np.stack(
            [
                np.ones(len(size), dtype=bool),
                symbols * 50 > size,
                symbols * 12 > size,
                upper * 3 > lower,
                upper > lower,
                loud * 50 > size,
                digits * 5 > size,
                self.words <= 3,
                self.words >= 12,
                self.repeated,
                size > 12 * self.words,
                size < 4 * self.words,
            ],
            axis=1,
        )


@dataclass
class LineModel:
    """Weights for content against boilerplate, and for a label after a label."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most probable labels of one text's lines; True is content."""
        (aa, ab), (ba, bb) = self.moves.tolist()
        back, a, b = [], 0.0, 0.0
        for k, score in enumerate((features @ self.weights).tolist()):
            if k:
                from_a, from_b = a + ab > b + bb, a + aa >= b + ba
                back.append((from_b, from_a))
                a, b = max(a + aa, b + ba), max(a + ab, b + bb)
            b += score
        label = b >= a
        out = [label]
        for stay_a, from_a in reversed(back):
            label = not from_a if label else not stay_a
            out.append(label)
        return np.array(out[::-1], dtype=bool)


#: Used where no labelled documents of both classes exist: all lines are content.
ALL_CONTENT = LineModel(np.eye(N_FEATURES)[0], np.zeros((2, 2)))


def fit_line_model(texts: list[np.ndarray], good: list[bool], steps: int = 200) -> LineModel:
    """Maximise the likelihood of line labels taken from their documents' labels."""
    parts = [(t[k : k + SEGMENT], g) for t, g in zip(texts, good) for k in range(0, len(t), SEGMENT)]
    if len({g for _, g in parts}) < 2:
        return ALL_CONTENT
    length = max(len(t) for t, _ in parts)
    x = np.zeros((len(parts), length, N_FEATURES))
    live = np.zeros((len(parts), length), dtype=bool)
    for i, (t, _) in enumerate(parts):
        x[i, : len(t)], live[i, : len(t)] = t, True
    y = np.array([g for _, g in parts], dtype=int)
    both = live[:, 1:]
    wanted = np.einsum("ntf,nt,n->f", x, live, y)
    wanted_moves = np.zeros((2, 2))
    np.add.at(wanted_moves, (y, y), both.sum(axis=1))
    theta = np.zeros(N_FEATURES + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        score = np.zeros((len(parts), length, 2))
        score[:, :, 1] = x @ theta[:N_FEATURES]
        moves = theta[N_FEATURES:].reshape(2, 2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, length):
            come = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1])
            ahead[:, t] += np.where(live[:, t, None], come, 0)
        for t in range(length - 2, -1, -1):
            go = score[:, t + 1] + behind[:, t + 1]
            come = np.logaddexp(moves[:, 0] + go[:, :1], moves[:, 1] + go[:, 1:])
            behind[:, t] = np.where(live[:, t + 1, None], come, 0)
        total = np.logaddexp(*(ahead[:, 0] + behind[:, 0]).T)
        share = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * live
        pair = ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[:, None, None, None]
        pair = np.exp(np.where(both[:, :, None, None], pair, -np.inf)).sum(axis=(0, 1))
        slope = np.append(wanted - np.einsum("ntf,nt->f", x, share), wanted_moves - pair) - theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return LineModel(theta[:N_FEATURES], theta[N_FEATURES:].reshape(2, 2))


def train_line_model(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> LineModel:
    """Fit the line model on at most ``documents`` labelled texts of each class.

    The sample is the same in every run: the labelled ids that come first in the
    order of their hashes. Only line indicators reach the driver.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.where("doc_id is not null").select("doc_id", "quality")
    picked = known.where("quality = 1").orderBy(*order).limit(documents)
    picked = picked.unionByName(known.where("quality = 0").orderBy(*order).limit(documents))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def start():
        def compute(column: pa.Array) -> list:
            lines = Lines(TextBatch(column))
            cut = [lines.features[a:b] for a, b in zip(lines.at[:-1], lines.at[1:])]
            return [[f.tobytes() if len(f) <= FIT_LINES else b"" for f in cut]]

        return compute

    rows = with_text_columns(texts, "text", ["doc_id", "quality"], "lines binary", start).toPandas()
    rows = rows.sort_values(["doc_id", "quality", "lines"])
    features = [np.frombuffer(v, dtype=bool).reshape(-1, N_FEATURES) for v in rows["lines"]]
    return fit_line_model(features, [q == 1 for q in rows["quality"]])


def _measure(model: LineModel):
    def start():
        def compute(column: pa.Array) -> list:
            batch = TextBatch(column)
            lines = Lines(batch)
            n_words = np.diff(batch.word_at)
            text_of = np.repeat(np.arange(batch.size), n_words)
            first, window = batch.windows(REPEAT_WINDOW)
            key = mix(window + text_of[first].astype(np.uint64))
            order = np.argsort(key)
            same = key[order][1:] == key[order][:-1]
            twice = np.zeros(len(key), dtype=bool)
            twice[order] = np.append(same, False) | np.append(False, same) if len(key) else False
            cover = np.zeros(len(text_of) + 1, dtype=np.int64)
            cover[: len(text_of)] = np.bincount(first[twice], minlength=len(text_of))[: len(text_of)]
            cover -= np.bincount(first[twice] + REPEAT_WINDOW, minlength=len(cover))
            repeated = np.bincount(text_of, weights=np.cumsum(cover)[:-1] > 0, minlength=batch.size).astype(np.int64)
            content = np.zeros(batch.size, dtype=np.int64)
            for i in np.flatnonzero(n_words):
                a, b = lines.at[i], lines.at[i + 1]
                content[i] = lines.words[a:b][model.decode(lines.features[a:b])].sum()
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
            return [
                n_words,
                batch.per_text(batch.inside & ~_CONTINUED[batch.data]),
                batch.per_text(SYMBOLS[batch.data]),
                np.bincount(lines.text, weights=lines.repeated, minlength=batch.size).astype(np.int64),
                repeated,
                failed,
                ~failed & (2 * content >= n_words),
                content,
            ]

        return compute

    return start


def quality_report(docs: DataFrame, model: LineModel, columns: list[str] | None = None) -> DataFrame:
    """Statistics and verdict per document, with ``columns`` of the input.

    ``n_words`` counts runs of non-space characters and ``word_chars`` their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines
    with words that equal an earlier line, ``n_repeat_words`` the words in runs
    of eight words that the text holds more than once. ``base_failed`` holds for
    fewer than 20 words or over 30% repeated ones; ``kept`` needs base rules to
    pass and half of the words in content lines.

    Null, empty and blank texts have no words and fail. Every input row gives a
    row; input columns named like a result are replaced.
    """
    return with_text_columns(docs, "text", columns or ["doc_id"], FIELDS, _measure(model))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with unchanged columns."""
    model = train_line_model(docs, labels)
    source = docs.select("text", F.struct(*docs.columns).alias("__row"))
    scored = quality_report(source, model, ["__row"])
    return scored.where("kept").select("__row.*")
