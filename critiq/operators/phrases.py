"""Two-word phrases: neighbouring keywords that occur together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.functions.ranking import top_k
from critiq.functions.text import ENGLISH_STOP_WORDS, word_tokens
from critiq.session import materialised

# What ends a run of words: neither a letter, a number or '_' nor Unicode white space.
BREAK_PATTERN = r"[^\p{L}\p{N}_\p{Z}\t-\r\x{85}]+"


def word_pairs(reviews: DataFrame) -> DataFrame:
    """``first``, ``second`` and ``count`` of successive tokens with only white space between them."""
    runs = reviews.select(F.explode(F.split(F.lower("text"), BREAK_PATTERN)).alias("run"))
    words = runs.select(word_tokens(F.col("run")).alias("words"))
    later = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.transform(later, lambda word, at: F.struct(F.get("words", at).alias("first"), word.alias("second")))
    return words.select(F.inline(pairs)).groupBy("first", "second").agg(F.count("*").alias("count"))


def key_phrases(reviews: DataFrame, k: int = 100, min_count: int = 5, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """The ``k`` phrases with the highest log-likelihood ratio (Dunning, 1993): (rank, phrase, count, score).

    Rows with equal ``review_id`` count once. A phrase consists of two keywords, occurs at least
    ``min_count`` times and more often than its words' own frequencies lead to expect. Those
    frequencies count all pairs, also those with stop words.
    """
    pairs = materialised(word_pairs(reviews.select("review_id", "text").dropDuplicates(["review_id"])))
    total = F.lit(pairs.agg(F.sum("count")).first()[0] or 0)
    starts = pairs.groupBy("first").agg(F.sum("count").alias("starts"))
    ends = pairs.groupBy("second").agg(F.sum("count").alias("ends"))
    keyword = lambda word: ~word.contains("_") & ~word.isin(*stop_words)
    frequent = pairs.where((F.col("count") >= min_count) & keyword(F.col("first")) & keyword(F.col("second")))
    phrases = frequent.join(starts, "first").join(ends, "second")

    count, row, column = F.col("count"), F.col("starts"), F.col("ends")
    exact = lambda number: number.cast("decimal(19,0)")
    ahead = phrases.where(exact(count) * exact(total) > exact(row) * exact(column))
    cells = [
        (count, row, column),
        (row - count, row, total - column),
        (column - count, total - row, column),
        (total - row - column + count, total - row, total - column),
    ]
    part = lambda seen, r, c: F.when(seen > 0, seen * F.log(seen * total.cast("double") / r / c)).otherwise(0.0)
    score = F.round(2 * sum(part(*cell) for cell in cells), 3)
    scored = ahead.select(F.concat_ws(" ", "first", "second").alias("phrase"), "count", score.alias("score"))
    return top_k(scored, [F.col("score").desc(), F.col("phrase").asc()], k).select("rank", "phrase", "count", "score")
