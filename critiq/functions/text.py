"""Tokens, keywords and cue-word labels of review texts.

All expressions are native Spark functions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, Unicode numbers and '_'.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# English stop words removed from keywords (153 words): Spark's default English
# list without its entries that contain an apostrophe and without "cannot",
# "could", "ought" and "would", followed by the contraction stems and short
# forms of the common English stop list.
ENGLISH_STOP_WORDS = tuple(
    """
    i me my myself we our ours ourselves you your yours yourself yourselves he him
    his himself she her hers herself it its itself they them their theirs themselves
    what which who whom this that these those am is are was were be been being have
    has had having do does did doing a an the and but if or because as until while
    of at by for with about against between into through during before after above
    below to from up down in out on off over under again further then once here
    there when where why how all any both each few more most other some such no nor
    not only own same so than too very s t can will just don should now
    d ll m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn
    needn shan shouldn wasn weren won wouldn
    """.split()
)

# Cue words of the good/bad/neutral review labels, matched as substrings.
GOOD_CUES = ("good", "great", "amazing", "excellent", "delicious", "wonderful", "awesome")
BAD_CUES = ("bad", "poor", "slow", "terrible", "awful")


def word_tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order; null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def keyword_tokens(text: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Tokens without stop words and without tokens that contain ``_``."""
    stop = list(stop_words)
    return F.filter(
        word_tokens(text),
        lambda t: ~t.contains("_") & ~t.isin(*stop),
    )


def with_word_counts(df: DataFrame, words: str) -> DataFrame:
    """``df`` with the different words of each row's array ``words``, sorted, and ``counts`` of them.

    Each array is sorted and cut where the word changes, so rows are neither multiplied nor grouped.
    """
    word = F.col(words)
    first = lambda i: ~F.get(word, i).eqNullSafe(F.get(word, i - 1))
    cut = df.withColumn(words, F.array_sort(word)).withColumn("_first", F.filter(F.transform(word, lambda _, i: i), first))
    end = lambda j: F.coalesce(F.get("_first", j + 1), F.size(word))
    counted = cut.withColumn("counts", F.transform("_first", lambda i, j: end(j) - i))
    return counted.withColumn(words, F.transform("_first", lambda i: F.get(word, i))).drop("_first")


def _contains_any(lowered: Column, words) -> Column:
    return reduce(lambda a, b: a | b, [lowered.contains(w) for w in words])


def cue_label(text: Column, good=GOOD_CUES, bad=BAD_CUES) -> Column:
    """``good`` with good cues only, ``bad`` with bad cues only, else ``neutral``.

    Cues are case-insensitive substrings, so "goodbye" is good and "badge" is
    bad; null or empty text is neutral.
    """
    lowered = F.lower(text)
    has_good = F.coalesce(_contains_any(lowered, good), F.lit(False))
    has_bad = F.coalesce(_contains_any(lowered, bad), F.lit(False))
    return (
        F.when(has_good & ~has_bad, F.lit("good"))
        .when(has_bad & ~has_good, F.lit("bad"))
        .otherwise(F.lit("neutral"))
    )


def has_business(business_id: Column) -> Column:
    """True when the business id is neither null nor empty (compared exactly)."""
    return business_id.isNotNull() & (business_id != F.lit(""))
