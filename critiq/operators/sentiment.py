"""Lexicon sentiment of review texts, scored as a Spark table job.

Words are the white-space separated pieces of a text with outer punctuation
removed (a piece that is all punctuation, such as an emoticon, is kept whole).
Each word is looked up, lower-cased, in a valence lexicon joined by broadcast;
its valence is adjusted by the three words before it (intensifiers, dampeners,
negations), by ALL CAPS in mixed-case text and by a contrasting "but".  The sum
per review grows with '!' and '?' and is mapped to ``s / sqrt(s*s + 15)``.
Texts without lexicon words, and null texts, score 0.0.

The scores follow the published method with shortened word lists; they are not
expected to equal any other implementation's scores digit for digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critiq.functions import sentiment as S
from critiq.functions.dates import WHITE_SPACE
from critiq.functions.text import has_business, word_tokens


def lexicon_side(lexicon: DataFrame, token_col: str = "token", valence_col: str = "mean_valence") -> DataFrame:
    """The lexicon as (token, valence); Spark broadcasts it if it is small."""
    return lexicon.select(F.col(token_col).alias("lex_token"), F.col(valence_col).alias("valence"))


# Punctuation and symbols at the start of a white-space separated piece (when
# a letter, digit or other character follows) or at its end (when one
# precedes); a piece made only of punctuation, such as an emoticon, is kept.
# Java looks behind one UTF-16 unit, so surrogates are excluded there: a
# mark after an emoji counts as following a symbol, as it does after "♥".
_OUTER_PUNCTUATION = (
    r"(?<=^|\s)[\p{P}\p{S}]+(?=[^\s\p{P}\p{S}])|(?<=[^\s\p{P}\p{S}\p{Cs}])[\p{P}\p{S}]+(?=\s|$)"
)


def _sign(x: Column) -> Column:
    return F.when(x > 0, 1.0).when(x < 0, -1.0).otherwise(0.0)


def _in_list(lw: Column, words) -> Column:
    return F.coalesce(lw.isin(*words), F.lit(False))


def _is_negation(lw: Column) -> Column:
    return F.coalesce(lw.isin(*S.NEGATIONS) | lw.endswith("n't"), F.lit(False))


def _split_words(text: Column) -> Column:
    t = F.trim(text, F.lit(WHITE_SPACE))
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"\s+"))


def _shifted(words: Column, n: Column, by: int) -> Column:
    """``words`` moved ``by`` places right, padded with nulls, cut to length ``n``."""
    pad = F.array(*[F.lit(None).cast("string")] * by)
    return F.slice(F.concat(pad, F.slice(words, 1, F.greatest(n - by, F.lit(0)))), 1, n)


def review_scores(
    reviews: DataFrame,
    lexicon: DataFrame,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per review row: the columns in ``keep`` and ``sentiment`` in [-1, 1].

    Only native array functions are used (no lambdas), so every step runs in
    generated code.  The three word arrays of a text (as written, upper- and
    lower-cased) line up because case mapping never adds white space.
    """
    keep = list(keep or ["review_id", "business_id"])
    clean = F.regexp_replace(F.col("text"), _OUTER_PUNCTUATION, "")
    staged = reviews.select(
        *keep,
        F.monotonically_increasing_id().alias("_rid"),
        _split_words(clean).alias("_w"),
        _split_words(F.upper(clean)).alias("_u"),
        _split_words(F.lower(clean)).alias("_l"),
        F.least(F.lit(4), F.length("text") - F.length(F.regexp_replace("text", "!", ""))).alias("_bangs"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\?", ""))).alias("_asks"),
    ).withColumn("_n", F.size("_w"))
    n = F.col("_n")
    zipped = F.arrays_zip(
        F.col("_w").alias("w"),
        F.col("_u").alias("u"),
        F.col("_l").alias("lw"),
        F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>")).alias("pos"),
        _shifted(F.col("_l"), n, 1).alias("p1"),
        _shifted(F.col("_l"), n, 2).alias("p2"),
        _shifted(F.col("_l"), n, 3).alias("p3"),
    )
    exploded = staged.select(
        *keep, "_rid", "_bangs", "_asks", "_n",
        F.array_position(F.col("_l"), "but").alias("_but"),
        F.explode_outer(zipped).alias("t"),
    )
    lex = lexicon_side(lexicon)
    joined = exploded.join(lex, exploded["t.lw"] == lex["lex_token"], "left")

    v = F.col("valence")
    sign = _sign(v)
    word = F.col("t.w")
    is_caps = (F.col("t.u") == word) & (F.col("t.lw") != word)
    boosted = v
    for prev, weight in zip(("t.p1", "t.p2", "t.p3"), S.DISTANCE_WEIGHTS):
        p = F.col(prev)
        boosted = boosted + F.when(_in_list(p, S.BOOSTERS), sign * S.BOOST * weight).when(
            _in_list(p, S.DAMPENERS), -sign * S.BOOST * weight
        ).otherwise(0.0)
    scale = F.lit(1.0)
    for prev in ("t.p1", "t.p2", "t.p3"):
        scale = scale * F.when(_is_negation(F.col(prev)), S.NEGATION_SCALE).otherwise(1.0)
    but = F.col("_but")
    scale = scale * F.when(but > 0, F.when(F.col("t.pos") < but, S.BEFORE_BUT).when(
        F.col("t.pos") > but, S.AFTER_BUT).otherwise(1.0)).otherwise(1.0)
    hit = v.isNotNull()

    summed = joined.groupBy("_rid", *keep, "_bangs", "_asks", "_n").agg(
        F.coalesce(F.sum(F.when(hit, boosted * scale)), F.lit(0.0)).alias("_base"),
        F.coalesce(F.sum(F.when(hit & is_caps, sign * S.CAPS_BOOST * scale)), F.lit(0.0)).alias("_caps"),
        F.count(F.when(is_caps, 1)).alias("_ncaps"),
    )
    # Capitals count only in mixed-case text: some words, not all, in capitals.
    mixed = (F.col("_ncaps") > 0) & (F.col("_ncaps") < F.col("_n"))
    s = F.col("_base") + F.when(mixed, F.col("_caps")).otherwise(0.0)
    asks = F.col("_asks")
    punct = F.coalesce(F.col("_bangs"), F.lit(0)) * S.EXCLAMATION_BOOST + F.when(
        asks > 3, S.QUESTION_CAP
    ).when(asks > 1, asks * S.QUESTION_BOOST).otherwise(0.0)
    total = s + F.when(s != 0, _sign(s) * punct).otherwise(0.0)
    score = F.round(total / F.sqrt(total * total + S.NORMALISER), 4)
    return summed.select(*keep, F.coalesce(score, F.lit(0.0)).alias("sentiment"))


def business_avg_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean review score per business; reviews without text count as 0.0."""
    scored = review_scores(reviews.where(has_business(F.col("business_id"))), lexicon, ["business_id"])
    return scored.groupBy("business_id").agg(F.avg("sentiment").alias("avg_sentiment"))


def lexicon_token_hits(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per business: token occurrences, lexicon hits, their valence sum and share.

    Tokens are the lower-cased word tokens with nothing removed; a hit equals a
    lexicon token exactly.  The lexicon is joined by broadcast after its size
    is checked.
    """
    toks = reviews.where(has_business(F.col("business_id"))).select(
        "business_id", F.explode_outer(word_tokens(F.col("text"))).alias("token")
    )
    lex = lexicon_side(lexicon)
    joined = toks.join(lex, toks["token"] == lex["lex_token"], "left")
    agg = joined.groupBy("business_id").agg(
        F.count("token").alias("tokens"),
        F.count("lex_token").alias("hits"),
        F.coalesce(F.sum("valence"), F.lit(0.0)).alias("valence_sum"),
    )
    share = F.when(F.col("tokens") > 0, F.col("hits") / F.col("tokens"))
    return agg.withColumn("hit_share", share)
