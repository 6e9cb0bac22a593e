"""The date rule, tokens, keywords and cue labels on hand-made rows."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from critiq.functions.dates import date_class, with_review_time
from critiq.functions.text import ENGLISH_STOP_WORDS, cue_label, keyword_tokens, word_tokens

UTC = datetime.timezone.utc

DATES = {
    "2018-07-07 22:09:59": (datetime.datetime(2018, 7, 7, 22, 9, 59), 2018, "date_time"),
    "2019-01-01": (datetime.datetime(2019, 1, 1), 2019, "date_only"),
    " 2019-03-01T08:00:00Z\t": (datetime.datetime(2019, 3, 1, 8), 2019, "date_time"),
    "2019-03-01 08:00:00.1234567": (datetime.datetime(2019, 3, 1, 8, 0, 0, 123456), 2019, "date_time"),
    "2020-12-31T23:59:59.5Z": (datetime.datetime(2020, 12, 31, 23, 59, 59, 500000), 2020, "date_time"),
    "junk": (None, None, "unparsed"),
    "unknown": (None, None, "unparsed"),
    "31/12/2019": (None, None, "unparsed"),
    "2019-13-01": (None, None, "unparsed"),
    "2019-02-30 10:00:00": (None, None, "unparsed"),
    "0000-00-00 00:00:00": (None, None, "unparsed"),
    "2019-01-01 24:00:00": (None, None, "unparsed"),
    "2019-01-01 10:00:60": (None, None, "unparsed"),
    "2019-01-01Z": (None, None, "unparsed"),
    "": (None, None, "blank"),
    "   ": (None, None, "blank"),
}


def _dates(spark):
    rows = [(d,) for d in DATES] + [(None,)]
    return spark.createDataFrame(rows, "date string")


def test_date_rule(spark):
    out = with_review_time(_dates(spark), year_col="year").withColumn("cls", date_class(F.col("date")))
    for r in out.collect():
        if r.date is None:
            assert (r.event_ts, r.year, r.cls) == (None, None, "null")
            continue
        ts, year, cls = DATES[r.date]
        assert (r.event_ts, r.year, r.cls) == (ts, year, cls), r.date


def test_date_rule_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        out = with_review_time(
            spark.createDataFrame([("2018-12-31 23:30:00",)], "date string"), year_col="year"
        ).select(F.unix_seconds("event_ts").alias("s"), "year").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out.year == 2018
    assert out.s == int(datetime.datetime(2018, 12, 31, 23, 30, tzinfo=UTC).timestamp())


ALPHABET = "abcXYZ019_ éÉñßøΩωЖж漢字１２ＡＢ'’-.,!?😀́½\n\t"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60))
def test_tokens_match_python_word_runs(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: list(r.t) for r in df.select("i", word_tokens(F.col("text")).alias("t")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == re.findall(r"\w+", t.lower()), t


def test_keywords_of_dirty_rows(spark):
    # Made-up review texts for the test.
    rows = [("r3", "Lost my badge at the CAFÉ"), ("r4", "not good, wi_fi down"), ("r5", ""), ("r6", None)]
    df = spark.createDataFrame(rows, "review_id string, text string")
    got = {r.review_id: r.k for r in df.select("review_id", keyword_tokens(F.col("text")).alias("k")).collect()}
    assert got == {"r3": ["lost", "badge", "café"], "r4": ["good"], "r5": [], "r6": None}
    assert len(ENGLISH_STOP_WORDS) == len(set(ENGLISH_STOP_WORDS)) == 153


def test_cue_labels(spark):
    # Made-up review texts for the test.
    rows = [("Great food, great staff!", "good"), ("Good food but slow", "neutral"),
            ("Lost my badge at the CAFÉ", "bad"), ("not good, wi_fi down", "good"), ("", "neutral"),
            (None, "neutral"), ("the food", "neutral"), ("GOODBYE", "good"), ("served SLOWLY", "bad")]
    df = spark.createDataFrame([(t,) for t, _ in rows], "text string")
    got = [r.l for r in df.select(cue_label(F.col("text")).alias("l")).collect()]
    assert got == [want for _, want in rows]
