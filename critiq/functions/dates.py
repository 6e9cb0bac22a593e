"""The review date rule.

A review ``date`` is read, without outer white space, as ``YYYY-MM-DD``,
optionally followed by a space or ``T`` and ``HH:MM:SS`` with optional
fractional seconds and an optional ``Z``, always in UTC.  Anything else,
including impossible dates such as month 13 or day 0, leaves the review
undated.  Parsing is done with native expressions only, and the result does
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted forms: date only, or date plus time with optional fraction and Z.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$"


# White space removed around dates: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def stripped(col: Column) -> Column:
    """``col`` without leading and trailing white space."""
    return F.trim(col, F.lit(WHITE_SPACE))


def is_blank(col: Column) -> Column:
    """True for an empty or white-space-only string; null for null."""
    return stripped(col) == F.lit("")


def _parts(date: Column) -> dict[str, Column]:
    # Once the text matches DATE_PATTERN every field sits at a fixed position,
    # so plain substrings read them; one regular-expression match per row.
    s = stripped(date)
    matched = s.rlike(DATE_PATTERN)
    has_time = F.length(s) > 10
    year = F.substring(s, 1, 4).try_cast("int")
    month = F.substring(s, 6, 2).try_cast("int")
    day = F.substring(s, 9, 2).try_cast("int")
    hour = F.when(has_time, F.substring(s, 12, 2).try_cast("int")).otherwise(0)
    minute = F.when(has_time, F.substring(s, 15, 2).try_cast("int")).otherwise(0)
    whole = F.when(has_time, F.substring(s, 18, 2)).otherwise(F.lit("00"))
    fraction = F.rpad(F.substring(F.substring_index(F.substring(s, 21, 1 << 20), "Z", 1), 1, 6), 6, "0")
    seconds = F.concat(whole, F.lit("."), fraction).try_cast("decimal(8,6)")
    ok = matched & (year >= 1) & (seconds < 60)
    ts = F.when(
        ok,
        F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC")),
    )
    return {"ts": ts, "year": year, "month": month, "has_time": has_time}


def review_time(date: Column) -> Column:
    """The parsed UTC instant of a review date, or null if undated."""
    return _parts(date)["ts"]


def with_review_time(
    df: DataFrame,
    date_col: str = "date",
    ts_col: str = "event_ts",
    year_col: str | None = None,
    month_col: str | None = None,
) -> DataFrame:
    """Add the parsed time and, optionally, its UTC calendar year and month.

    Year and month come from the date text itself once it has parsed, so they
    are UTC calendar fields whatever the session time zone is.
    """
    parts = _parts(F.col(date_col))
    out = df.withColumn(ts_col, parts["ts"])
    if year_col:
        out = out.withColumn(year_col, F.when(F.col(ts_col).isNotNull(), parts["year"]))
    if month_col:
        out = out.withColumn(month_col, F.when(F.col(ts_col).isNotNull(), parts["month"]))
    return out


def date_class(date: Column) -> Column:
    """``null``, ``blank``, ``date_time``, ``date_only`` or ``unparsed``."""
    parts = _parts(date)
    return (
        F.when(date.isNull(), F.lit("null"))
        .when(is_blank(date), F.lit("blank"))
        .when(parts["ts"].isNull(), F.lit("unparsed"))
        .when(parts["has_time"], F.lit("date_time"))
        .otherwise(F.lit("date_only"))
    )


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant as ``yyyy-MM-dd``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")).cast("string")


def utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    second = F.pmod(F.unix_seconds(ts), F.lit(86400))
    clock = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    return F.concat(utc_day(ts), F.lit(" "), F.concat_ws(":", *[F.lpad(c.cast("string"), 2, "0") for c in clock]))


def utc_from_text(text: Column) -> Column:
    """The instant of ``yyyy-MM-dd HH:mm:ss`` UTC text, whatever the session zone."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
