"""DuckDB statements that state what the review-table queries return.

They run over the same Parquet tables registered as views under their table
names, and the tests compare each query of ``critiq.plans.reviews`` with the
statement of the same name.  They restate the rules in plain SQL; they are not
how the queries run.
"""

from __future__ import annotations

from critiq.functions.text import BAD_CUES, ENGLISH_STOP_WORDS, GOOD_CUES

# DuckDB lowers U+0130 to a plain "i"; Unicode's full mapping, which Spark
# uses, gives "i" followed by a combining dot above; likewise a capital sigma
# that ends a word becomes the final form.
_STOP = "[" + ", ".join(f"'{w}'" for w in ENGLISH_STOP_WORDS) + "]"

# Review rows with the parsed UTC time of their date (null when undated).
_TIMED = r"""
timed AS (
  SELECT *, CASE WHEN regexp_full_match(ds, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?')
                 THEN try_strptime(substr(ds, 1, 10) || ' ' ||
                        CASE WHEN length(rtrim(ds, 'Z')) > 10 THEN substr(ds, 12, 8) ELSE '00:00:00' END
                        || '.' || rpad(substr(substr(rtrim(ds, 'Z'), 21), 1, 6), 6, '0'),
                        '%Y-%m-%d %H:%M:%S.%f') END AS event_ts,
            length(rtrim(ds, 'Z')) > 10 AS has_time
  FROM (SELECT *, regexp_replace(date, '^\s+|\s+$', '', 'g') AS ds FROM business_reviews)
)"""

_KEYWORDS = (
    r"""
kw AS (
  SELECT *, list_filter(regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+'),
                        lambda t: NOT contains(t, '_') AND NOT list_contains("""
    + _STOP
    + """, t)) AS keywords
  FROM business_reviews
)"""
)


def _any(words) -> str:
    return " OR ".join(f"contains(lower(text), '{w}')" for w in words)


_LABEL = (
    "CASE WHEN coalesce(" + _any(GOOD_CUES) + ", false) AND NOT coalesce(" + _any(BAD_CUES)
    + ", false) THEN 'good' WHEN coalesce(" + _any(BAD_CUES) + ", false) AND NOT coalesce("
    + _any(GOOD_CUES) + ", false) THEN 'bad' ELSE 'neutral' END"
)

_WITH_BIZ = "business_id IS NOT NULL AND business_id <> ''"

AVG_RATING_BY_BUSINESS_SQL = f"""
SELECT business_id, avg(stars) AS avg_rating
FROM business_reviews WHERE {_WITH_BIZ} GROUP BY business_id
"""

RATING_BY_BUSINESS_YEAR_SQL = f"""
WITH {_TIMED}
SELECT business_id, CAST(year(event_ts) AS INTEGER) AS year, avg(stars) AS avg_rating
FROM timed WHERE {_WITH_BIZ} AND event_ts IS NOT NULL GROUP BY 1, 2
"""

RATING_BY_BUSINESS_MONTH_SQL = f"""
WITH {_TIMED}
SELECT business_id, CAST(year(event_ts) AS INTEGER) AS year,
       CAST(month(event_ts) AS INTEGER) AS month, count(*) AS reviews, avg(stars) AS avg_rating
FROM timed WHERE {_WITH_BIZ} AND event_ts IS NOT NULL GROUP BY 1, 2, 3
"""

RATING_YEAR_OVER_YEAR_SQL = f"""
WITH {_TIMED},
y AS (SELECT business_id, CAST(year(event_ts) AS INTEGER) AS year, avg(stars) AS avg_rating
      FROM timed WHERE {_WITH_BIZ} AND event_ts IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(year) OVER w AS prev_year, lag(avg_rating) OVER w AS prev_avg_rating
      FROM y WHERE avg_rating IS NOT NULL WINDOW w AS (PARTITION BY business_id ORDER BY year))
SELECT business_id, year, prev_year, avg_rating, prev_avg_rating, avg_rating - prev_avg_rating AS change
FROM l WHERE prev_year IS NOT NULL
"""

BUSINESS_RATING_TREND_SQL = f"""
WITH {_TIMED},
y AS (SELECT business_id, CAST(year(event_ts) AS INTEGER) AS year, avg(stars) AS avg_rating
      FROM timed WHERE {_WITH_BIZ} AND event_ts IS NOT NULL GROUP BY 1, 2)
SELECT business_id, count(*) AS rated_years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(avg_rating, CAST(year AS DOUBLE)) AS slope_per_year
FROM y WHERE avg_rating IS NOT NULL GROUP BY business_id
"""

BUSINESS_REVIEW_PROFILE_SQL = f"""
WITH {_TIMED}
SELECT business_id, count(*) AS reviews, count(stars) AS rated,
       count(*) FILTER (WHERE stars = 1.0) AS stars_1, count(*) FILTER (WHERE stars = 2.0) AS stars_2,
       count(*) FILTER (WHERE stars = 3.0) AS stars_3, count(*) FILTER (WHERE stars = 4.0) AS stars_4,
       count(*) FILTER (WHERE stars = 5.0) AS stars_5, avg(stars) AS avg_rating,
       min(event_ts) AS first_review, max(event_ts) AS last_review
FROM timed WHERE {_WITH_BIZ} GROUP BY business_id
"""

DISTINCT_BUSINESS_COUNT_SQL = f"""
SELECT count(DISTINCT CASE WHEN {_WITH_BIZ} THEN business_id END) AS businesses, count(*) AS reviews
FROM business_reviews
"""

REVIEW_KEYWORDS_SQL = f"""
WITH {_KEYWORDS}
SELECT review_id, business_id, CAST(generate_subscripts(keywords, 1) - 1 AS INTEGER) AS position,
       unnest(keywords) AS keyword
FROM kw
"""

KEYWORD_COUNTS_SQL = f"""
WITH {_KEYWORDS}
SELECT keyword, count(*) AS count FROM (SELECT unnest(keywords) AS keyword FROM kw) GROUP BY keyword
"""

TOP_KEYWORDS_SQL = f"""
WITH {_KEYWORDS},
c AS (SELECT keyword, count(*) AS count FROM (SELECT unnest(keywords) AS keyword FROM kw) GROUP BY keyword)
SELECT CAST(row_number() OVER (ORDER BY count DESC, keyword) AS INTEGER) AS rank, keyword, count
FROM c ORDER BY count DESC, keyword LIMIT 10
"""

TOP_KEYWORDS_BY_BUSINESS_SQL = f"""
WITH {_KEYWORDS},
c AS (SELECT business_id, keyword, count(*) AS count
      FROM (SELECT business_id, unnest(keywords) AS keyword FROM kw WHERE {_WITH_BIZ}) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY count DESC, keyword) AS INTEGER) AS rank FROM c)
SELECT business_id, rank, keyword, count FROM r WHERE rank <= 10
"""

KEYWORD_COUNTS_BY_YEAR_SQL = f"""
WITH {_TIMED}, {_KEYWORDS.replace("FROM business_reviews", "FROM timed WHERE event_ts IS NOT NULL")}
SELECT CAST(year(event_ts) AS INTEGER) AS year, keyword, count(*) AS count
FROM (SELECT event_ts, unnest(keywords) AS keyword FROM kw) GROUP BY 1, 2
"""

KEYWORDS_BY_LABEL_SQL = f"""
WITH {_KEYWORDS},
c AS (SELECT label, keyword, count(*) AS count
      FROM (SELECT {_LABEL} AS label, unnest(keywords) AS keyword FROM kw) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY label ORDER BY count DESC, keyword) AS INTEGER) AS rank FROM c)
SELECT label, rank, keyword, count FROM r WHERE rank <= 10
"""

REVIEW_CUE_LABELS_SQL = f"""
SELECT review_id, business_id, {_LABEL} AS label FROM business_reviews
"""

CUE_LABEL_COUNTS_SQL = f"""
SELECT business_id, {_LABEL} AS label, count(*) AS count
FROM business_reviews WHERE {_WITH_BIZ} GROUP BY 1, 2
"""

LABEL_SHARE_BY_YEAR_SQL = f"""
WITH {_TIMED},
c AS (SELECT CAST(year(event_ts) AS INTEGER) AS year, {_LABEL} AS label, count(*) AS count
      FROM timed WHERE event_ts IS NOT NULL GROUP BY 1, 2)
SELECT year, label, count, count / sum(count) OVER (PARTITION BY year) AS share FROM c
"""

DISTINCT_REVIEWS_SQL = """
SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id,
       any_value(stars) AS stars, any_value(useful) AS useful, any_value(funny) AS funny,
       any_value(cool) AS cool, any_value(text) AS text, any_value(date) AS date, count(*) AS copies
FROM business_reviews GROUP BY review_id
"""


def _audit_row(col: str, is_string: bool, invalid: str) -> str:
    blank = f"count(*) FILTER (WHERE regexp_full_match({col}, '\\s*'))" if is_string else "0"
    return (
        f"SELECT '{col}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE {col} IS NULL) AS nulls, "
        f"CAST({blank} AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE {invalid}) AS BIGINT) AS invalid FROM timed"
    )


REVIEW_FIELD_AUDIT_SQL = f"WITH {_TIMED}\n" + "\nUNION ALL\n".join(
    [
        _audit_row("review_id", True, "false"),
        _audit_row("user_id", True, "false"),
        _audit_row("business_id", True, "false"),
        _audit_row("stars", False, "stars IS NOT NULL AND (stars < 1 OR stars > 5 OR stars <> floor(stars) OR isnan(stars))"),
        _audit_row("useful", False, "useful < 0"),
        _audit_row("funny", False, "funny < 0"),
        _audit_row("cool", False, "cool < 0"),
        _audit_row("text", True, "false"),
        _audit_row("date", True, "date IS NOT NULL AND NOT regexp_full_match(date, '\\s*') AND event_ts IS NULL"),
    ]
)

DATE_FORMAT_AUDIT_SQL = f"""
WITH {_TIMED}
SELECT date_class, count(*) AS count, min(date) AS example FROM (
  SELECT date, CASE WHEN date IS NULL THEN 'null'
                    WHEN regexp_full_match(date, '\\s*') THEN 'blank'
                    WHEN event_ts IS NULL THEN 'unparsed'
                    WHEN has_time THEN 'date_time' ELSE 'date_only' END AS date_class
  FROM timed) GROUP BY date_class
"""


def _histogram(values_sql: str, bins: int = 20) -> str:
    return f"""
WITH {_TIMED}, vals AS ({values_sql}),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
w AS (SELECT lo, (hi - lo) / {bins} AS w FROM b),
binned AS (SELECT (SELECT count(*) FROM range(1, {bins}) e(j) WHERE w.lo + e.j * w.w <= v) AS bin
           FROM vals, w),
all_bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range({bins}) r(i) WHERE (SELECT count(*) FROM vals) > 0)
SELECT a.bin, w.lo + a.bin * w.w AS bin_lo, w.lo + (a.bin + 1) * w.w AS bin_hi,
       (SELECT count(*) FROM binned x WHERE x.bin = a.bin) AS count
FROM all_bins a, w
"""


RATING_HISTOGRAM_SQL = _histogram(
    f"SELECT avg(stars) AS v FROM business_reviews WHERE {_WITH_BIZ} GROUP BY business_id HAVING avg(stars) IS NOT NULL"
)

TREND_HISTOGRAM_SQL = _histogram(
    f"SELECT avg(stars) AS v FROM timed WHERE {_WITH_BIZ} AND event_ts IS NOT NULL "
    "GROUP BY business_id, year(event_ts) HAVING avg(stars) IS NOT NULL"
)

RATING_SHIFTS_SQL = f"""
WITH {_TIMED},
r AS (SELECT DISTINCT review_id, business_id, stars, event_ts FROM timed
      WHERE {_WITH_BIZ} AND event_ts IS NOT NULL AND stars BETWEEN 1 AND 5),
s AS (SELECT business_id, t.event_ts AS shifted_at,
             count(*) FILTER (r.event_ts < t.event_ts) AS reviews_before,
             count(*) FILTER (r.event_ts >= t.event_ts) AS reviews_after,
             avg(stars) FILTER (r.event_ts < t.event_ts) AS rating_before,
             avg(stars) FILTER (r.event_ts >= t.event_ts) AS rating_after,
             coalesce(var_pop(stars) FILTER (r.event_ts < t.event_ts), 0) * reviews_before
               + var_pop(stars) FILTER (r.event_ts >= t.event_ts) * reviews_after AS error
      FROM r JOIN (SELECT DISTINCT business_id, event_ts FROM r) t USING (business_id)
      GROUP BY 1, 2 HAVING reviews_before >= 10 AND reviews_after >= 10),
b AS (SELECT *, min(error) OVER (PARTITION BY business_id) AS least FROM s)
SELECT business_id, shifted_at, reviews_before, reviews_after, rating_before, rating_after
FROM b WHERE error <= least + 0.000001
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY shifted_at) = 1
"""

KEY_PHRASES_SQL = (
    r"""
WITH runs AS (
  SELECT unnest(regexp_split_to_array(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')),
                                      '[^\p{L}\p{N}_\p{Z}\t-\r\x{85}]+')) AS run
  FROM (SELECT DISTINCT review_id, text FROM business_reviews)),
w AS (SELECT regexp_extract_all(run, '[\p{L}\p{N}_]+') AS t FROM runs),
p AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS pair FROM w WHERE len(t) > 1),
c AS (SELECT pair[1] AS a, pair[2] AS b, count(*)::DOUBLE AS o FROM p GROUP BY 1, 2),
m AS (SELECT *, sum(o) OVER (PARTITION BY a) AS r, sum(o) OVER (PARTITION BY b) AS c, sum(o) OVER () AS n FROM c),
x AS (SELECT *, [[o, r, c], [r - o, r, n - c], [c - o, n - r, c], [n - r - c + o, n - r, n - c]] AS cells FROM m
      WHERE o >= 5 AND o * n > r * c AND NOT contains(a || b, '_')
        AND NOT list_contains("""
    + _STOP
    + ", a) AND NOT list_contains("
    + _STOP
    + """, b)),
s AS (SELECT a || ' ' || b AS phrase, o::BIGINT AS count,
             round(2 * list_sum([CASE WHEN v[1] > 0 THEN v[1] * ln(v[1] * n / v[2] / v[3]) ELSE 0 END FOR v IN cells]), 3) AS score
      FROM x)
SELECT CAST(row_number() OVER (ORDER BY score DESC, phrase) AS INTEGER) AS rank, phrase, count, score
FROM s ORDER BY score DESC, phrase LIMIT 100
"""
)

# Query name -> statement.
REVIEW_QUERY_SQL = {
    "avg_rating_by_business": AVG_RATING_BY_BUSINESS_SQL,
    "rating_by_business_year": RATING_BY_BUSINESS_YEAR_SQL,
    "rating_by_business_month": RATING_BY_BUSINESS_MONTH_SQL,
    "rating_year_over_year": RATING_YEAR_OVER_YEAR_SQL,
    "business_review_profile": BUSINESS_REVIEW_PROFILE_SQL,
    "business_rating_trend": BUSINESS_RATING_TREND_SQL,
    "distinct_business_count": DISTINCT_BUSINESS_COUNT_SQL,
    "review_keywords": REVIEW_KEYWORDS_SQL,
    "keyword_counts": KEYWORD_COUNTS_SQL,
    "top_keywords": TOP_KEYWORDS_SQL,
    "top_keywords_by_business": TOP_KEYWORDS_BY_BUSINESS_SQL,
    "keyword_counts_by_year": KEYWORD_COUNTS_BY_YEAR_SQL,
    "keywords_by_label": KEYWORDS_BY_LABEL_SQL,
    "review_cue_labels": REVIEW_CUE_LABELS_SQL,
    "cue_label_counts": CUE_LABEL_COUNTS_SQL,
    "label_share_by_year": LABEL_SHARE_BY_YEAR_SQL,
    "distinct_reviews": DISTINCT_REVIEWS_SQL,
    "review_field_audit": REVIEW_FIELD_AUDIT_SQL,
    "date_format_audit": DATE_FORMAT_AUDIT_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "trend_histogram": TREND_HISTOGRAM_SQL,
    "rating_shifts": RATING_SHIFTS_SQL,
    "key_phrases": KEY_PHRASES_SQL,
}
