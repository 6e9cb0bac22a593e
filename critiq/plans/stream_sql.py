"""DuckDB statements that state what the stream-table queries return."""

from __future__ import annotations

from critiq.functions.text import BAD_CUES, GOOD_CUES
from critiq.plans.lines_sql import _type_checks


def _event_ts(col: str) -> str:
    ds = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({ds}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?Z?)?') "
        f"THEN try_strptime(substr({ds}, 1, 10) || ' ' || CASE WHEN length(rtrim({ds}, 'Z')) > 10 "
        f"THEN substr({ds}, 12, 8) ELSE '00:00:00' END || '.' || rpad(substr(substr(rtrim({ds}, 'Z'), 21), 1, 6), 6, '0'), "
        f"'%Y-%m-%d %H:%M:%S.%f') END"
    )


def _label(col: str) -> str:
    g = " OR ".join(f"contains(lower({col}), '{w}')" for w in GOOD_CUES)
    b = " OR ".join(f"contains(lower({col}), '{w}')" for w in BAD_CUES)
    return (
        f"CASE WHEN coalesce({g}, false) AND NOT coalesce({b}, false) THEN 'good' "
        f"WHEN coalesce({b}, false) AND NOT coalesce({g}, false) THEN 'bad' ELSE 'neutral' END"
    )


_TOKENS = (
    "regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), "
    "'(\\p{L})Σ(\\P{L}|$)', '\\1ς\\2', 'g')), '[\\p{L}\\p{N}_]+')"
)

# Decoded review rows of the stream (records that are valid UTF-8 JSON objects
# with well-typed review fields).
DECODED = f"""
raw AS (SELECT *, regexp_replace(try(decode(data)), '^\\s+|\\s+$', '', 'g') AS t0 FROM review_stream),
rec AS (SELECT *, CASE WHEN t0 <> '' AND json_valid(t0) AND json_type(t0) = 'OBJECT' THEN t0 END AS tl FROM raw),
dec AS (
  SELECT sequence_number, shard_id, partition_key, arrival_ts,
         json_extract_string(tl, '$.review_id') AS review_id,
         json_extract_string(tl, '$.user_id') AS user_id,
         json_extract_string(tl, '$.business_id') AS business_id,
         TRY_CAST(json_extract_string(tl, '$.stars') AS DOUBLE) AS stars,
         TRY_CAST(json_extract_string(tl, '$.useful') AS INTEGER) AS useful,
         TRY_CAST(json_extract_string(tl, '$.funny') AS INTEGER) AS funny,
         TRY_CAST(json_extract_string(tl, '$.cool') AS INTEGER) AS cool,
         json_extract_string(tl, '$.text') AS text,
         json_extract_string(tl, '$.date') AS date
  FROM rec
  WHERE tl IS NOT NULL AND tl <> '' AND json_valid(tl) AND json_type(tl) = 'OBJECT' AND {_type_checks('tl')}
),
decoded AS (SELECT *, {_event_ts('date')} AS event_ts FROM dec)"""

_WITH_BIZ = "business_id IS NOT NULL AND business_id <> ''"

STREAM_DECODED_REVIEWS_SQL = f"WITH {DECODED}\nSELECT * FROM decoded"

_WIN5 = "make_timestamp(CAST(floor(epoch_us(event_ts) / 300000000) * 300000000 AS BIGINT))"

_PAIRS = f"""
pairs AS (SELECT {_WIN5} AS window_start, keyword, count(*) AS count
          FROM (SELECT event_ts, unnest({_TOKENS}) AS keyword FROM decoded WHERE event_ts IS NOT NULL)
          GROUP BY 1, 2)"""

STREAM_TRENDING_KEYWORDS_SQL = f"""
WITH {DECODED}, {_PAIRS}
SELECT CAST(row_number() OVER (ORDER BY count DESC, window_start, keyword) AS INTEGER) AS rank,
       window_start, window_start + INTERVAL 5 MINUTE AS window_end, keyword, count
FROM pairs ORDER BY count DESC, window_start, keyword LIMIT 5
"""

STREAM_TRENDING_KEYWORDS_PER_WINDOW_SQL = f"""
WITH {DECODED}, {_PAIRS},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, keyword) AS INTEGER) AS rank FROM pairs)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, rank, keyword, count FROM r WHERE rank <= 5
"""

STREAM_SLIDING_TRENDING_KEYWORDS_SQL = f"""
WITH {DECODED},
toks AS (SELECT event_ts, unnest({_TOKENS}) AS keyword FROM decoded WHERE event_ts IS NOT NULL),
starts AS (SELECT make_timestamp(CAST(floor(epoch_us(event_ts) / 300000000) * 300000000 AS BIGINT)) AS s, keyword FROM toks),
both_w AS (SELECT s AS window_start, keyword FROM starts UNION ALL SELECT s - INTERVAL 5 MINUTE, keyword FROM starts),
c AS (SELECT window_start, keyword, count(*) AS count FROM both_w GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, keyword) AS INTEGER) AS rank FROM c)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, rank, keyword, count FROM r WHERE rank <= 5
"""

STREAM_REALTIME_RATINGS_SQL = f"""
WITH {DECODED}
SELECT business_id, avg(stars) AS avg_rating FROM decoded WHERE {_WITH_BIZ} GROUP BY business_id
"""

STREAM_SENTIMENT_COUNTS_SQL = f"""
WITH {DECODED}
SELECT business_id, {_label('text')} AS label, count(*) AS count FROM decoded WHERE {_WITH_BIZ} GROUP BY 1, 2
"""

STREAM_LABEL_COUNTS_BY_WINDOW_SQL = f"""
WITH {DECODED}
SELECT {_WIN5} AS window_start, {_WIN5} + INTERVAL 5 MINUTE AS window_end, {_label('text')} AS label, count(*) AS count
FROM decoded WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3
"""

_ARRIVAL_ORDER = "arrival_ts, length(sequence_number), sequence_number"

STREAM_REPLAYED_RECORDS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY data, partition_key ORDER BY {_ARRIVAL_ORDER}) AS rn,
                  count(*) OVER (PARTITION BY data, partition_key) AS copies,
                  min(arrival_ts) OVER (PARTITION BY data, partition_key) AS first_arrival,
                  max(arrival_ts) OVER (PARTITION BY data, partition_key) AS last_arrival
           FROM review_stream)
SELECT sequence_number AS first_sequence_number, partition_key, copies, first_arrival, last_arrival
FROM r WHERE rn = 1 AND copies >= 2
"""

STREAM_DISTINCT_REVIEWS_SQL = f"""
WITH {DECODED},
r AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {_ARRIVAL_ORDER}) AS rn,
             count(*) OVER (PARTITION BY review_id) AS copies FROM decoded WHERE review_id IS NOT NULL)
SELECT sequence_number, arrival_ts, review_id, business_id, stars, event_ts, copies FROM r WHERE rn = 1
UNION ALL
SELECT sequence_number, arrival_ts, review_id, business_id, stars, event_ts, 1 FROM decoded WHERE review_id IS NULL
"""

STREAM_LATE_REVIEWS_SQL = f"""
WITH {DECODED}
SELECT sequence_number, business_id, event_ts, arrival_ts,
       (epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6 AS lateness_s
FROM decoded WHERE event_ts IS NOT NULL AND (epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6 > 3600
"""

STREAM_ARRIVALS_BY_MINUTE_SQL = """
SELECT shard_id, make_timestamp(CAST(floor(epoch_us(arrival_ts) / 60000000) * 60000000 AS BIGINT)) AS minute,
       count(*) AS records, sum(octet_length(data)) AS bytes
FROM review_stream GROUP BY 1, 2
"""

STREAM_PARTITION_SKEW_SQL = """
SELECT partition_key, count(*) AS records, count(*) / (SELECT count(*) FROM review_stream) AS share,
       count(DISTINCT shard_id) AS shards
FROM review_stream GROUP BY partition_key
"""

STREAM_REVIEW_REPORT_SQL = f"""
WITH {DECODED}, {_PAIRS},
top AS (SELECT * FROM pairs ORDER BY count DESC, window_start, keyword LIMIT 5)
SELECT 'trending_keywords' AS analysis_type, strftime(window_start, '%Y-%m-%d %H:%M:%S') || '_' || keyword AS key,
       CAST(count AS VARCHAR) AS value FROM top
UNION ALL
SELECT 'realtime_ratings', business_id, CAST(avg(stars) AS VARCHAR) FROM decoded WHERE {_WITH_BIZ} GROUP BY business_id
UNION ALL
SELECT 'sentiment_counts', business_id || '_' || label, CAST(count(*) AS VARCHAR)
FROM (SELECT business_id, {_label('text')} AS label FROM decoded WHERE {_WITH_BIZ}) GROUP BY business_id, label
"""

STREAM_QUARANTINE_SQL = f"""
WITH rec AS (SELECT *, try(decode(data)) AS txt FROM review_stream),
t AS (SELECT *, regexp_replace(txt, '^\\s+|\\s+$', '', 'g') AS tl FROM rec),
c AS (SELECT sequence_number, shard_id, arrival_ts, data,
             CASE WHEN txt IS NULL THEN 'invalid_utf8'
                  WHEN tl = '' OR NOT json_valid(tl) THEN 'not_json'
                  WHEN json_type(tl) <> 'OBJECT' THEN 'not_object'
                  WHEN NOT ({_type_checks('tl')}) THEN 'bad_type' END AS reason
      FROM t)
SELECT sequence_number, shard_id, arrival_ts, reason, data FROM c WHERE reason IS NOT NULL
"""

_ARRIVAL = "arrival_ts, length(sequence_number), sequence_number"

STREAM_RATING_ALERTS_SQL = f"""
WITH {DECODED},
past AS (SELECT business_id, avg(stars) AS past_rating FROM business_reviews WHERE {_WITH_BIZ} GROUP BY business_id),
live AS (
  SELECT sequence_number, business_id, arrival_ts, past_rating,
         avg(stars) OVER (PARTITION BY business_id ORDER BY {_ARRIVAL} ROWS 4 PRECEDING) AS recent_rating,
         row_number() OVER (PARTITION BY business_id ORDER BY {_ARRIVAL}) AS place
  FROM decoded JOIN past USING (business_id) WHERE stars IS NOT NULL AND past_rating IS NOT NULL
),
marked AS (SELECT *, place >= 5 AND recent_rating <= past_rating - 1.0 + 1e-9 AS low FROM live),
followed AS (SELECT *, lag(low, 1, false) OVER (PARTITION BY business_id ORDER BY {_ARRIVAL}) AS was_low FROM marked)
SELECT sequence_number, business_id, arrival_ts, recent_rating, past_rating FROM followed WHERE low AND NOT was_low
"""

STREAM_JOB_SQL = {
    "stream_review_report": STREAM_REVIEW_REPORT_SQL,
    "stream_rating_alerts": STREAM_RATING_ALERTS_SQL,
}

STREAM_QUERY_SQL = {
    "stream_quarantine": STREAM_QUARANTINE_SQL,
    "stream_decoded_reviews": STREAM_DECODED_REVIEWS_SQL,
    "stream_trending_keywords": STREAM_TRENDING_KEYWORDS_SQL,
    "stream_trending_keywords_per_window": STREAM_TRENDING_KEYWORDS_PER_WINDOW_SQL,
    "stream_sliding_trending_keywords": STREAM_SLIDING_TRENDING_KEYWORDS_SQL,
    "stream_realtime_ratings": STREAM_REALTIME_RATINGS_SQL,
    "stream_sentiment_counts": STREAM_SENTIMENT_COUNTS_SQL,
    "stream_label_counts_by_window": STREAM_LABEL_COUNTS_BY_WINDOW_SQL,
    "stream_replayed_records": STREAM_REPLAYED_RECORDS_SQL,
    "stream_distinct_reviews": STREAM_DISTINCT_REVIEWS_SQL,
    "stream_late_reviews": STREAM_LATE_REVIEWS_SQL,
    "stream_arrivals_by_minute": STREAM_ARRIVALS_BY_MINUTE_SQL,
    "stream_partition_skew": STREAM_PARTITION_SKEW_SQL,
}
