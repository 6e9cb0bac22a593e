"""DuckDB statements that state what the result-store queries return."""

from __future__ import annotations

# Writes with the cleaned key, numbered newest first within each item.
_RANKED_WRITES = """
w AS (SELECT *, CASE WHEN starts_with(key, '''') THEN substr(key, 2) ELSE key END AS k FROM result_writes),
r AS (SELECT *, row_number() OVER (PARTITION BY store, analysis_type, k ORDER BY written_at DESC, write_id DESC) AS rn FROM w),
items AS (SELECT store, analysis_type, k AS key, value, written_at, write_id FROM r WHERE rn = 1)"""

_NUMBER = (
    "CASE WHEN regexp_full_match(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
    "THEN TRY_CAST(regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)

RESULT_STORE_UPSERT_SQL = f"WITH {_RANKED_WRITES}\nSELECT * FROM items"

EXPORT_RESULT_STORE_SQL = f"WITH {_RANKED_WRITES}\nSELECT store, analysis_type, key, value FROM items"

PARSE_RESULT_ITEMS_SQL = f"""
WITH {_RANKED_WRITES}
SELECT store, analysis_type, key,
  CASE WHEN analysis_type IN ('avg_rating', 'sentiment', 'realtime_ratings') THEN key
       WHEN analysis_type IN ('temporal_trends', 'sentiment_counts') AND contains(key, '_')
       THEN regexp_extract(key, '^(.*)_[^_]*$', 1) END AS business_id,
  CASE WHEN analysis_type = 'temporal_trends' AND contains(key, '_')
       THEN TRY_CAST(regexp_extract(key, '^.*_([^_]*)$', 1) AS INTEGER) END AS year,
  CASE WHEN analysis_type = 'sentiment_counts' AND contains(key, '_')
       THEN regexp_extract(key, '^.*_([^_]*)$', 1) END AS label,
  CASE WHEN analysis_type = 'trending_keywords' AND contains(key, '_')
       AND regexp_full_match(split_part(key, '_', 1), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
       THEN try_strptime(split_part(key, '_', 1), '%Y-%m-%d %H:%M:%S') END AS window_start,
  CASE WHEN analysis_type = 'trending_keywords' AND contains(key, '_') THEN regexp_extract(key, '^[^_]*_(.*)$', 1)
       WHEN analysis_type = 'keywords' THEN key END AS keyword,
  {_NUMBER} AS number
FROM items
"""

STORE_WRITE_HISTORY_SQL = """
WITH w AS (SELECT *, CASE WHEN starts_with(key, '''') THEN substr(key, 2) ELSE key END AS k FROM result_writes),
l AS (SELECT *, max(written_at) OVER (PARTITION BY store, analysis_type, k) AS last FROM w)
SELECT store, analysis_type, k AS key, count(*) AS writes, count(DISTINCT value) AS distinct_values,
       min(written_at) AS first_written, max(written_at) AS last_written, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE written_at = last) >= 2
         AND count(DISTINCT coalesce('v' || value, 'null')) FILTER (WHERE written_at = last) > 1 AS conflict
FROM l GROUP BY store, analysis_type, k
"""


def _store_histogram(analysis_type: str, bins: int = 20) -> str:
    return f"""
WITH {_RANKED_WRITES},
vals AS (SELECT v FROM (SELECT {_NUMBER} AS v FROM items
         WHERE store = 'review_analysis' AND analysis_type = '{analysis_type}') WHERE v IS NOT NULL AND NOT isnan(v)),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
w2 AS (SELECT lo, (hi - lo) / {bins} AS w FROM b),
binned AS (SELECT (SELECT count(*) FROM range(1, {bins}) e(j) WHERE w2.lo + e.j * w2.w <= v) AS bin FROM vals, w2),
all_bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range({bins}) r(i) WHERE (SELECT count(*) FROM vals) > 0)
SELECT a.bin, w2.lo + a.bin * w2.w AS bin_lo, w2.lo + (a.bin + 1) * w2.w AS bin_hi,
       (SELECT count(*) FROM binned x WHERE x.bin = a.bin) AS count
FROM all_bins a, w2
"""


STORE_RATING_HISTOGRAM_SQL = _store_histogram("avg_rating")
STORE_TREND_HISTOGRAM_SQL = _store_histogram("temporal_trends")

STORE_SENTIMENT_SHARES_SQL = f"""
WITH {_RANKED_WRITES},
vals AS (SELECT v FROM (SELECT {_NUMBER} AS v FROM items WHERE analysis_type = 'sentiment') WHERE v IS NOT NULL AND NOT isnan(v)),
banded AS (SELECT CASE WHEN v < 0.4 THEN 'Negative' WHEN v < 0.6 THEN 'Neutral' ELSE 'Positive' END AS band FROM vals)
SELECT band, count(*) AS count, round(100.0 * count(*) / (SELECT count(*) FROM vals), 1) AS pct
FROM banded GROUP BY band
"""

STORE_KEYWORD_RANKING_SQL = f"""
WITH {_RANKED_WRITES},
vals AS (SELECT key AS keyword, {_NUMBER} AS number FROM items WHERE analysis_type = 'keywords')
SELECT CAST(row_number() OVER (ORDER BY number DESC NULLS LAST, keyword) AS INTEGER) AS rank, keyword, number,
       CASE WHEN number IS NOT NULL THEN format('{{:,.0f}}', round(number)) END AS label
FROM vals
"""

RESULT_STORE_SYNC_SQL = f"""
WITH {_RANKED_WRITES},
o AS (SELECT *, row_number() OVER (PARTITION BY store, analysis_type, k ORDER BY written_at DESC, write_id DESC) AS place
      FROM w WHERE written_at < TIMESTAMP '2024-11-01 00:00:00'),
old AS (SELECT store, analysis_type, k AS key, value AS old_value, true AS known FROM o WHERE place = 1)
SELECT store, analysis_type, key, CASE WHEN known THEN 'update' ELSE 'insert' END AS action, old_value, value
FROM items LEFT JOIN old USING (store, analysis_type, key)
WHERE known IS NULL OR value IS DISTINCT FROM old_value
"""

RESULT_QUERY_SQL = {
    "result_store_sync": RESULT_STORE_SYNC_SQL,
    "result_store_upsert": RESULT_STORE_UPSERT_SQL,
    "export_result_store": EXPORT_RESULT_STORE_SQL,
    "parse_result_items": PARSE_RESULT_ITEMS_SQL,
    "store_write_history": STORE_WRITE_HISTORY_SQL,
    "store_rating_histogram": STORE_RATING_HISTOGRAM_SQL,
    "store_trend_histogram": STORE_TREND_HISTOGRAM_SQL,
    "store_sentiment_shares": STORE_SENTIMENT_SHARES_SQL,
    "store_keyword_ranking": STORE_KEYWORD_RANKING_SQL,
}
