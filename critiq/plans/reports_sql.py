"""DuckDB statements for the report queries.

The raw-line report is stated in full.  For the batch report every analysis but
sentiment is stated; sentiment values come from the lexicon scorer, which has
no SQL form, so only their keys are listed.
"""

from __future__ import annotations

from critiq.plans.lines_sql import CLASSIFIED_LINES
from critiq.plans.reviews_sql import _KEYWORDS, _TIMED

_WITH_BIZ = "business_id IS NOT NULL AND business_id <> ''"


def _rating_items(source: str, stars: str) -> str:
    return f"""
SELECT 'avg_rating' AS analysis_type, business_id AS key, CAST(avg({stars}) AS VARCHAR) AS value
FROM {source} WHERE {_WITH_BIZ} GROUP BY business_id
UNION ALL
SELECT 'temporal_trends', business_id || '_' || CAST(year(event_ts) AS VARCHAR), CAST(avg({stars}) AS VARCHAR)
FROM {source} WHERE {_WITH_BIZ} AND event_ts IS NOT NULL GROUP BY business_id, year(event_ts)"""


def _keyword_items(kw: str) -> str:
    return f"""
SELECT 'keywords', keyword, CAST(count AS VARCHAR) FROM (
  SELECT keyword, count(*) AS count FROM (SELECT unnest(keywords) AS keyword FROM {kw}) GROUP BY keyword
  ORDER BY count DESC, keyword LIMIT 10)"""


BATCH_REVIEW_REPORT_WITHOUT_SENTIMENT_SQL = f"""
WITH {_TIMED}, {_KEYWORDS}
{_rating_items('timed', 'stars')}
UNION ALL
{_keyword_items('kw')}
UNION ALL
SELECT 'sentiment', business_id, NULL FROM business_reviews WHERE {_WITH_BIZ} GROUP BY business_id
"""

_VALID = """
valid AS (
  SELECT json_extract_string(tl, '$.business_id') AS business_id,
         coalesce(TRY_CAST(json_extract_string(tl, '$.stars') AS DOUBLE), 0.0) AS stars0,
         json_extract_string(tl, '$.text') AS text,
         json_extract_string(tl, '$.date') AS date
  FROM c WHERE cls = 'valid')"""

RAW_LINE_REVIEW_REPORT_SQL = (
    f"WITH {CLASSIFIED_LINES}, {_VALID}, "
    + _TIMED.replace("FROM business_reviews", "FROM valid")
    + ", "
    + _KEYWORDS.replace("FROM business_reviews", "FROM valid")
    + _rating_items("timed", "stars0")
    + "\nUNION ALL\n"
    + _keyword_items("kw")
    + """
UNION ALL
SELECT 'ingest', 'valid_records', CAST(count(*) FILTER (WHERE cls = 'valid') AS VARCHAR) FROM c
UNION ALL
SELECT 'ingest', 'invalid_records', CAST(count(*) FILTER (WHERE cls NOT IN ('valid', 'blank')) AS VARCHAR) FROM c
"""
)

REPORT_QUERY_SQL = {"raw_line_review_report": RAW_LINE_REVIEW_REPORT_SQL}
