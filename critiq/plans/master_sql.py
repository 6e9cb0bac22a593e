"""DuckDB statement of the master review table: one version of each review."""

from __future__ import annotations

from critiq.plans.lines_sql import RAW_REVIEW_INGEST_SQL
from critiq.plans.stream_sql import DECODED, _event_ts

_FIELDS = "review_id, user_id, business_id, stars, useful, funny, cool, text, date"

REVIEW_MASTER_TABLE_SQL = f"""
WITH {DECODED},
lines AS ({RAW_REVIEW_INGEST_SQL}),
every AS (
  SELECT {_FIELDS}, 'file' AS source, NULL AS arrival_ts, NULL AS sequence_number, line_id FROM lines
  UNION ALL SELECT {_FIELDS}, 'stream', arrival_ts, sequence_number, NULL FROM decoded
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY review_id) AS copies,
         row_number() OVER (PARTITION BY review_id ORDER BY source DESC, arrival_ts DESC, length(sequence_number) DESC,
                            sequence_number DESC, line_id DESC) AS place
  FROM every WHERE review_id <> ''
)
SELECT {_FIELDS}, source, copies, CAST(year({_event_ts('date')}) AS INTEGER) AS year FROM ranked WHERE place = 1
"""

MASTER_QUERY_SQL = {"review_master_table": REVIEW_MASTER_TABLE_SQL}
