"""DuckDB statement for the producer's delivery report with a sink that accepts everything."""

from __future__ import annotations

PUBLISH_REVIEW_STREAM_SQL = r"""
WITH t AS (SELECT line_id, trim(line, chr(32) || chr(9) || chr(10) || chr(13)) AS tl FROM review_lines),
c AS (SELECT line_id, tl,
             CASE WHEN octet_length(encode(tl)) > 1048576 THEN 'oversized'
                  WHEN NOT json_valid(tl) OR json_type(tl) <> 'OBJECT' THEN 'invalid'
                  ELSE 'sent' END AS status
      FROM t WHERE tl <> '')
SELECT line_id, status,
       CASE WHEN status = 'sent' THEN
         CASE WHEN json_type(tl, '$.business_id') = 'VARCHAR' AND json_extract_string(tl, '$.business_id') <> ''
              THEN json_extract_string(tl, '$.business_id') ELSE 'default_partition' END END AS partition_key,
       CASE WHEN status = 'sent' THEN encode(tl) END AS data
FROM c
"""

# Incremental publishing ends with the same report as one uninterrupted run.
PUBLISH_QUERY_SQL = {
    "publish_review_stream": PUBLISH_REVIEW_STREAM_SQL,
    "resumable_publish": PUBLISH_REVIEW_STREAM_SQL,
}
