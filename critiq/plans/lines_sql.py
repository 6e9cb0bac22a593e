"""DuckDB statements that state what the raw-line queries return.

The line rules are restated with DuckDB's JSON functions, an implementation
independent of the one the queries use.
"""

from __future__ import annotations

_STRINGS = ("review_id", "user_id", "business_id", "text", "date")
_INTS = ("useful", "funny", "cool")


def _type_checks(src: str) -> str:
    checks = [f"coalesce(json_type({src}, '$.{f}'), 'NULL') IN ('NULL', 'VARCHAR')" for f in _STRINGS]
    checks.append(f"coalesce(json_type({src}, '$.stars'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')")
    for f in _INTS:
        checks.append(
            f"(coalesce(json_type({src}, '$.{f}'), 'NULL') = 'NULL' OR (json_type({src}, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract_string({src}, '$.{f}') AS INTEGER) IS NOT NULL))"
        )
    return " AND ".join(checks)


# Every line with its trimmed text and its class: blank, valid or a reject reason.
CLASSIFIED_LINES = rf"""
t AS (SELECT *, trim(line, chr(32) || chr(9) || chr(10) || chr(13)) AS tl FROM review_lines),
c AS (
  SELECT *, CASE WHEN tl = '' THEN 'blank'
                 WHEN NOT json_valid(tl) THEN 'not_json'
                 WHEN json_type(tl) <> 'OBJECT' THEN 'not_object'
                 WHEN NOT ({_type_checks('tl')}) THEN 'bad_type'
                 ELSE 'valid' END AS cls
  FROM t
)"""

RAW_REVIEW_INGEST_SQL = f"""
WITH {CLASSIFIED_LINES}
SELECT line_id, source_file,
       json_extract_string(tl, '$.review_id') AS review_id,
       json_extract_string(tl, '$.user_id') AS user_id,
       json_extract_string(tl, '$.business_id') AS business_id,
       TRY_CAST(json_extract_string(tl, '$.stars') AS DOUBLE) AS stars,
       TRY_CAST(json_extract_string(tl, '$.useful') AS INTEGER) AS useful,
       TRY_CAST(json_extract_string(tl, '$.funny') AS INTEGER) AS funny,
       TRY_CAST(json_extract_string(tl, '$.cool') AS INTEGER) AS cool,
       json_extract_string(tl, '$.text') AS text,
       json_extract_string(tl, '$.date') AS date
FROM c WHERE cls = 'valid'
"""

LINE_REJECTS_SQL = f"""
WITH {CLASSIFIED_LINES}
SELECT line_id, source_file, line, cls AS reason FROM c WHERE cls NOT IN ('blank', 'valid')
"""

LINE_VALIDATION_AUDIT_SQL = f"""
WITH {CLASSIFIED_LINES},
firsts AS (SELECT line, min(line_id) AS first_id FROM review_lines GROUP BY line)
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE cls = 'blank') AS blank,
       count(*) FILTER (WHERE cls = 'valid') AS valid,
       count(*) FILTER (WHERE cls NOT IN ('blank', 'valid')) AS invalid,
       count(*) FILTER (WHERE octet_length(encode(tl)) > 1048576) AS oversized,
       count(*) FILTER (WHERE c.line_id > f.first_id) AS repeated
FROM c JOIN firsts f ON c.line = f.line
GROUP BY source_file
"""

REPEATED_LINES_SQL = r"""
SELECT min(line_id) AS first_line_id, count(*) AS copies, octet_length(encode(line)) AS bytes
FROM review_lines WHERE NOT regexp_full_match(line, '\s*')
GROUP BY line HAVING count(*) >= 2
"""

LINE_INGEST_COUNTS_SQL = f"""
WITH {CLASSIFIED_LINES}
SELECT count(*) FILTER (WHERE cls = 'valid') AS valid,
       count(*) FILTER (WHERE cls NOT IN ('valid', 'blank')) AS invalid,
       count(*) FILTER (WHERE cls = 'blank') AS blank
FROM c
"""

LINE_QUERY_SQL = {
    "line_ingest_counts": LINE_INGEST_COUNTS_SQL,
    "raw_review_ingest": RAW_REVIEW_INGEST_SQL,
    "line_rejects": LINE_REJECTS_SQL,
    "line_validation_audit": LINE_VALIDATION_AUDIT_SQL,
    "repeated_lines": REPEATED_LINES_SQL,
}
