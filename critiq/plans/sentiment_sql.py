"""DuckDB statement for the lexicon hit counts (the scores themselves have no SQL form)."""

from __future__ import annotations

from critiq.plans.stream_sql import _TOKENS

LEXICON_TOKEN_HITS_SQL = f"""
WITH t AS (SELECT business_id, unnest(coalesce({_TOKENS}, [NULL])) AS token FROM business_reviews
           WHERE business_id IS NOT NULL AND business_id <> '')
SELECT business_id, count(t.token) AS tokens, count(l.token) AS hits,
       coalesce(sum(l.mean_valence), 0.0) AS valence_sum,
       CASE WHEN count(t.token) > 0 THEN count(l.token) / count(t.token) END AS hit_share
FROM t LEFT JOIN sentiment_lexicon l ON l.token = t.token GROUP BY business_id
"""

SENTIMENT_QUERY_SQL = {"lexicon_token_hits": LEXICON_TOKEN_HITS_SQL}
