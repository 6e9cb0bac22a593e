"""DuckDB statements that state what the run-log queries return."""

from __future__ import annotations

_TP = ("CASE WHEN processed_count IS NULL OR latency_s IS NULL THEN NULL "
       "WHEN latency_s > 0 THEN processed_count / latency_s ELSE 0.0 END")

RUN_THROUGHPUT_SQL = f"SELECT log_id, run_id, task, {_TP} AS throughput FROM run_log"

RUN_SUMMARY_SQL = f"""
WITH s AS (SELECT *, {_TP} AS tp FROM run_log WHERE job IN ('batch', 'sequential') AND task <> 'MapReduce Total')
SELECT 'size' AS grouping, data_size AS group_value, processing, count(*) AS steps,
       avg(latency_s) AS mean_latency, avg(tp) AS mean_throughput
FROM s WHERE data_size IS NOT NULL GROUP BY data_size, processing
UNION ALL
SELECT 'task', task, processing, count(*), avg(latency_s), avg(tp) FROM s GROUP BY task, processing
"""

SPEEDUP_MATRIX_SQL = """
WITH s AS (SELECT * FROM run_log
           WHERE ((processing = 'Parallel' AND job = 'batch') OR (processing = 'Sequential' AND job = 'sequential'))
             AND task <> 'MapReduce Total' AND latency_s > 0),
m AS (SELECT task, data_size,
             avg(latency_s) FILTER (WHERE processing = 'Sequential') / avg(latency_s) FILTER (WHERE processing = 'Parallel') AS sp
      FROM s GROUP BY task, data_size)
SELECT task,
       max(sp) FILTER (WHERE data_size = '500MB') AS size_500mb,
       max(sp) FILTER (WHERE data_size = '1024MB') AS size_1024mb,
       max(sp) FILTER (WHERE data_size = '2048MB') AS size_2048mb,
       max(sp) FILTER (WHERE data_size = '3072MB') AS size_3072mb,
       max(sp) FILTER (WHERE data_size = '5000MB') AS size_5000mb
FROM m GROUP BY task
"""

RUN_TOTALS_SQL = """
SELECT run_id, min(job) AS job, count(*) AS steps, min(logged_at) AS started, max(logged_at) AS ended,
       sum(latency_s) AS total_latency_s, max(processed_count) AS records
FROM run_log GROUP BY run_id
"""

STREAM_BATCH_LATENCY_SQL = """
SELECT run_id, count(DISTINCT batch_id) AS batches, CAST(sum(processed_count) AS BIGINT) AS records,
       avg(latency_s) AS mean_latency_s, max(latency_s) AS max_latency_s,
       CASE WHEN sum(latency_s) > 0 THEN sum(processed_count) / sum(latency_s) ELSE 0.0 END AS throughput
FROM run_log WHERE job = 'stream' AND ends_with(task, ' Total') GROUP BY run_id
"""

STREAM_PROGRESS_SUMMARY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY run_id, batch_id ORDER BY sampled_at) AS rn FROM stream_progress),
f AS (SELECT * FROM r WHERE rn = 1)
SELECT f.run_id, count(*) AS batches, max(batch_id) - min(batch_id) + 1 - count(*) AS missed,
       avg(input_rows_per_second) AS mean_input_rate, avg(processed_rows_per_second) AS mean_processed_rate,
       any_value(a.mx) AS max_trigger_ms, any_value(a.s0) AS first_sample, any_value(a.s1) AS last_sample
FROM f JOIN (SELECT run_id, max(trigger_execution_ms) AS mx, min(sampled_at) AS s0, max(sampled_at) AS s1
             FROM stream_progress GROUP BY run_id) a ON a.run_id = f.run_id
GROUP BY f.run_id
"""

RUNLOG_QUERY_SQL = {
    "run_throughput": RUN_THROUGHPUT_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "speedup_matrix": SPEEDUP_MATRIX_SQL,
    "run_totals": RUN_TOTALS_SQL,
    "stream_batch_latency": STREAM_BATCH_LATENCY_SQL,
    "stream_progress_summary": STREAM_PROGRESS_SUMMARY_SQL,
}
