"""The batch report and the raw-line report: jobs with sinks, and queries that run them."""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.operators import report, results
from critiq.operators.runlog import throughput
from critiq.session import job_dir
from critiq.sources import ingest
from critiq.sources.results import ItemStore, put_items
from critiq.sources.sinks import write_csv
from critiq.sources.tables import read_reviews, read_table

ITEM_SCHEMA = "analysis_type string, key string, value string"


def batch_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job over ``business_reviews`` and return its result items."""
    out = job_dir(spark, "batch-report")
    run_batch_report(read_reviews(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"), out, run_id=1)
    return spark.read.parquet(f"{out}/store_writes/run_id=1").select("analysis_type", "key", "value")


def raw_line_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the single-pass job over ``review_lines`` and return its result items."""
    out = job_dir(spark, "line-report")
    log = run_raw_line_report(spark, read_table(spark, data_dir, "review_lines"), out)
    names = [entry["analysis_type"] for entry in log if entry["analysis_type"] != "Total"]
    files = [f"{out}/{name}" for name in names]
    return spark.read.schema(ITEM_SCHEMA).options(**results.CSV_READ_OPTIONS).csv(files)


def _log_row(spark: SparkSession, name: str, count: int, latency: float) -> DataFrame:
    df = spark.createDataFrame(
        [(name, count, latency)], "analysis_type string, processed_count long, latency double"
    )
    return df.withColumn("throughput", throughput(F.col("processed_count"), F.col("latency")))


def run_batch_report(
    reviews: DataFrame,
    lexicon: DataFrame,
    out_dir: str,
    run_id: int,
    k: int = 10,
    previous_run: int | None = None,
    store_factory: Callable[[], ItemStore] | None = None,
) -> DataFrame:
    """The batch job: compute the four analyses of typed reviews, write each as
    its own CSV folder (replacing earlier output), upsert every item into the
    batch result store and log count, latency and throughput per analysis.
    Returns the run log.

    Layout below ``out_dir``: ``<analysis>/`` CSV folders, ``store/run_id=<id>/``
    the current items, ``store_writes/run_id=<id>/`` this run's puts and
    ``run_log/run_id=<id>/``.  The store starts from that of ``previous_run``.
    With a ``store_factory``, items also go to the external store it opens.
    """
    spark = reviews.sparkSession
    start = time.time()
    record_count = reviews.count()
    logs = []
    written = []
    for name, part in report.batch_report_parts(reviews, lexicon, k).items():
        t0 = time.time()
        items = part.persist()
        write_csv(items, f"{out_dir}/{name}")
        written.append(items)
        logs.append(_log_row(spark, name, record_count, time.time() - t0))
    report.union_all({str(i): w for i, w in enumerate(written)}).select(
        F.lit(results.BATCH_STORE).alias("store"),
        "analysis_type",
        "key",
        "value",
        F.current_timestamp().alias("written_at"),
        F.monotonically_increasing_id().alias("write_id"),
    ).write.mode("overwrite").parquet(f"{out_dir}/store_writes/run_id={run_id}")
    for w in written:
        w.unpersist()
    puts = spark.read.parquet(f"{out_dir}/store_writes/run_id={run_id}")
    if previous_run is None:
        items = results.current_items(puts)
    else:
        items = results.upsert(spark.read.parquet(f"{out_dir}/store/run_id={previous_run}"), puts)
    results.save_items(items, f"{out_dir}/store/run_id={run_id}")
    if store_factory:
        put_items(puts, store_factory)
    logs.append(_log_row(spark, "MapReduce Total", record_count, time.time() - start))
    log = report.union_all({str(i): df for i, df in enumerate(logs)})
    log.write.mode("overwrite").parquet(f"{out_dir}/run_log/run_id={run_id}")
    return spark.read.parquet(f"{out_dir}/run_log/run_id={run_id}")


def run_raw_line_report(spark: SparkSession, lines: DataFrame, out_dir: str, k: int = 10) -> list[dict]:
    """The single-pass job over raw lines: skip and log invalid lines, compute
    ratings (missing stars as 0.0), keywords and yearly trends, write each result
    as one headed CSV file and the run log as one JSON array.  Returns the log.
    ``out_dir`` must be new: the parsed lines are kept there as a table.
    """
    start = time.time()
    saved = ingest.save_classified(ingest.classify_lines(lines), f"{out_dir}/lines")
    ingest.rejects(saved, ["line_id", "source_file"]).write.parquet(f"{out_dir}/skipped_lines")
    counts = ingest.ingest_counts(saved)
    records = ingest.valid_records(saved)
    valid = counts.first()["valid"]
    log = []
    for name, part in report.raw_line_report_parts(records, counts, k).items():
        t0 = time.time()
        write_csv(part, f"{out_dir}/{name}", single_file=True)
        latency = time.time() - t0
        log.append(
            {
                "analysis_type": name,
                "processed_count": valid,
                "latency": latency,
                "throughput": valid / latency if latency > 0 else 0.0,
            }
        )
    total = time.time() - start
    log.append(
        {"analysis_type": "Total", "processed_count": valid, "latency": total,
         "throughput": valid / total if total > 0 else 0.0}
    )
    spark.createDataFrame([(json.dumps(log),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{out_dir}/run_log")
    return log
