"""Queries over the logged puts of the result stores (``result_writes``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.dates import utc_from_text
from critiq.operators import results
from critiq.session import job_dir
from critiq.sources.results import ItemStore
from critiq.sources.store_sync import CHANGE_SCHEMA, AcceptAllStore, sync_store
from critiq.sources.tables import read_table


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.current_items(read_table(spark, data_dir, "result_writes"))


def result_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the puts into a table of current items, which ``results.upsert`` takes later puts into."""
    path = job_dir(spark, "result-store")
    results.save_items(_items(spark, data_dir), path)
    return spark.read.parquet(path)


def parse_result_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.parse_items(_items(spark, data_dir))


def store_write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.write_history(read_table(spark, data_dir, "result_writes"))


def export_result_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the current items as CSV and return them as read back.

    Without ``path`` the export goes to a new folder below the shared
    checkpoint folder.
    """
    target = path or job_dir(spark, "result-export")
    results.export_items(_items(spark, data_dir), target)
    return results.read_export(spark, target)


def store_rating_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return results.store_histogram(_items(spark, data_dir), "avg_rating", bins)


def store_trend_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return results.store_histogram(_items(spark, data_dir), "temporal_trends", bins)


def store_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.store_sentiment_shares(_items(spark, data_dir))


def store_keyword_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.store_keyword_ranking(_items(spark, data_dir))


def result_store_sync(
    spark: SparkSession,
    data_dir: str,
    since: str = "2024-11-01 00:00:00",
    client_for: Callable[[str], ItemStore] = lambda store: AcceptAllStore(),
) -> DataFrame:
    """Put the items that are new or changed since ``since`` (UTC) into an external store, once, and return them."""
    changes = results.changed_items(read_table(spark, data_dir, "result_writes"), utc_from_text(F.lit(since)))
    ledger = sync_store(changes, job_dir(spark, "store-sync"), client_for)
    return ledger.select(*[field.split()[0] for field in CHANGE_SCHEMA.split(", ")])
