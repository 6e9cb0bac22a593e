"""Queries over the raw JSON Lines table (``review_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.session import job_dir
from critiq.sources import ingest
from critiq.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines")


def raw_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines as typed records and quarantined lines, with their counts; the records."""
    out = job_dir(spark, "ingest")
    saved = ingest.save_classified(ingest.classify_lines(_lines(spark, data_dir)), f"{out}/lines")
    ingest.ingest_counts(saved).write.json(f"{out}/counts")
    return ingest.valid_records(saved, ["line_id", "source_file"])


def line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = ingest.classify_lines(_lines(spark, data_dir))
    return ingest.rejects(classified, ["line_id", "source_file"])


def line_validation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.line_validation_audit(_lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.repeated_lines(_lines(spark, data_dir))


def line_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of valid, invalid and blank lines, as the ingest step reports them."""
    return ingest.ingest_counts(ingest.classify_lines(_lines(spark, data_dir)))
