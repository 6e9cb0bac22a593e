"""Queries over run logs (``run_log``) and stream progress samples (``stream_progress``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.operators import runlog
from critiq.sources.tables import read_table


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_throughput(read_table(spark, data_dir, "run_log"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_summary(read_table(spark, data_dir, "run_log"))


def speedup_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.speedup_matrix(read_table(spark, data_dir, "run_log"))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_totals(read_table(spark, data_dir, "run_log"))


def stream_batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.stream_batch_latency(read_table(spark, data_dir, "run_log"))


def stream_progress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.stream_progress_summary(read_table(spark, data_dir, "stream_progress"))
