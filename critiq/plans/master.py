"""The master review table, built from the raw lines and the record stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.session import job_dir
from critiq.sources.master import MasterTable
from critiq.sources.tables import read_table


def review_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in all files, then the stream, and return one version of each review."""
    table = MasterTable(spark, job_dir(spark, "master-table"))
    table.merge(1, lines=read_table(spark, data_dir, "review_lines"))
    table.merge(2, records=read_table(spark, data_dir, "review_stream"))
    return table.read()
