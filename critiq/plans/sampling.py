"""Resampled benchmark datasets from the raw line table (``review_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.operators import sampling
from critiq.session import job_dir
from critiq.sources.tables import read_table


def resample_review_files(
    spark: SparkSession, data_dir: str, seed: int = 42, targets_mib=sampling.DEFAULT_TARGETS_MIB, out_dir: str | None = None
) -> DataFrame:
    """Write a dataset of each target size and return the draws that it is made of.

    Below ``out_dir``, ``datasets/target_mib=<size>`` holds the drawn lines in order, as
    gzipped JSON Lines, and ``report`` the records and bytes of each dataset.
    """
    out = out_dir or job_dir(spark, "resampled")
    lines = read_table(spark, data_dir, "review_lines")
    sampling.resample_draws(lines, targets_mib, seed).write.parquet(f"{out}/draws")
    draws = spark.read.parquet(f"{out}/draws")
    sampling.write_datasets(lines, draws, f"{out}/datasets", compression="gzip").write.json(f"{out}/report")
    return draws
