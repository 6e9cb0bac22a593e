"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from critiq.schema import REVIEW_SCHEMA
from critiq.sources.ingest import classify_lines, valid_records


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed review records (``business_reviews``), with the fixed nine fields."""
    return spark.read.schema(REVIEW_SCHEMA).parquet(table_path(data_dir, "business_reviews"))


def read_review_json(spark: SparkSession, path: str) -> DataFrame:
    """The valid reviews of JSON Lines files at any Hadoop URI, with the fixed nine fields."""
    return valid_records(classify_lines(spark.read.text(path).withColumnRenamed("value", "line")))


def stream_path(path: str) -> str:
    """``path`` as a file stream takes it: one Parquet file becomes a glob that matches it alone."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/{{{name}}}" if folder and name.endswith(".parquet") else path


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has written the folder ``path`` to its end."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
