"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below ``spark.checkpoint.dir`` that no other run uses."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def folder_uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it, for files that tasks write themselves."""
    return pyarrow.fs.FileSystem.from_uri(folder_uri(path))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table and return it as read back.

    This cuts the lineage: later steps read files, which outlive any executor.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Buckets of 32,768 bits in a bitmap of keys; all together take 8 MB.
BUCKETS = 2048


def _bit(key: Column) -> Column:
    return F.pmod(key, F.lit(BUCKETS * 32_768)) + 1


def with_possible(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``df`` with ``__possible``: false where ``key`` is certainly not in ``keys``.

    ``keys`` has one column of longs. They become a bitmap of fixed size, which is sent to every
    task, so that a following join shuffles little but the rows it needs. With
    more than some ten million keys the bitmap tells less, and more rows are shuffled.
    """
    bit = _bit(F.col(keys.columns[0]))
    bits = keys.groupBy(F.bitmap_bucket_number(bit).alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("__bits"))
    at = F.bitmap_bit_position(_bit(key)).cast("int")
    placed = df.withColumn("__bucket", F.bitmap_bucket_number(_bit(key))).join(F.broadcast(keep(bits, "bitmap")), "__bucket", "left")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    return placed.withColumn("__possible", F.coalesce(known, F.lit(False))).drop("__bucket", "__bits")
