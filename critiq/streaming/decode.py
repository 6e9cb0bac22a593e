"""Decoding stream records into typed reviews, with a quarantine for the rest.

A record decodes when its ``data`` is valid UTF-8 holding one JSON object whose
review fields have the right JSON types, by the same rule as raw lines
(``critiq.sources.ingest``).  The same expressions work on static and on
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.dates import review_time
from critiq.schema import REVIEW_FIELDS, STREAM_RECORD_SCHEMA
from critiq.sources.ingest import classify_json, keep_status, trim_outer
from critiq.sources.tables import stream_path

META = ["sequence_number", "shard_id", "partition_key", "arrival_ts"]


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``status`` (``valid``/``invalid``), ``reason``, the fields and ``event_ts``."""
    text = F.col("data").cast("string")
    staged = records.select(
        *META,
        "data",
        F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias("_utf8"),
        trim_outer(text).alias("_text"),
    )
    # Invalid UTF-8 is never parsed: its text is replaced by an empty string
    # and its reason set below.
    staged = staged.withColumn("_text", F.when(F.col("_utf8"), F.col("_text")).otherwise(F.lit("")))
    parsed = classify_json(staged, "_text")
    reason = (
        F.when(~F.col("_utf8"), F.lit("invalid_utf8"))
        .when(F.col("status") == "blank", F.lit("not_json"))
        .otherwise(F.col("reason"))
    )
    out = parsed.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("invalid"))
    )
    return out.drop("_utf8", "_text").withColumn("event_ts", review_time(F.col("date")))


def decoded_reviews(classified: DataFrame) -> DataFrame:
    """Typed review rows of the decodable records, with arrival metadata."""
    return keep_status(classified, "valid", [*META, *REVIEW_FIELDS, "event_ts"])


def quarantine(classified: DataFrame) -> DataFrame:
    """Undecodable records with their sequence number and reason."""
    return keep_status(classified, "invalid", ["sequence_number", "shard_id", "arrival_ts", "reason", "data"])


def read_record_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The record stream as a streaming DataFrame, from its oldest record.

    ``fmt`` and ``options`` select any streaming source; for connectors such as
    a Kinesis source the path is ignored and the options name the stream.  For
    file sources, ``path`` may be one file: it is read through a glob that
    matches exactly that file.  A micro-batch takes at most the given number of
    files, or files of the given size together (always one at least).
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if fmt in ("parquet", "json", "csv", "orc", "text"):
        reader = reader.schema(STREAM_RECORD_SCHEMA)
        return reader.load(stream_path(path))
    return reader.load()
