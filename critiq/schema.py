"""Fixed schemas of the review record and of the tables around it."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine-field review record, every field nullable.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("business_id", T.StringType(), True),
        T.StructField("stars", T.DoubleType(), True),
        T.StructField("useful", T.IntegerType(), True),
        T.StructField("funny", T.IntegerType(), True),
        T.StructField("cool", T.IntegerType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
    ]
)

REVIEW_FIELDS = [f.name for f in REVIEW_SCHEMA.fields]
STRING_FIELDS = ["review_id", "user_id", "business_id", "text", "date"]
INTEGER_FIELDS = ["useful", "funny", "cool"]
NUMBER_FIELDS = ["stars"]

# Key-value result items as the result stores hold them.
RESULT_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("analysis_type", T.StringType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# One row per timed step of a job run.
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("analysis_type", T.StringType(), True),
        T.StructField("processed_count", T.LongType(), True),
        T.StructField("latency", T.DoubleType(), True),
        T.StructField("throughput", T.DoubleType(), True),
    ]
)

# A record of the review stream: one review as UTF-8 JSON plus its key.
STREAM_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.StringType(), True),
        T.StructField("shard_id", T.StringType(), True),
        T.StructField("partition_key", T.StringType(), True),
        T.StructField("arrival_ts", T.TimestampType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)
