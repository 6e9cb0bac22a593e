"""Key-value result items: merging logged puts, typing keys and values, export.

An item is (store, analysis_type, key); a later put replaces it.  Keys lose one
leading apostrophe, an artefact of spreadsheet exports.  Values are text and
are kept as written; ``number_of`` reads them as numbers where that is wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.dates import utc_from_text
from critiq.functions.ranking import global_rank
from critiq.operators.histograms import band_shares, equal_width_histogram

ITEM = ["store", "analysis_type", "key"]
BATCH_STORE = "review_analysis"
STREAM_STORE = "review_analysis_stream"

# Plain or exponent decimal notation.
_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def clean_key(key: Column) -> Column:
    """The key without one leading apostrophe."""
    return F.when(key.startswith("'"), F.substr(key, F.lit(2))).otherwise(key)


def number_of(value: Column) -> Column:
    """A value read as a decimal number; null for 'None', 'nan', empty or other text."""
    v = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.when(v.rlike(_NUMBER_PATTERN), v.try_cast("double"))


def current_items(writes: DataFrame) -> DataFrame:
    """The latest write of every item: greatest written_at, then write_id.

    ``max_by`` is associative and commutative, so merging writes in rounds, in
    any order, gives the same items, and an older write changes nothing.
    """
    latest = F.max_by(
        F.struct("value", "written_at", "write_id"), F.struct("written_at", "write_id")
    )
    return (
        writes.withColumn("key", clean_key(F.col("key")))
        .groupBy(*ITEM)
        .agg(latest.alias("cur"))
        .select(*ITEM, "cur.value", "cur.written_at", "cur.write_id")
    )


def upsert(items: DataFrame, writes: DataFrame) -> DataFrame:
    """Merge new ``writes`` into the current ``items`` (both with the item columns)."""
    cols = ITEM + ["value", "written_at", "write_id"]
    return current_items(items.select(*cols).unionByName(writes.select(*cols)))


def changed_items(writes: DataFrame, since: Column) -> DataFrame:
    """Current items that a store lacks (``insert``) or holds at another value (``update``).

    The store holds the items of all writes before ``since``. Values compare as
    text, null only with null. Both states come from one aggregation over the writes.
    """
    write = F.struct("written_at", "write_id", "value")
    both = (
        writes.withColumn("key", clean_key(F.col("key")))
        .groupBy(*ITEM)
        .agg(F.max(write).alias("now"), F.max(F.when(F.col("written_at") < since, write)).alias("old"))
    )
    changed = F.col("old").isNull() | ~F.col("old.value").eqNullSafe(F.col("now.value"))
    action = F.when(F.col("old").isNull(), "insert").otherwise("update").alias("action")
    return both.where(changed).select(*ITEM, action, F.col("old.value").alias("old_value"), "now.value")


def save_items(items: DataFrame, path: str) -> None:
    """Keep the merged items as a Parquet table."""
    items.write.mode("overwrite").parquet(path)


def parse_items(items: DataFrame) -> DataFrame:
    """Split each key into its parts by analysis type and read each value.

    Business keys split at the last '_' (ids may contain '_'); window keys at
    the first '_' (keywords may contain '_').
    """
    t = F.col("analysis_type")
    key = F.col("key")
    last_head = F.regexp_extract(key, r"(?s)^(.*)_[^_]*$", 1)
    last_tail = F.regexp_extract(key, r"(?s)^.*_([^_]*)$", 1)
    has_us = key.contains("_")
    first_head = F.substring_index(key, "_", 1)
    first_tail = F.regexp_extract(key, r"(?s)^[^_]*_(.*)$", 1)
    business = (
        F.when(t.isin("avg_rating", "sentiment", "realtime_ratings"), key)
        .when(t.isin("temporal_trends", "sentiment_counts") & has_us, last_head)
    )
    year = F.when((t == "temporal_trends") & has_us, last_tail.try_cast("int"))
    label = F.when((t == "sentiment_counts") & has_us, last_tail)
    window_start = F.when(
        (t == "trending_keywords") & has_us,
        F.when(
            first_head.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
            utc_from_text(first_head),
        ),
    )
    keyword = F.when((t == "trending_keywords") & has_us, first_tail).when(t == "keywords", key)
    return items.select(
        *ITEM,
        business.alias("business_id"),
        year.alias("year"),
        label.alias("label"),
        window_start.alias("window_start"),
        keyword.alias("keyword"),
        number_of(F.col("value")).alias("number"),
    )


def write_history(writes: DataFrame) -> DataFrame:
    """Per item: writes, distinct values, first/last write, runs and conflicts.

    A conflict is two or more writes sharing the latest written_at with not all
    the same value (null counts as a value): the greatest and the smallest value
    of that moment then differ.  All of it is one aggregation, so an item with
    very many writes is combined before the shuffle.
    """
    at, value = F.col("written_at"), F.col("value")
    greatest = F.max(F.when(at.isNotNull(), F.struct(at, value)))
    smallest = F.min(F.when(at.isNotNull(), F.struct((-F.unix_micros(at)).alias("age"), value)))
    return (
        writes.withColumn("key", clean_key(F.col("key")))
        .groupBy(*ITEM)
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
            F.count_distinct("run_id").alias("runs"),
            (~greatest["value"].eqNullSafe(smallest["value"])).alias("conflict"),
        )
    )


# CSV options under which every string survives a write and a read: standard
# quote doubling, no trimming, and null (an unquoted empty field) kept apart
# from the empty string (a quoted empty field).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}
EXPORT_SCHEMA = "key string, value string, store string, analysis_type string"


def export_items(items: DataFrame, path: str) -> None:
    """Write one headed CSV folder per store and analysis type, replacing old output."""
    (
        items.select("store", "analysis_type", "key", "value")
        .write.mode("overwrite")
        .partitionBy("store", "analysis_type")
        .options(**CSV_WRITE_OPTIONS)
        .csv(path)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by ``export_items`` back into item rows."""
    df = spark.read.schema(EXPORT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)
    return df.select("store", "analysis_type", "key", "value")


def store_values(items: DataFrame, analysis_type: str, store: str | None = None) -> DataFrame:
    cond = F.col("analysis_type") == analysis_type
    if store is not None:
        cond = cond & (F.col("store") == store)
    return items.where(cond).select("key", number_of(F.col("value")).alias("number"))


def store_histogram(items: DataFrame, analysis_type: str, bins: int = 20) -> DataFrame:
    return equal_width_histogram(store_values(items, analysis_type, BATCH_STORE), "number", bins)


def store_sentiment_shares(
    items: DataFrame, negative_below: float = 0.4, positive_from: float = 0.6
) -> DataFrame:
    return band_shares(store_values(items, "sentiment"), "number", negative_below, positive_from)


def store_keyword_ranking(items: DataFrame) -> DataFrame:
    """Stored keyword counts ranked by number (nulls last), then keyword."""
    vals = store_values(items, "keywords").withColumnRenamed("key", "keyword")
    ranked = global_rank(vals, [F.col("number").desc_nulls_last(), F.col("keyword").asc()])
    label = F.when(
        F.col("number").isNotNull(), F.format_number(F.round(F.col("number"), 0), 0)
    )
    return ranked.select("rank", "keyword", "number", label.alias("label"))
