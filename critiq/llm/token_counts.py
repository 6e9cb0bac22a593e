"""Token counts with a cache that is keyed by content and tokenizer.

The cache is a Parquet table (``content``, ``tokenizer``, ``n_tokens``) that
jobs share and extend: only texts it does not hold are encoded, each distinct
one once, and their counts are appended.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.llm.arrow import with_text_columns
from critiq.llm.vocab import load_counter

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def tokenizer_digest(path: str, words_apart: bool) -> str:
    """Names a tokenizer file's content and how texts are normalised for it."""
    with open(path, "rb") as f:
        return f"{hashlib.file_digest(f, 'sha256').hexdigest()}-{'words' if words_apart else 'text'}"


def read_cache(spark, path: str) -> DataFrame:
    """The cached counts; a cache that does not exist yet is empty."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    cache: str,
    limit: int = 2048,
    words_apart: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """Bytes and tokens of each text, and whether the tokens exceed ``limit``.

    ``tokenizer`` is a file that each executor can open. ``words_apart`` states
    that its tokens never hold white space; texts that differ in white space
    only then share one cache entry. Null texts count as empty. Every input row
    gives a row with ``columns`` of the input, ``n_bytes``, ``n_tokens`` and
    ``over_limit``; input columns of these names are replaced.
    """
    columns = [c for c in columns or ["doc_id"] if c not in ("n_bytes", "n_tokens", "over_limit")]
    version = tokenizer_digest(tokenizer, words_apart)
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")) if words_apart else text
    content = F.unhex(F.sha2(plain, 256)).alias("__content")

    def start():
        count = load_counter(tokenizer, words_apart)

        def compute(column: pa.Array) -> list:
            return [count(column.to_pylist())]

        return compute

    known = read_cache(docs.sparkSession, cache).where(F.col("tokenizer") == version)
    texts = docs.select(content, text.alias("text")).dropDuplicates(["__content"])
    misses = texts.join(known, texts["__content"] == known["content"], "left_anti")
    counted = with_text_columns(misses, "text", ["__content"], "n_tokens long", start)
    counted = counted.select(F.col("__content").alias("content"), F.lit(version).alias("tokenizer"), "n_tokens")
    counted.write.mode("append").parquet(cache)

    counts = read_cache(docs.sparkSession, cache).where(F.col("tokenizer") == version)
    counts = counts.groupBy(F.col("content").alias("__content")).agg(F.max("n_tokens").alias("n_tokens"))
    rows = docs.select(*columns, content, F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.join(counts, "__content").select(
        *columns, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
