"""From raw documents to training text: the stages and how they follow.

Each stage takes (spark, docs, folder) and returns a table; it is written as
Parquet and read again as the ``docs`` of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from critiq.llm import bpe_codec, ngram_join, pseudonyms, quality, queries
from critiq.llm.storage import keep
from critiq.llm.vocab import tokenizer_file


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word runs."""
    return ngram_join.one_per_group(docs, words=5, percent=80)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs, key=queries.PSEUDONYM_KEY)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share of the mixture; a row for each epoch it is in."""
    return queries.mix_documents(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, beside its id, language and source."""
    return bpe_codec.encode_texts(docs, tokenizer_file("byte_bpe_50k.json"), ["doc_id", "lang", "source"])


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixture", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents below ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs
