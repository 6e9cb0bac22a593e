"""Valence lexicons as tab-separated files: one token and its mean valence a line, further columns ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tokens may be emoticons, so no character quotes or escapes another.
_OPTIONS = {"sep": "\t", "quote": "", "escape": "", "encoding": "UTF-8", "emptyValue": ""}


def write_lexicon(lexicon: DataFrame, path: str) -> None:
    """Write ``token`` and ``mean_valence``, without a header, to the new folder ``path``."""
    lexicon.select("token", "mean_valence").write.options(**_OPTIONS).csv(path)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """A lexicon file, or a folder of them, for the functions that score sentiment.

    Lines without a number in the second place are left out.
    """
    lines = spark.read.text(path).select(F.split("value", "\t").alias("parts"))
    valence = F.try_element_at("parts", F.lit(2)).try_cast("double")
    return lines.select(F.col("parts")[0].alias("token"), valence.alias("mean_valence")).where("mean_valence is not null")
