"""Full-text search of reviews: an index kept as tables, and ranked answers from it.

Answers are ranked by BM25 (Robertson and Zaragoza, 2009) with k1 = 1.2 and b = 0.75.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.ranking import top_k_per_group
from critiq.functions.text import keyword_tokens, with_word_counts
from critiq.session import materialised


def write_index(reviews: DataFrame, path: str) -> None:
    """Index the keywords of all reviews in the new folder ``path``.

    ``documents`` has a row for each review with keywords. ``postings`` has one for each keyword of
    a review, sorted by keyword, so that a search reads only the parts that can hold its words.
    Rows with equal ``review_id`` count once.
    """
    once = reviews.select("review_id", "business_id", "stars", "text").dropDuplicates(["review_id"])
    words = once.select("review_id", "business_id", "stars", keyword_tokens(F.col("text")).alias("words"))
    words = materialised(words.where(F.size("words") > 0).withColumn("length", F.size("words")))
    words.drop("words").write.parquet(f"{path}/documents")
    counted = with_word_counts(words.select("review_id", "length", "words"), "words")
    each = counted.select("review_id", "length", F.inline(F.arrays_zip(F.col("words").alias("term"), F.col("counts").alias("count"))))
    postings = each.withColumn("count", F.col("count").cast("long"))
    postings.repartitionByRange("term", "review_id").sortWithinPartitions("term", "review_id").write.parquet(f"{path}/postings")


def search(spark: SparkSession, path: str, phrases: Iterable[str], k: int = 10) -> DataFrame:
    """The ``k`` reviews that match each phrase best: (phrase, rank, review_id, business_id, stars, score).

    Reads the index alone. A review matches if it has one of the phrase's keywords; ties in the score,
    rounded to 6 places, go to the smaller ``review_id``. Phrases without keywords find nothing.
    """
    documents, postings = spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/postings")
    total, mean = documents.agg(F.count("*"), F.avg("length")).first()
    asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.explode(F.array_distinct(keyword_tokens(F.col("phrase")))).alias("term"))
    found = postings.where(F.col("term").isin([row.term for row in asked.select("term").distinct().collect()]))

    known = found.groupBy("term").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weights = asked.join(known, "term").select("phrase", "term", rarity.alias("rarity"))  # a row for each word asked for
    count, length = F.col("count"), F.col("length") / F.lit(mean or 1.0)
    score = F.sum(F.col("rarity") * 2.2 * count / (count + 1.2 * (0.25 + 0.75 * length)))
    scored = found.join(F.broadcast(weights), "term").groupBy("phrase", "review_id").agg(F.round(score, 6).alias("score"))
    best = top_k_per_group(scored, ["phrase"], [F.col("score").desc(), F.col("review_id").asc()], k)
    named = documents.join(F.broadcast(best), "review_id")  # k rows for each phrase
    return named.select("phrase", "rank", "review_id", "business_id", "stars", "score")
