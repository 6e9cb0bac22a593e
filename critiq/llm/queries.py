"""Each operator applied, with its production parameters, to a whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.llm import archive, bpe_codec, clusters, html_text, mixing, nearest, ngram_join, pseudonyms, quality, secret_scan, token_counts, token_shards
from critiq.llm.storage import keep, new_folder
from critiq.llm.vocab import tokenizer_file

#: Key of the pseudonyms; a real deployment passes its own secret.
PSEUDONYM_KEY = "corpus"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word sequences."""
    return ngram_join.jaccard_groups(_documents(spark, folder), words=3, percent=90)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of every document."""
    docs = _documents(spark, folder)
    model = quality.train_line_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.quality_report(docs, model)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens that stand in documents."""
    return secret_scan.secret_report(_documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with a count cache that starts empty."""
    return token_counts.count_tokens(
        _documents(spark, folder),
        tokenizer=tokenizer_file("word_bpe_49k.json"),
        cache=new_folder(spark, "token-counts"),
        words_apart=True,
    )


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_codec.round_trip_digests(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(_documents(spark, folder), key=PSEUDONYM_KEY)


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents mixed by register, language and source.

    Prose gets four times the weight of markup. Languages and sources weigh the
    square root of their tokens, which raises small ones.
    """
    levels = {"register": mixing.register_of(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(docs, levels, mixing.word_count(F.col("text")), weights={"prose": 4, "markup": 1}, power=0.5)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mixture, with their epoch and order in it."""
    return mix_documents(_documents(spark, folder)).select("doc_id", "lang", "source", "mix_epoch", "mix_order")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by integer products."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = table.select(F.col("vec_id").alias("id"), nearest.scaled(F.col("embedding")).alias("v"))
    found = nearest.top_k(vectors.where("id % 100 = 0"), vectors, k=10)
    return found.withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"), columns=["page_id", "url"])


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as shuffled token sequences; returns their index."""
    return token_shards.write_shards(
        _documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"), new_folder(spark, "shards")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives, found again by their URLs and read back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    place = new_folder(spark, "archive")
    archive.write_archive(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), place)
    records = archive.read_records(archive.find_captures(pages, place), place, payload=False)
    ids = [F.col("record_id").cast("long").alias("page_id"), F.col("refers_to").cast("long").alias("refers_to")]
    return records.select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1])


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole vector with its cluster of 40, its distance and the clusters' inertia."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").where(F.size("embedding") == 64)
    vectors = table.select(F.col("vec_id").alias("id"), nearest.scaled(F.col("embedding"), 256).alias("v"))
    found = clusters.cluster_vectors(vectors, k=40, rounds=5, seed=2)
    assigned = keep(found.assigned.withColumnRenamed("id", "vec_id"), "clusters")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [
        (number, inertia.get(number, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(found.centroids.tolist())
    ]
    summary = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", *summary.columns[1:])
