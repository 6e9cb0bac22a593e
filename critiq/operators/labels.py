"""Good, bad and neutral review labels from cue words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.text import cue_label, has_business
from critiq.operators.ratings import dated


def review_cue_labels(reviews: DataFrame) -> DataFrame:
    """The label of every review row, with its review and business ids."""
    return reviews.select("review_id", "business_id", cue_label(F.col("text")).alias("label"))


def cue_label_counts(reviews: DataFrame) -> DataFrame:
    """Number of rows per business and label that occurs."""
    return (
        review_cue_labels(reviews.where(has_business(F.col("business_id"))))
        .groupBy("business_id", "label")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def label_share_by_year(reviews: DataFrame) -> DataFrame:
    """Yearly label counts and their share of the year's dated rows.

    The share divides by a per-year total over at most three label rows.
    """
    counts = (
        dated(reviews.select("text", "date"))
        .select("year", cue_label(F.col("text")).alias("label"))
        .groupBy("year", "label")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    year_total = F.sum("count").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("count") / year_total)
