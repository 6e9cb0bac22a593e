"""Text models of reviews: star rating and polarity, trained with Spark ML.

Features are counts of the lower-cased word tokens over a vocabulary of
tokens seen in at least two training reviews; the classifier is multinomial
naive Bayes.  Both fitting steps are single distributed aggregations (term
document frequencies, then per-class term counts), so training cost grows
linearly with the data and never gathers reviews in one place; only the
vocabulary and the class-by-term table, bounded by ``vocab_size``, reach the
driver program.

Held-out rows are those whose review_id starts with an upper-case letter A to
M, one row per distinct review_id; the model learns from the other rows and
never sees the held-out stars.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.functions.text import TOKEN_PATTERN

STAR_VALUES = [1.0, 2.0, 3.0, 4.0, 5.0]


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Rows with text and whole stars 1-5, one per review_id, with a held-out flag."""
    rows = reviews.where(F.col("text").isNotNull() & F.col("stars").isin(*STAR_VALUES))
    return (
        rows.groupBy("review_id")
        .agg(F.any_value("text").alias("text"), F.any_value("stars").alias("stars"))
        .withColumn("held_out", F.coalesce(F.col("review_id").rlike("^[A-M]"), F.lit(False)))
    )


def text_classifier(smoothing: float = 0.5, min_df: float = 2.0, vocab_size: int = 1 << 18) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
            CountVectorizer(inputCol="_tokens", outputCol="features", minDF=min_df, vocabSize=vocab_size),
            NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        ]
    )


def star_rating_model(reviews: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Predicted whole stars 1-5 for every held-out review."""
    data = labelled_reviews(reviews).withColumn("label", F.col("stars") - 1.0)
    model = text_classifier(smoothing).fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")).drop("stars", "label"))
    return scored.select("review_id", (F.col("prediction") + 1).cast("int").alias("predicted_stars"))


def review_polarity_model(reviews: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Probability that each held-out review is positive (4-5 stars) rather than negative (1-2)."""
    data = labelled_reviews(reviews).where(F.col("stars") != 3.0)
    data = data.withColumn("label", (F.col("stars") >= 4.0).cast("double"))
    model = text_classifier(smoothing).fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")).drop("stars", "label"))
    return scored.select("review_id", vector_to_array("probability")[1].alias("p_positive"))
