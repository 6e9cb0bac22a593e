"""Data-quality audits and de-duplication of the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.functions.dates import date_class, is_blank, review_time
from critiq.schema import REVIEW_FIELDS, STRING_FIELDS


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id with its fields and its number of copies.

    Rows that share a review_id are identical copies, so any copy's fields
    stand for the group.
    """
    others = [f for f in REVIEW_FIELDS if f != "review_id"]
    return reviews.groupBy("review_id").agg(
        *[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    )


def _invalid(column: str) -> F.Column:
    c = F.col(column)
    if column == "stars":
        return c.isNotNull() & ((c < 1.0) | (c > 5.0) | (c != F.floor(c)) | F.isnan(c))
    if column in ("useful", "funny", "cool"):
        return c < 0
    if column == "date":
        return c.isNotNull() & ~is_blank(c) & review_time(c).isNull()
    return F.lit(False)


def review_field_audit(reviews: DataFrame) -> DataFrame:
    """Per column: total rows, nulls, blank strings and values out of form.

    One aggregation pass computes all counters; ``stack`` then turns the single
    wide row into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name in REVIEW_FIELDS:
        c = F.col(name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{name}__nulls"))
        blank = is_blank(c) if name in STRING_FIELDS else F.lit(False)
        aggs.append(F.count(F.when(blank, 1)).alias(f"{name}__blanks"))
        aggs.append(F.count(F.when(_invalid(name), 1)).alias(f"{name}__invalid"))
    wide = reviews.agg(*aggs)
    entries = ", ".join(
        f"'{n}', `{n}__nulls`, `{n}__blanks`, `{n}__invalid`" for n in REVIEW_FIELDS
    )
    return wide.selectExpr(
        "total_rows",
        f"stack({len(REVIEW_FIELDS)}, {entries}) AS (column_name, nulls, blanks, invalid)",
    ).select("column_name", "total_rows", "nulls", "blanks", "invalid")


def date_format_audit(reviews: DataFrame) -> DataFrame:
    """Count the date strings of each form, with the smallest as an example."""
    return (
        reviews.select("date", date_class(F.col("date")).alias("date_class"))
        .groupBy("date_class")
        .agg(F.count(F.lit(1)).alias("count"), F.min("date").alias("example"))
    )


def clean_reviews(
    reviews: DataFrame,
    missing_stars: float | None = None,
    missing_text: str | None = None,
    require_business: bool = False,
) -> DataFrame:
    """Fill or drop missing review fields, as a job's rules ask.

    ``missing_stars`` replaces absent or null stars (0.0 reproduces the
    single-pass job), ``missing_text`` replaces null text, and
    ``require_business`` drops rows whose business id is null or empty.
    """
    out = reviews
    if missing_stars is not None:
        out = out.withColumn("stars", F.coalesce(F.col("stars"), F.lit(float(missing_stars))))
    if missing_text is not None:
        out = out.withColumn("text", F.coalesce(F.col("text"), F.lit(missing_text)))
    if require_business:
        out = out.where(F.col("business_id").isNotNull() & (F.col("business_id") != ""))
    return out
