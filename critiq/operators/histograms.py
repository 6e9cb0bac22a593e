"""Equal-width histograms and sentiment bands over numeric result values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.session import materialised


def equal_width_histogram(values: DataFrame, value_col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the non-null values of ``value_col``.

    The range is the smallest and largest value, widened by 0.5 on each side
    when they are equal.  A value's bin is the number of inner edges
    ``lo + j*w`` (j = 1..bins-1) that are at most the value, which closes every
    bin below and the last one above.  All bins are returned, empty ones with
    count 0; no values give no rows.  The values are computed once and kept: the
    range (three numbers) is fetched from them before they are binned.
    """
    vals = materialised(
        values.select(F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    )
    spark = values.sparkSession
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if not bounds["n"]:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, count bigint")
    lo_v, hi_v = float(bounds["lo"]), float(bounds["hi"])
    if lo_v == hi_v:
        lo_v, hi_v = lo_v - 0.5, hi_v + 0.5
    lo = F.lit(lo_v)
    width = (F.lit(hi_v) - lo) / F.lit(float(bins))
    edges = F.sequence(F.lit(1), F.lit(bins - 1)) if bins > 1 else F.array().cast("array<int>")
    counted = (
        vals.select(F.size(F.filter(edges, lambda j: lo + j * width <= F.col("v"))).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(F.broadcast(counted), "bin", "left").select(
        "bin",
        (lo + F.col("bin") * width).alias("bin_lo"),
        (lo + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count"),
    )


def sentiment_band(score: F.Column, negative_below: float = 0.4, positive_from: float = 0.6):
    """``Negative`` below the first cut, ``Positive`` from the second, else ``Neutral``."""
    return (
        F.when(score < negative_below, F.lit("Negative"))
        .when(score < positive_from, F.lit("Neutral"))
        .otherwise(F.lit("Positive"))
    )


def band_shares(
    values: DataFrame, value_col: str, negative_below: float = 0.4, positive_from: float = 0.6
) -> DataFrame:
    """Counts and one-decimal percentages of the values in each band."""
    vals = values.select(F.col(value_col).cast("double").alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v")
    )
    total = vals.select(F.count(F.lit(1))).scalar()
    counts = (
        vals.select(sentiment_band(F.col("v"), negative_below, positive_from).alias("band"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select(
        "band", "count", F.round(F.lit(100.0) * F.col("count") / total, 1).alias("pct")
    ).orderBy(F.col("count").desc(), F.col("band"))
