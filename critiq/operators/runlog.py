"""Analytics over run logs and polled stream progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATA_SIZES = ("500MB", "1024MB", "2048MB", "3072MB", "5000MB")
TOTAL_TASK = "MapReduce Total"


def throughput(count: F.Column, latency: F.Column) -> F.Column:
    """Records per second; 0.0 for a latency that is not positive; null if unknown."""
    return (
        F.when(count.isNull() | latency.isNull(), F.lit(None).cast("double"))
        .when(latency > 0, count / latency)
        .otherwise(F.lit(0.0))
    )


def run_throughput(log: DataFrame) -> DataFrame:
    return log.select(
        "log_id", "run_id", "task",
        throughput(F.col("processed_count"), F.col("latency_s")).alias("throughput"),
    )


def run_summary(log: DataFrame) -> DataFrame:
    """Mean latency and throughput by (data size, mode) and by (task, mode).

    Both groupings come from one scan with grouping sets.
    """
    steps = log.where(
        F.col("job").isin("batch", "sequential") & (F.col("task") != TOTAL_TASK)
    ).withColumn("throughput", throughput(F.col("processed_count"), F.col("latency_s")))
    grouped = steps.groupingSets(
        [["data_size", "processing"], ["task", "processing"]], "data_size", "task", "processing"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("steps"),
        F.avg("latency_s").alias("mean_latency"),
        F.avg("throughput").alias("mean_throughput"),
    )
    # grouping_id sets a bit for every grouping column left out of the set.
    by_size = F.col("gid") == 2
    out = grouped.select(
        F.when(by_size, F.lit("size")).otherwise(F.lit("task")).alias("grouping"),
        F.when(by_size, F.col("data_size")).otherwise(F.col("task")).alias("group_value"),
        "processing", "steps", "mean_latency", "mean_throughput",
    )
    return out.where(~((F.col("grouping") == "size") & F.col("group_value").isNull()))


def speedup_matrix(log: DataFrame, sizes=DATA_SIZES) -> DataFrame:
    """Sequential over parallel mean latency, one column per data size."""
    steps = log.where(
        (
            ((F.col("processing") == "Parallel") & (F.col("job") == "batch"))
            | ((F.col("processing") == "Sequential") & (F.col("job") == "sequential"))
        )
        & (F.col("task") != TOTAL_TASK)
        & (F.col("latency_s") > 0)
    )
    seq = F.avg(F.when(F.col("processing") == "Sequential", F.col("latency_s")))
    par = F.avg(F.when(F.col("processing") == "Parallel", F.col("latency_s")))
    pivoted = steps.groupBy("task").pivot("data_size", list(sizes)).agg((seq / par).alias("s"))
    return pivoted.select(
        "task", *[F.col(f"`{s}`").cast("double").alias(f"size_{s.lower()}") for s in sizes]
    )


def run_totals(log: DataFrame) -> DataFrame:
    return log.groupBy("run_id").agg(
        F.min("job").alias("job"),
        F.count(F.lit(1)).alias("steps"),
        F.min("logged_at").alias("started"),
        F.max("logged_at").alias("ended"),
        F.sum("latency_s").alias("total_latency_s"),
        F.max("processed_count").alias("records"),
    )


def stream_batch_latency(log: DataFrame) -> DataFrame:
    totals = log.where((F.col("job") == "stream") & F.col("task").endswith(" Total"))
    agg = totals.groupBy("run_id").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.sum("processed_count").alias("records"),
        F.avg("latency_s").alias("mean_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
        F.sum("latency_s").alias("_lat"),
    )
    rate = F.when(F.col("_lat") > 0, F.col("records") / F.col("_lat")).otherwise(F.lit(0.0))
    return agg.withColumn("throughput", rate).drop("_lat")


def stream_progress_summary(progress: DataFrame) -> DataFrame:
    """Per run: batches sampled, batches missed, mean rates and sample span.

    Polling repeats a batch's figures until the next batch finishes, so each
    (run, batch) is counted once, by its earliest sample.
    """
    first = progress.groupBy("run_id", "batch_id").agg(
        F.min_by(
            F.struct("input_rows_per_second", "processed_rows_per_second"), F.col("sampled_at")
        ).alias("f"),
        F.max("trigger_execution_ms").alias("trig"),
        F.min("sampled_at").alias("s0"),
        F.max("sampled_at").alias("s1"),
    )
    per_run = first.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        (F.max("batch_id") - F.min("batch_id") + 1).alias("_span"),
        F.avg("f.input_rows_per_second").alias("mean_input_rate"),
        F.avg("f.processed_rows_per_second").alias("mean_processed_rate"),
        F.max("trig").alias("max_trigger_ms"),
        F.min("s0").alias("first_sample"),
        F.max("s1").alias("last_sample"),
    )
    return per_run.select(
        "run_id", "batches", (F.col("_span") - F.col("batches")).alias("missed"),
        "mean_input_rate", "mean_processed_rate", "max_trigger_ms", "first_sample", "last_sample",
    )
