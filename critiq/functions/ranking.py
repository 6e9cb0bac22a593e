"""Top-k and dense numbering without funnelling unbounded data into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critiq.session import materialised


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a bounded top-k (TakeOrderedAndProject), so
    only ``k`` rows per partition move; the numbering then runs over those
    ``k`` rows alone.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group, numbered from 1.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most ``k`` rows per input
    partition instead of all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def dense_index(df: DataFrame, index_col: str = "index") -> DataFrame:
    """Number the rows 0..n-1 in their current partition order.

    Two levels: row positions inside each partition come from
    ``monotonically_increasing_id``; partition offsets come from a per-partition
    count, a table with one row per partition, broadcast back.  No step puts
    all rows into one partition.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(
            index_col,
            F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33),
        )
        .drop("_pid", "_mid", "_offset")
    )


def sorted_partitions(df: DataFrame, order: list[Column], partitions: int) -> DataFrame:
    """``df`` sorted across and within partitions that stay as they are.

    The rows are written to the checkpoint folder: positions and offsets that
    are computed from them later must see one and the same partitioning.
    """
    return materialised(df.repartitionByRange(partitions, *order).sortWithinPartitions(*order))


def global_rank(
    df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be a total order).

    Range partitioning sorts across tasks, each task sorts its own range, and
    ``dense_index`` adds the partition offsets.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranked = dense_index(sorted_partitions(df, order, n), "_index")
    return ranked.withColumn(rank_col, (F.col("_index") + 1).cast("int")).drop("_index")
