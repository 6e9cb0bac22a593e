"""Resampling raw review lines with replacement to datasets of set byte sizes.

Candidates are the lines with trailing white space removed, one per row.
For a target of T MiB, draws 0, 1, 2, ... each pick a candidate uniformly at
random, independently, with replacement: draw ``i`` picks candidate
``xxhash64(seed, T, i) mod N`` of a dense 0..N-1 index.  A draw's size is its
UTF-8 bytes plus a newline; draws continue while the draws before them sum to
less than the target, so the draw that reaches or crosses it is kept.

Everything is a Spark job: the dense index is built from per-partition counts,
draws are a ``range`` joined to the candidates, and the running byte sum is
computed within blocks of draws plus a small table of block offsets, so no
step puts all draws into one task.  The number of draws depends on the target
sizes, not on the input size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from critiq.functions.ranking import dense_index, sorted_partitions
from critiq.session import materialised

MIB = 1_048_576
DEFAULT_TARGETS_MIB = (512, 1024, 2048, 3072, 5120)
BLOCK = 1 << 20
TASK_BYTES = 64 * MIB


def candidates(lines: DataFrame) -> DataFrame:
    """line_id, the line without trailing white space, its draw size and dense index.

    Lines are numbered in the order of ``line_id``, so equal seeds draw equal
    lines however the input is stored.
    """
    trimmed = lines.select("line_id", F.regexp_replace("line", r"\s+$", "").alias("text"))
    sized = trimmed.select("line_id", (F.octet_length("text") + 1).alias("size"))
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dense_index(sorted_partitions(sized, [F.col("line_id")], parts), "idx")


def _drawn(cands: DataFrame, n: int, counts: dict[int, int], seed: int) -> DataFrame:
    """The given number of draws for each target, with their lines and sizes, from one join."""
    picks = None
    for target, count in counts.items():
        idx = F.pmod(F.xxhash64(F.lit(seed), F.lit(target), F.col("id")), F.lit(n)).alias("idx")
        part = cands.sparkSession.range(count).select(F.lit(target).cast("int").alias("target_mib"), F.col("id").alias("draw"), idx)
        picks = part if picks is None else picks.unionByName(part)
    return picks.join(cands, "idx").select("target_mib", "draw", "line_id", "size")


def resample_draws(
    lines: DataFrame,
    targets_mib=DEFAULT_TARGETS_MIB,
    seed: int = 42,
    unit: int = MIB,
) -> DataFrame:
    """One row per kept draw of every target: (target_mib, draw, line_id)."""
    cands = materialised(candidates(lines))
    stats = cands.agg(F.count(F.lit(1)).alias("n"), F.avg("size").alias("mean")).first()
    if not stats["n"]:
        return lines.sparkSession.createDataFrame([], "target_mib int, draw long, line_id long")
    counts = {target: math.ceil(target * unit / stats["mean"] * 1.05) + 1000 for target in targets_mib}
    while True:
        drawn = materialised(_drawn(cands, stats["n"], counts, seed))
        blocks = drawn.groupBy("target_mib", F.floor(F.col("draw") / BLOCK).alias("block")).agg(F.sum("size").alias("bytes"))
        blocks = materialised(blocks)
        totals = {row.target_mib: row.total for row in blocks.groupBy("target_mib").agg(F.sum("bytes").alias("total")).collect()}
        short = [target for target in counts if totals[target] < target * unit]
        if not short:
            break
        counts.update({target: int(counts[target] * 1.5) for target in short})
    earlier = Window.partitionBy("target_mib").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("target_mib", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("target_mib", "block").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    placed = drawn.withColumn("block", F.floor(F.col("draw") / BLOCK)).withColumn("run", F.sum("size").over(within))
    placed = placed.join(F.broadcast(offsets), ["target_mib", "block"])  # a row for each BLOCK draws
    before = F.col("offset") + F.col("run") - F.col("size")
    return placed.where(before < F.col("target_mib").cast("long") * unit).select("target_mib", "draw", "line_id")


def write_datasets(lines: DataFrame, draws: DataFrame, out_dir: str, compression: str = "none") -> DataFrame:
    """Write each target's draws as JSON Lines in draw order; records and bytes per target.

    Range partitioning by (target, draw) and a per-task sort keep the files of
    a dataset in draw order: part files follow the ranges.  A line is drawn many
    times, so the datasets can be far larger than the tables they are joined from.
    The number of tasks therefore follows the bytes to write, about ``TASK_BYTES``
    for each task, which it can sort in memory.
    """
    text = lines.select("line_id", F.regexp_replace("line", r"\s+$", "").alias("value"))
    sizes = text.select("line_id", (F.octet_length("value") + 1).alias("size"))
    report = draws.join(sizes, "line_id").groupBy("target_mib").agg(F.count("*").alias("records"), F.sum("size").alias("bytes"))
    report = materialised(report)
    tasks = math.ceil((report.agg(F.sum("bytes")).first()[0] or 1) / TASK_BYTES)
    rows = draws.repartition(tasks, "line_id").join(text.repartition(tasks, "line_id"), "line_id")
    rows = rows.repartitionByRange(tasks, "target_mib", "draw").sortWithinPartitions("target_mib", "draw")
    rows.select("target_mib", "value").write.mode("overwrite").partitionBy("target_mib").option("compression", compression).text(out_dir)
    return report
