"""Mixing documents of many sources to target weights.

Sources are leaves of a tree, such as domain, language and source. The token
budget flows from the root to the leaves in proportion to the weights. A node
that has fewer tokens than its share gives the rest to its siblings; only what
all siblings together cannot use goes back to their parent's siblings.

A leaf spends its budget on epochs: seeded orders of its documents. Whole epochs
take every document, the last one a prefix of its order. The prefix ends at a
cut-off in the order's hash values, so documents are picked where they are read.

Everything is a DataFrame operation; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critiq.llm.storage import keep

#: Bits of an order value that number its bucket when the cut-off is searched.
BUCKET_BITS = 16


def _weight(path: Column, weights: dict[str, float], available: Column, power: float) -> Column:
    """The given weight of a node, or a power of its tokens."""
    usual = F.pow(available.cast("double"), F.lit(power))
    if not weights:
        return usual
    given = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.try_element_at(given, path), usual)


def share_budget(
    leaves: DataFrame, levels: list[str], total: int | None, weights: dict[str, float], power: float, epochs: int
) -> DataFrame:
    """Tokens to take from each leaf (``budget``).

    ``leaves`` has the columns ``levels`` and ``tokens``. Siblings share their
    parent's budget B as ``min(capacity, weight * x)`` with one x for all, which
    window sums over siblings in the order of capacity per weight give directly.
    """
    capacity = F.col("tokens") * epochs
    nodes = leaves.groupBy().agg(F.sum(capacity).alias("all"), F.sum("tokens").alias("once"))
    wanted = F.least(F.lit(total).cast("long") if total is not None else F.col("once"), F.col("all"))
    budgets = nodes.select(F.lit("").alias("__parent"), wanted.cast("double").alias("__given"))
    # A slash in a name is doubled, so no two nodes share a path.
    path = lambda n: F.concat_ws("/", *[F.replace(F.col(level), F.lit("/"), F.lit("//")) for level in levels[:n]]) if n else F.lit("")
    for depth in range(1, len(levels) + 1):
        nodes = leaves.groupBy(path(depth - 1).alias("__parent"), path(depth).alias("__node")).agg(
            F.sum(capacity).cast("double").alias("cap"), F.sum("tokens").alias("tokens")
        )
        nodes = nodes.withColumn("w", _weight(F.col("__node"), weights, F.col("tokens"), power))
        nodes = nodes.join(budgets, "__parent").withColumn("ratio", F.when(F.col("w") > 0, F.col("cap") / F.col("w")))
        siblings = Window.partitionBy("__parent")
        order = siblings.orderBy(F.col("ratio").asc_nulls_last(), "__node")
        before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("full", F.coalesce(F.col("ratio") * rest + before <= F.col("__given"), F.lit(False)))
        spent = F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(siblings)
        open_ = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("w"))).over(siblings)
        share = F.when(F.col("full"), F.col("cap")).when(open_ > 0, F.col("w") * (F.col("__given") - spent) / open_)
        budgets = nodes.select(F.col("__node").alias("__parent"), F.coalesce(share, F.lit(0.0)).alias("__given"))
    budget = F.least(F.floor(F.col("__given") + 1e-6), capacity).cast("long").alias("budget")
    return leaves.withColumn("__parent", path(len(levels))).join(budgets, "__parent").select(*levels, "tokens", budget)


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    tokens: Column,
    weights: dict[str, float] | None = None,
    total: int | None = None,
    power: float = 0.5,
    epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` that a mixture takes, once for each epoch they are in.

    ``levels`` names the tree's levels from the root down and gives each row's
    node; nulls form nodes named "null". ``weights`` maps node paths such as
    ``prose/en`` to weights among siblings, with a slash inside a name written twice;
    others weigh their tokens to ``power``. ``total`` is the number of tokens to take, by default as many as
    exist; no document is taken more than ``epochs`` times. ``tokens`` is each
    row's size, and null counts as 0.

    Adds the columns ``mix_epoch`` (from 0) and ``mix_order`` (position within
    an epoch); input columns of these names are replaced. A leaf undershoots its
    budget by less than the document at which it ends. Rows that are equal in
    ``doc_id`` and ``text`` are taken or left together.
    """
    names = [f"__level{i}" for i in range(len(levels))]
    leaf = [F.coalesce(c.cast("string"), F.lit("null")).alias(n) for n, c in zip(names, levels.values())]
    identity = F.xxhash64("doc_id", "text").alias("__row")
    docs = docs.drop("mix_epoch", "mix_order")
    size = F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens")
    rows = keep(docs.select(*leaf, identity, size), "sizes")
    leaves = keep(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    plan = share_budget(leaves, names, total, weights or {}, power, epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0).cast("int")
    plan = plan.withColumn("whole", whole)
    plan = keep(plan.select(*names, "whole", (F.col("budget") - F.col("whole") * F.col("tokens")).alias("rest")), "plan")

    place = F.xxhash64("__row", F.lit(seed), "whole")
    partial = rows.join(plan.where("rest > 0"), names).withColumn("place", place)
    bucket = F.shiftright("place", 64 - BUCKET_BITS)
    leaf_order = Window.partitionBy(*names)
    sums = partial.groupBy(*names, "rest", bucket.alias("bucket")).agg(F.sum("tokens").alias("tokens"))
    sums = sums.withColumn("upto", F.sum("tokens").over(leaf_order.orderBy("bucket")))
    last = sums.where("upto > rest").groupBy(*names).agg(F.min_by(F.struct("bucket", (F.col("upto") - F.col("tokens")).alias("before")), "bucket").alias("last"))
    last = keep(last.select(*names, "last.*"), "buckets")
    inside = partial.join(last, names).where(bucket == F.col("bucket"))
    inside = inside.groupBy(*names, "rest", "before", "place").agg(F.sum("tokens").alias("tokens"))
    upto = F.col("before") + F.sum("tokens").over(leaf_order.orderBy("place"))
    ends = inside.withColumn("upto", upto).where("upto <= rest").groupBy(*names).agg(F.max("place").alias("end"))
    edge = F.shiftleft("bucket", 64 - BUCKET_BITS) - 1
    ends = last.join(ends, names, "left").select(*names, F.coalesce("end", edge).alias("end"))
    plan = keep(plan.join(ends, names, "left").drop("rest"), "cuts")

    taken = docs.select("*", *leaf, identity).join(plan.withColumnsRenamed({"whole": "__whole", "end": "__end"}), names)
    times = F.col("__whole") + F.when(F.xxhash64("__row", F.lit(seed), "__whole") <= F.col("__end"), 1).otherwise(0)
    taken = taken.withColumn("mix_epoch", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1))))
    taken = taken.withColumn("mix_order", F.xxhash64("__row", F.lit(seed), "mix_epoch"))
    return taken.select(*docs.columns, "mix_epoch", "mix_order")


def register_of(text: Column) -> Column:
    """``markup`` for texts with many symbols, otherwise ``prose``."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>{}]"))
    return F.when(symbols * 50 > F.length(text), "markup").otherwise("prose")


def word_count(text: Column) -> Column:
    """Number of runs of non-space characters."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++"))
