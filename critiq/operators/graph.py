"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.session import materialised


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as links ``(a, b)``.

    Returns ``(node, component)`` for every linked node; the component is its
    smallest node. Each round points nodes at their smallest neighbour, follows
    that pointer once more and contracts the links, so stars need one round and
    paths a number of rounds that grows with the logarithm of their length.
    """
    links = materialised(_tidy(links))
    steps = []
    while not links.isEmpty():
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        both = ends.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        near = both.groupBy("node").agg(F.min("other").alias("other"))
        near = materialised(near.select("node", F.least("node", "other").alias("to")))
        far = near.select(F.col("node").alias("to"), F.col("to").alias("farther"))
        step = materialised(near.join(far, "to").select("node", F.col("farther").alias("to")))
        steps.append(step)
        links = materialised(_tidy(_replace(_replace(links, step, "a"), step, "b")))
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    out = steps[0].withColumnRenamed("to", "component")
    for step in steps[1:]:
        out = _replace(out, step, "component")
    return out if len(steps) == 1 else materialised(out)


def _tidy(links: DataFrame) -> DataFrame:
    pair = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pair.where("a < b").distinct()


def _replace(df: DataFrame, step: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` moved to where ``step`` points them."""
    to = step.select(F.col("node").alias(column), F.col("to").alias("__to"))
    moved = df.join(to, column, "left").withColumn(column, F.coalesce("__to", column))
    return moved.select(*df.columns)
