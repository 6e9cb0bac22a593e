"""Alerts when a business's latest live ratings fall well below its long-term average.

The record stream is decoded, joined to a table of past averages and grouped by
business. Spark's state store keeps each business's latest live ratings in order of
arrival. A rating raises an alert when the mean of the latest ``n`` ratings first
comes down to the past average less ``drop``.

Micro-batches may bring ratings out of order. A rating is put where it belongs among
those kept, and what it changes is put right: alerts are raised, corrected or
withdrawn. The result therefore does not depend on how records split into
micro-batches, as long as none arrives later than ``reorder`` after newer ones of its
business; ratings that do are reported as late and count no more. State holds the ratings of that period only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from critiq.functions.text import has_business
from critiq.streaming import decode

#: Differences below this count as none.
EQUAL = 1e-9
#: Days that records stay in a stream at most, so none can come later.
REORDER_DAYS = 7.0

STATE = "arrived array<bigint>, number array<string>, stars array<double>, recent array<double>, settled int"
CHANGES = "business_id string, sequence_number string, arrived bigint, change string, recent_rating double, past_rating double"


def low_starts(stars: np.ndarray, past: float, n: int, drop: float) -> np.ndarray:
    """The mean of the latest ``n`` stars wherever it has just become low, else NaN."""
    out = np.full(len(stars), np.nan)
    if len(stars) >= n:
        means = np.lib.stride_tricks.sliding_window_view(stars, n).mean(axis=1)
        low = means <= past - drop + EQUAL
        starts = low & ~np.concatenate([[False], low[:-1]])
        out[n - 1 :][starts] = means[starts]
    return out


def _order(row: tuple) -> tuple:
    """By arrival, then by sequence number, compared as numbers without leading zeros."""
    return row[0], len(row[1]), row[1]


def _follow(n: int, drop: float, reorder_us: int):
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived, number, stars, recent, settled = state.get if state.exists else ([], [], [], [], 0)
        kept = list(zip(arrived, number, stars, recent))
        oldest = _order(kept[settled - 1]) if settled else ()
        out, past = [], None
        for frame in frames:
            past = float(frame["past_rating"].iloc[0])
            for row in zip(frame["arrived"].tolist(), frame["sequence_number"].tolist(), frame["stars"].tolist()):
                if _order(row) < oldest:
                    out.append((key[0], row[1], row[0], "late", None, past))
                else:
                    kept.append((*row, np.nan))
        kept.sort(key=_order)
        found = low_starts(np.array([row[2] for row in kept]), past, n, drop)
        for at in range(settled, len(kept)):
            before, now = kept[at][3], found[at]
            if not (before == now or np.isnan(before) and np.isnan(now)):
                change = ("withdrawn", None) if np.isnan(now) else ("raised", float(now))
                out.append((key[0], kept[at][1], kept[at][0], *change, past))
        # Older ratings can change no more; the n latest of them decide about those after them.
        old = sum(row[0] < kept[-1][0] - reorder_us for row in kept) if kept else 0
        first = max(old - n, 0)
        columns = zip(*((*row[:3], float(now)) for row, now in zip(kept[first:], found[first:])))
        state.update((*map(list, columns), old - first) if kept else ([], [], [], [], 0))
        yield pd.DataFrame(out, columns=[field.split()[0] for field in CHANGES.split(", ")])

    return follow


def rating_changes(
    records: DataFrame, past: DataFrame, n: int = 5, drop: float = 1.0, reorder_days: float = REORDER_DAYS
) -> DataFrame:
    """Raised, withdrawn and late rows of a streaming DataFrame of records.

    ``past`` has ``business_id`` and ``avg_rating``. Businesses without one raise no
    alerts and take no state.
    """
    known = past.where("avg_rating is not null").select("business_id", F.col("avg_rating").alias("past_rating"))
    decoded = decode.decoded_reviews(decode.classify_records(records))
    live = decoded.where(has_business(F.col("business_id")) & F.col("stars").isNotNull())
    live = live.select("business_id", "sequence_number", F.unix_micros("arrival_ts").alias("arrived"), "stars")
    follow = _follow(n, drop, int(reorder_days * 86_400e6))
    # Both sides are dealt out by business, as the state is. A broadcast would pass through the driver in every micro-batch.
    grouped = live.join(known.hint("merge"), "business_id").groupBy("business_id")
    return grouped.applyInPandasWithState(follow, CHANGES, STATE, "update", GroupStateTimeout.NoTimeout)


def run_rating_alerts(
    records: DataFrame,
    past: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    n: int = 5,
    drop: float = 1.0,
    reorder_days: float = REORDER_DAYS,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the job; each micro-batch's changes replace ``<out_dir>/batch=<id>``, so a replay repeats nothing."""

    def write(changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={batch_id}")

    writer = (
        rating_changes(records, past, n, drop, reorder_days)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("update")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that stand: for each record, its latest change, unless that withdrew it."""
    changes = spark.read.schema(CHANGES + ", batch bigint").parquet(out_dir).where("change != 'late'")
    latest = F.max_by(F.struct("business_id", "arrived", "change", "recent_rating", "past_rating"), "batch")
    alerts = changes.groupBy("sequence_number").agg(latest.alias("a")).select("sequence_number", "a.*").where("change = 'raised'")
    return alerts.select("sequence_number", "business_id", F.timestamp_micros("arrived").alias("arrival_ts"), "recent_rating", "past_rating")
