"""Bringing an external key-value store up to date, with a ledger of what was put.

The changes of a sync are written to its ledger before anything is sent, and each
attempt adds which of them the store took. Reading the ledger sends nothing, and
calling the sync again sends only what the store has not taken yet, be it refused
or cut off by a stop.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.operators.results import ITEM
from critiq.sources.results import ItemStore, refused_items
from critiq.sources.tables import is_written

CHANGE_SCHEMA = "store string, analysis_type string, key string, action string, old_value string, value string"
_OUTCOME_SCHEMA = "store string, analysis_type string, key string, sent boolean"


class AcceptAllStore:
    """A store that takes every item and keeps none of them."""

    def put_items(self, items: list[tuple[str, str, str | None]]) -> list[bool]:
        return [True] * len(items)


def _put(client_for: Callable[[str], ItemStore], batch_size: int, attempts: int, sleep: Callable[[float], None]):
    def put(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clients: dict[str, ItemStore] = {}
        for frame in frames:
            for store, rows in frame.groupby("store", dropna=False):
                client = clients[store] = clients.get(store) or client_for(store)
                for start in range(0, len(rows), batch_size):
                    part = rows.iloc[start : start + batch_size]
                    items = list(part[["analysis_type", "key", "value"]].itertuples(index=False, name=None))
                    refused = {item[:2] for item in refused_items(client, items, attempts, sleep)}
                    sent = [item[:2] not in refused for item in items]
                    yield part[ITEM].assign(sent=sent)

    return put


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The changes of a sync, each with ``sent``: whether the store has taken it."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{ledger}/changes")
    if not is_written(spark, f"{ledger}/outcomes"):
        return changes.withColumn("sent", F.lit(False))
    taken = spark.read.schema(_OUTCOME_SCHEMA).parquet(f"{ledger}/outcomes").where("sent").select(*ITEM, "sent")
    return changes.join(taken, ITEM, "left").withColumn("sent", F.coalesce("sent", F.lit(False)))


def sync_store(
    changes: DataFrame,
    ledger: str,
    client_for: Callable[[str], ItemStore],
    batch_size: int = 25,
    attempts: int = 5,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Put the changed items into the store that ``client_for`` opens by name; returns the ledger.

    ``changes`` comes from ``changed_items``. Refused items are put again with growing
    pauses, up to ``attempts`` times, and are then left with ``sent`` false. A
    ledger that already has changes is continued with these.
    """
    spark, ledger = changes.sparkSession, ledger.rstrip("/")
    if not is_written(spark, f"{ledger}/changes"):
        changes.write.mode("overwrite").parquet(f"{ledger}/changes")
    waiting = read_ledger(spark, ledger).where("not sent").select(*ITEM, "value")
    outcomes = waiting.mapInPandas(_put(client_for, batch_size, attempts, sleep), _OUTCOME_SCHEMA)
    outcomes.write.mode("append").parquet(f"{ledger}/outcomes")
    return read_ledger(spark, ledger)
