"""Reading result exports and putting result items into an external key-value store."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.operators.results import clean_key
from critiq.schema import RESULT_ITEM_SCHEMA


def read_result_export(spark: SparkSession, path: str, strip_apostrophe: bool = True) -> DataFrame:
    """A headed CSV export of (analysis_type, key, value) rows, read by column position.

    Header names are ignored (some exports label the first column after an
    analysis), an unclosed final quote is accepted, and with
    ``strip_apostrophe`` one leading apostrophe is dropped from keys.
    """
    df = (
        spark.read.schema(RESULT_ITEM_SCHEMA)
        .options(header="true", enforceSchema="true", multiLine="true", escape='"')
        .csv(path)
    )
    if strip_apostrophe:
        df = df.withColumn("key", clean_key(F.col("key")))
    return df


class ItemStore(Protocol):
    """A key-value store client: writes (analysis_type, key, value) items, returns ack flags."""

    def put_items(self, items: list[tuple[str, str, str | None]]) -> list[bool]: ...


def put_items(
    items: DataFrame,
    store_factory: Callable[[], ItemStore],
    batch_size: int = 25,
    attempts: int = 5,
    sleep: Callable[[float], None] = time.sleep,
) -> None:
    """Write items from the executors, in batches, resending refused items.

    Each task opens one client and sends its rows in batches of
    ``batch_size``; refused items are resent with growing pauses, and items
    still refused after ``attempts`` raise, so the task is retried rather than
    losing writes.  A put replaces an item, so retries are harmless.
    """

    def write(rows: Iterator) -> None:
        client = store_factory()
        batch = []
        for r in rows:
            batch.append((r["analysis_type"], r["key"], r["value"]))
            if len(batch) >= batch_size:
                _send(client, batch, attempts, sleep)
                batch = []
        if batch:
            _send(client, batch, attempts, sleep)

    items.select("analysis_type", "key", "value").foreachPartition(write)


def refused_items(client: ItemStore, batch: list[tuple], attempts: int, sleep: Callable[[float], None]) -> list[tuple]:
    """Put a batch, then again what was refused; the items still refused after ``attempts``."""
    pending = list(batch)
    for attempt in range(attempts):
        if attempt:
            sleep(min(2.0**attempt, 30.0))
        acks = client.put_items(pending)
        pending = [item for item, ok in zip(pending, acks) if not ok]
        if not pending:
            break
    return pending


def _send(client: ItemStore, batch, attempts: int, sleep) -> None:
    refused = refused_items(client, batch, attempts, sleep)
    if refused:
        raise RuntimeError(f"{len(refused)} result items refused after {attempts} attempts")
