"""Syncing an external store: each item is put once, and refused ones are reported and put later."""

import json
import os

from critiq.operators.results import changed_items
from critiq.functions.dates import utc_from_text
from critiq.sources.store_sync import read_ledger, sync_store
from pyspark.sql import functions as F


class PickyStore:
    """A made-up store that refuses some keys and notes every put in a file."""

    def __init__(self, folder, name, refused):
        self.path, self.refused = os.path.join(folder, f"{name}.jsonl"), refused

    def put_items(self, items):
        with open(self.path, "a") as f:
            f.writelines(json.dumps(item) + "\n" for item in items)
        return [key not in self.refused for _, key, _ in items]


def _puts(folder):
    return sorted(tuple(json.loads(line)[1:]) for name in os.listdir(folder) if name.endswith("jsonl") for line in open(f"{folder}/{name}"))


def test_changes_are_put_once_and_refused_ones_again(spark, scratch):
    day = lambda d: f"2024-10-{d:02d} 00:00:00"
    writes = [
        ("same", "1", day(1)), ("same", "1", day(20)), ("changed", "1", day(1)), ("changed", "1.0", day(20)), ("new", None, day(20)),
        ("'none", None, day(1)), ("none", "None", day(20)), ("old", "5", day(2)), ("back", "1", day(3)), ("back", "2", day(20)), ("back", "1", day(21)),
    ]
    table = spark.createDataFrame([(i, "s", "keywords", *w) for i, w in enumerate(writes)], "write_id long, store string, analysis_type string, key string, value string, at string")
    changes = changed_items(table.withColumn("written_at", utc_from_text(F.col("at"))), utc_from_text(F.lit(day(10))))
    assert sorted((r.key, r.action, r.old_value, r.value) for r in changes.collect()) == [
        ("changed", "update", "1", "1.0"), ("new", "insert", None, None), ("none", "update", None, "None"),
    ]

    folder = f"{scratch}/stores"
    os.mkdir(folder)
    ledger = sync_store(changes, f"{scratch}/ledger", lambda name: PickyStore(folder, name, {"new"}), attempts=2, sleep=lambda s: None)
    for _ in range(2):  # reading the result puts nothing
        assert {r.key: r.sent for r in ledger.collect()} == {"changed": True, "new": False, "none": True}
    assert _puts(folder) == [("changed", "1.0"), ("new", None), ("new", None), ("none", "None")]

    sync_store(changes, f"{scratch}/ledger", lambda name: PickyStore(folder, name, set()))
    assert _puts(folder) == [("changed", "1.0"), ("new", None), ("new", None), ("new", None), ("none", "None")]
    assert read_ledger(spark, f"{scratch}/ledger").where("not sent").count() == 0
