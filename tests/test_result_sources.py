"""Reading result exports by position and putting items into a key-value store."""

import json
import os

from critiq.sources.results import put_items, read_result_export


def test_export_with_odd_header_and_unclosed_quote(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    # Made-up export: first header cell named after an analysis, stray apostrophes, last quote unclosed.
    with open(path, "w") as f:
        f.write('"avg_rating","key","value"\n"avg_rating","\'-abc","None"\n"avg_rating","\'b_2","5.0')
    rows = sorted(tuple(r) for r in read_result_export(spark, path).collect())
    assert rows == [("avg_rating", "-abc", "None"), ("avg_rating", "b_2", "5.0")]


class FileStore:
    """Test store: appends each batch of items to a file and acknowledges all of them."""

    def __init__(self, path):
        self.path = path

    def put_items(self, items):
        with open(self.path, "a") as f:
            f.write(json.dumps(items) + "\n")
        return [True] * len(items)


def test_put_items_in_batches(spark, scratch):
    path = os.path.join(scratch, "store.jsonl")
    df = spark.createDataFrame([("avg_rating", f"b{i}", str(i)) for i in range(60)], "analysis_type string, key string, value string")
    put_items(df.coalesce(1), lambda: FileStore(path), batch_size=25)
    batches = [json.loads(x) for x in open(path)]
    assert [len(b) for b in batches] == [25, 25, 10]
    assert sorted(k for b in batches for _, k, _ in b) == sorted(f"b{i}" for i in range(60))
