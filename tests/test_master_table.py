"""The master review table: any order of rounds gives the same rows, and only touched years are rewritten."""

import os

from pyspark.sql import functions as F

from critiq.plans import master
from critiq.plans.master_sql import MASTER_QUERY_SQL
from critiq.sources.master import MasterTable
from critiq.sources.tables import read_table

from .compare import rows_of_duck, rows_of_spark, same_rows
from .conftest import duck_for


def test_matches_sql(spark, data_dir):
    got = rows_of_spark(master.review_master_table(spark, data_dir))
    same_rows(got, rows_of_duck(duck_for(data_dir), MASTER_QUERY_SQL["review_master_table"]))


def test_any_order_of_rounds_gives_the_same_rows(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines, records = read_table(spark, folder, "review_lines"), read_table(spark, folder, "review_stream")
    part = lambda df, key, i: df.where(F.pmod(F.xxhash64(key), F.lit(2)) == i)
    whole, mixed = MasterTable(spark, f"{scratch}/a"), MasterTable(spark, f"{scratch}/b")
    assert whole.read().count() == 0
    whole.merge(1, lines, records)
    mixed.merge(1, records=part(records, "sequence_number", 1))
    mixed.merge(2, part(lines, "line_id", 0), part(records, "sequence_number", 0))
    mixed.merge(3, part(lines, "line_id", 1))
    mixed.merge(3, lines)  # a round that was taken in already changes nothing
    same_rows(rows_of_spark(mixed.read()), rows_of_spark(whole.read()))
    assert mixed.rejected("lines").count() == whole.rejected("lines").count() > 0
    assert mixed.rejected("records").where("reason is null").count() == 0


def test_only_touched_years_are_rewritten(spark, scratch):
    def lines(*rows):
        text = [(i, "f", f'{{"review_id": "{name}", "date": "{date}"}}') for i, name, date in rows]
        return spark.createDataFrame(text, "line_id long, source_file string, line string")

    table = MasterTable(spark, scratch)
    table.merge(1, lines((1, "a", "2020-01-01"), (2, "b", "2021-01-01"), (3, "c", "2022-01-01"), (4, "d", "")))
    table.merge(2, lines((5, "a", "2021-05-05")))  # the only review of 2020 moves to 2021
    assert [name for name in os.listdir(f"{scratch}/reviews/round=2") if "=" in name] == ["year=2021"]
    found = {r.review_id: (r.year, r.copies) for r in table.read().collect()}
    assert found == {"a": (2021, 2), "b": (2021, 1), "c": (2022, 1), "d": (None, 1)}
    table.merge(3, lines((6, "", "2020-01-01")))  # without an id, nothing to merge
    assert table.read().count() == 4
