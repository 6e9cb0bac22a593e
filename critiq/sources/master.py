"""The master table of reviews: one version of each, merged from files and the stream.

Reviews are taken in by rounds. A round parses its lines and records once, keeps the
rejected ones with their reasons, and merges the valid ones into the table, which is
partitioned by the year of the review. It reads and rewrites only those years that
hold, or will hold, a review of the round.

Every round writes the years it touched into its own folder and then, in one small
file, which folder holds each year now. A reader therefore sees the table before or after a
round, never in between, and a round that stopped half-way is simply run again. The
folders of earlier rounds stay until someone removes them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from critiq.functions.dates import with_review_time
from critiq.schema import REVIEW_FIELDS, REVIEW_SCHEMA
from critiq.sources import ingest
from critiq.streaming import decode

# Which record of a review is kept: the greatest of these, taken in order.
ORDER = ["from_stream", "arrived", "digits", "sequence_number", "line_id"]
_ORDER_SCHEMA = "from_stream boolean, arrived timestamp, digits int, sequence_number string, line_id long"
_YEARS_SCHEMA = "year int, held_by long, round long"


def _candidates(valid: DataFrame, **order) -> DataFrame:
    """Valid reviews with an id, each as one copy with its place in the order of versions."""
    place = [order.get(field.split()[0], F.lit(None)).cast(field.split()[1]).alias(field.split()[0]) for field in _ORDER_SCHEMA.split(", ")]
    kept = valid.where("review_id != ''").select(*REVIEW_FIELDS, *place, F.lit(1).cast("long").alias("copies"))
    return with_review_time(kept, year_col="year").drop("event_ts")


def one_version(candidates: DataFrame) -> DataFrame:
    """The kept version of each review with the number of all copies; any grouping of merges gives the same."""
    values = [c for c in candidates.columns if c not in ("review_id", "copies")]
    latest = F.max_by(F.struct(*values), F.struct(*ORDER)).alias("kept")
    return candidates.groupBy("review_id").agg(latest, F.sum("copies").alias("copies")).select("review_id", "kept.*", "copies")


class MasterTable:
    """The table below ``root``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _years(self) -> tuple[int, dict[int | None, int]]:
        """The last round and, for every year, the round whose folder holds it."""
        try:
            rows = self.spark.read.schema(_YEARS_SCHEMA).parquet(f"{self.root}/years").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        last = max(row["round"] for row in rows)
        return last, {row["year"]: row["held_by"] for row in rows if row["round"] == last and row["held_by"]}

    def _read(self, years: dict[int | None, int]) -> DataFrame:
        kinds = {field.name: field.dataType.simpleString() for field in REVIEW_SCHEMA}
        schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items()) + f", {_ORDER_SCHEMA}, copies long, year int"
        folder = lambda year: "__HIVE_DEFAULT_PARTITION__" if year is None else year
        parts = [
            self.spark.read.schema(schema).option("basePath", f"{self.root}/reviews/round={held_by}").parquet(
                *[f"{self.root}/reviews/round={held_by}/year={folder(year)}" for year, by in years.items() if by == held_by]
            )
            for held_by in sorted(set(years.values()))
        ]
        table = self.spark.createDataFrame([], schema)
        for part in parts:
            table = table.unionByName(part)
        return table

    def read(self) -> DataFrame:
        """One row for each review: its fields, ``source``, ``copies`` and ``year``."""
        source = F.when(F.col("from_stream"), "stream").otherwise("file").alias("source")
        return self._read(self._years()[1]).select(*REVIEW_FIELDS, source, "copies", "year")

    def rejected(self, kind: str) -> DataFrame:
        """The ``lines`` or ``records`` of all rounds that were not valid, with the reason."""
        return self.spark.read.parquet(f"{self.root}/{kind}").where("status = 'invalid'")

    def _taken(self, classified: DataFrame, kind: str, raw: str, number: int) -> DataFrame:
        """Keep what a round brings, parsed once; the rejected with their raw data."""
        path = f"{self.root}/{kind}/round={number}"
        rows = classified.withColumn(raw, F.when(F.col("status") != "valid", F.col(raw)))
        rows.write.mode("overwrite").partitionBy("status").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path).where("status = 'valid'")

    def merge(self, number: int, lines: DataFrame | None = None, records: DataFrame | None = None) -> None:
        """Take in raw lines and stream records as round ``number``, counted from 1.

        A round that the table already has is left out, so it can be asked for again
        after a failure. ``lines`` has ``line_id``, ``source_file`` and ``line``.
        """
        last, years = self._years()
        if number <= last:
            return
        parts = []
        if lines is not None:
            valid = self._taken(ingest.classify_lines(lines), "lines", "line", number)
            parts.append(_candidates(valid, from_stream=F.lit(False), line_id=F.col("line_id")))
        if records is not None:
            valid = self._taken(decode.classify_records(records), "records", "data", number)
            sequence = F.col("sequence_number")
            order = {"arrived": F.col("arrival_ts"), "digits": F.length(sequence), "sequence_number": sequence}
            parts.append(_candidates(valid, from_stream=F.lit(True), **order))
        new = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        held = self._read(years)
        # A review may be in another year than its new version. This reads ids and years only.
        touched = held.join(new.select("review_id").distinct(), "review_id", "left_semi").select("year").union(new.select("year"))
        touched = {row.year for row in touched.distinct().collect()}
        old = self._read({year: by for year, by in years.items() if year in touched})
        path = f"{self.root}/reviews/round={number}"
        one_version(old.unionByName(new)).write.mode("overwrite").partitionBy("year").parquet(path)
        written = self.spark.read.schema(old.schema).parquet(path).select("year").distinct().collect()
        now = {**{year: by for year, by in years.items() if year not in touched}, **{row.year: number for row in written}}
        rows = [(year, by, number) for year, by in now.items()] or [(None, None, number)]
        # One file, so it is there whole or not at all.
        self.spark.createDataFrame(rows, _YEARS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/years")
