"""Publishing raw review lines to a record stream.

Framing is a DataFrame step: each line is taken without outer white space;
blank lines are skipped; a line over 1,048,576 UTF-8 bytes is ``oversized``;
a line that is not exactly one JSON object is ``invalid`` (field types are not
checked here); every other line becomes a record whose data is the line's
UTF-8 bytes and whose partition key is its ``business_id`` when that is a
non-empty string, else ``default_partition``.

Delivery runs on the executors: records are hash-partitioned by key and sorted
by line_id, and every task sends its records through a client made by the
caller's ``sink_factory``, in requests of at most 500 records and 5 MiB.
Refused records alone are resent, at most 5 attempts in all, pausing
``min(base * 2**n, 30)`` seconds between attempts; records still refused
are reported as ``failed``, never as ``sent``.  Delivery is at least once.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.sources.ingest import MAX_RECORD_BYTES, trim_outer, with_json_value
from critiq.sources.tables import is_written, stream_path

DEFAULT_PARTITION = "default_partition"
MAX_REQUEST_RECORDS = 500
MAX_REQUEST_BYTES = 5 * 1024 * 1024
MAX_ATTEMPTS = 5
MAX_PAUSE_S = 30.0

REPORT_SCHEMA = "line_id long, status string, partition_key string, data binary"


class RecordSink(Protocol):
    """A stream client: takes (partition_key, data) records, returns one ack flag each."""

    def put_records(self, records: list[tuple[str, bytes]]) -> list[bool]: ...


class AcceptAllSink:
    """A sink that acknowledges every record and keeps none of them."""

    def put_records(self, records: list[tuple[str, bytes]]) -> list[bool]:
        return [True] * len(records)


def frame_lines(lines: DataFrame) -> DataFrame:
    """line_id, status (``framed``/``oversized``/``invalid``), partition_key and data.

    Blank lines give no row.
    """
    trimmed = lines.select("line_id", trim_outer(F.col("line")).alias("_t")).where(F.col("_t") != "")
    parsed = with_json_value(trimmed, "_t")
    obj = F.col("_obj")
    is_object = F.col("_one") & F.coalesce(F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False))
    biz_type = F.schema_of_variant(F.try_variant_get(obj, "$.business_id", "variant"))
    biz = F.try_variant_get(obj, "$.business_id", "string")
    key = F.when((biz_type == "STRING") & (biz != ""), biz).otherwise(F.lit(DEFAULT_PARTITION))
    status = (
        F.when(F.octet_length("_t") > MAX_RECORD_BYTES, F.lit("oversized"))
        .when(~is_object, F.lit("invalid"))
        .otherwise(F.lit("framed"))
    )
    staged = parsed.select("line_id", "_t", status.alias("status"), key.alias("_key"))
    framed = F.col("status") == "framed"
    return staged.select(
        "line_id",
        "status",
        F.when(framed, F.col("_key")).alias("partition_key"),
        F.when(framed, F.encode("_t", "UTF-8")).alias("data"),
    )


def _requests(records: list[tuple[int, str, bytes]]):
    """Split records into requests within the record and byte limits."""
    batch, size = [], 0
    for rec in records:
        n = len(rec[2]) + len(rec[1].encode("utf-8"))
        if batch and (len(batch) >= MAX_REQUEST_RECORDS or size + n > MAX_REQUEST_BYTES):
            yield batch
            batch, size = [], 0
        batch.append(rec)
        size += n
    if batch:
        yield batch


def send_with_retries(
    sink: RecordSink,
    request: list[tuple[int, str, bytes]],
    sleep: Callable[[float], None] = time.sleep,
    base_pause_s: float = 1.0,
) -> dict[int, bool]:
    """Send one request; resend only refused records; at most MAX_ATTEMPTS attempts."""
    pending = list(request)
    outcome: dict[int, bool] = {}
    for attempt in range(MAX_ATTEMPTS):
        if attempt:
            sleep(min(base_pause_s * 2 ** attempt, MAX_PAUSE_S))
        try:
            acks = sink.put_records([(k, d) for _, k, d in pending])
        except Exception:
            acks = [False] * len(pending)
        refused = []
        for rec, ok in zip(pending, acks):
            if ok:
                outcome[rec[0]] = True
            else:
                refused.append(rec)
        pending = refused
        if not pending:
            break
    for rec in pending:
        outcome[rec[0]] = False
    return outcome


def _deliverer(sink_factory: Callable[[], RecordSink], sleep, base_pause_s):
    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sink = sink_factory()
        carry: list[tuple[int, str, bytes]] = []
        for pdf in batches:
            carry.extend(zip(pdf["line_id"].tolist(), pdf["partition_key"].tolist(), pdf["data"].tolist()))
            ready = []
            if len(carry) >= MAX_REQUEST_RECORDS:
                cut = len(carry) - len(carry) % MAX_REQUEST_RECORDS
                ready, carry = carry[:cut], carry[cut:]
            yield from _send_all(sink, ready, sleep, base_pause_s)
        yield from _send_all(sink, carry, sleep, base_pause_s)

    return deliver


def _send_all(sink, records, sleep, base_pause_s):
    for request in _requests(records):
        outcome = send_with_retries(sink, request, sleep, base_pause_s)
        yield pd.DataFrame(
            {
                "line_id": [r[0] for r in request],
                "status": ["sent" if outcome[r[0]] else "failed" for r in request],
                "partition_key": [r[1] for r in request],
                "data": [bytes(r[2]) for r in request],
            }
        )


def deliver_records(
    framed: DataFrame,
    sink_factory: Callable[[], RecordSink] = AcceptAllSink,
    partitions: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
    base_pause_s: float = 1.0,
) -> DataFrame:
    """Deliver the framed rows and return the delivery report, one row per line.

    Records of one partition key go to one task in line_id order, as a stream
    shard requires; rows that were not framed pass straight to the report.
    Records are sent whenever the result is computed, so write it once and read
    that; ``run_resumable_publish`` does.
    """
    to_send = framed.where(F.col("status") == "framed").select("line_id", "partition_key", "data")
    n = partitions or framed.sparkSession.sparkContext.defaultParallelism
    ordered = to_send.repartition(n, "partition_key").sortWithinPartitions("partition_key", "line_id")
    delivered = ordered.mapInPandas(_deliverer(sink_factory, sleep, base_pause_s), REPORT_SCHEMA)
    others = framed.where(F.col("status") != "framed").select("line_id", "status", "partition_key", "data")
    return delivered.unionByName(others)


def publish_lines(
    lines: DataFrame,
    sink_factory: Callable[[], RecordSink] = AcceptAllSink,
    **kwargs,
) -> DataFrame:
    """Frame and deliver raw lines; the delivery report."""
    return deliver_records(frame_lines(lines), sink_factory, **kwargs)


LINE_SCHEMA = "line_id long, source_file string, line string"


#: Lines whose delivery is recorded together; a stop repeats these at most.
STEP_LINES = 1_000_000


class ResumablePublisher:
    """Per-batch step of the incremental producer: frame, deliver, report.

    A batch's lines are framed once, into a table with the batch's steps: stretches of
    about ``step_lines`` lines in line_id order. Each step is delivered and its
    report written before the next begins. A batch replayed after a stop
    goes on with the first step without a report, so its records before that are not
    sent again, and each line_id is once in the report.
    """

    def __init__(
        self, report_dir: str, sink_factory: Callable[[], RecordSink] = AcceptAllSink, step_lines: int = STEP_LINES, **kwargs
    ):
        self.report_dir = report_dir.rstrip("/")
        self.sink_factory, self.step_lines = sink_factory, step_lines
        self.kwargs = kwargs

    def _framed(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """The batch's framed lines with their ``step``; readers of the report skip their folder."""
        spark, path = lines.sparkSession, f"{self.report_dir}/_framed/batch={batch_id}"
        if not is_written(spark, path):
            steps = -(-lines.count() // self.step_lines)
            ends = lines.approxQuantile("line_id", [i / steps for i in range(1, steps)], 0.001) if steps > 1 else []
            step = sum(((F.col("line_id") > end).cast("int") for end in sorted(set(ends))), F.lit(0))
            frame_lines(lines).withColumn("step", step).write.mode("overwrite").partitionBy("step").parquet(path)
        return spark.read.schema(REPORT_SCHEMA + ", step int").parquet(path)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        framed = self._framed(lines, batch_id)
        for step in sorted(row.step for row in framed.select("step").distinct().collect()):
            path = f"{self.report_dir}/batch={batch_id}/step={step}"
            if not is_written(lines.sparkSession, path):
                report = deliver_records(framed.where(F.col("step") == step), self.sink_factory, **self.kwargs)
                report.write.mode("overwrite").parquet(path)


def run_resumable_publish(
    spark,
    source_dir: str,
    report_dir: str,
    checkpoint_dir: str,
    sink_factory: Callable[[], RecordSink] = AcceptAllSink,
    files_per_batch: int = 1,
    **kwargs,
):
    """Publish line files as they arrive in ``source_dir`` (Parquet, ``LINE_SCHEMA``).

    ``source_dir`` may also be one file.

    Progress is the streaming checkpoint, and within a file the report of each step
    (``ResumablePublisher``). A restart resumes after the last reported step without
    skipping lines, and a restart after a complete run delivers nothing.
    """
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_path(source_dir))
    )
    job = ResumablePublisher(report_dir, sink_factory, **kwargs)
    return (
        lines.writeStream.foreachBatch(job.process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_report(spark, report_dir: str) -> DataFrame:
    """The delivery report written so far, one row per line_id."""
    return spark.read.schema(REPORT_SCHEMA).parquet(report_dir).select("line_id", "status", "partition_key", "data")
