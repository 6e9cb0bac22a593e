"""The producer job over the raw line table (``review_lines``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from critiq.session import job_dir
from critiq.sources.tables import table_path
from critiq.streaming import publish


def publish_review_stream(
    spark: SparkSession, data_dir: str, sink_factory: Callable[[], publish.RecordSink] = publish.AcceptAllSink
) -> DataFrame:
    """Frame every line, deliver it once and return the delivery report.

    The lines are sent before this function returns; reading the report sends
    nothing.  Without ``sink_factory`` they go to a sink that accepts everything.
    """
    out = job_dir(spark, "publish")
    lines = table_path(data_dir, "review_lines")
    publish.run_resumable_publish(spark, lines, f"{out}/report", f"{out}/checkpoint", sink_factory).awaitTermination()
    return publish.read_report(spark, f"{out}/report")
