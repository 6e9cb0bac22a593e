"""Writing results as CSV folders or single files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from critiq.operators.results import CSV_WRITE_OPTIONS


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Write ``df`` as CSV under ``path``, replacing earlier output.

    Quotes are doubled and values are not trimmed, so text survives a read with
    ``critiq.operators.results.CSV_READ_OPTIONS``.  ``single_file`` writes one
    part file through one task; use it only for small results.
    """
    out = df.repartition(1) if single_file else df
    opts = {**CSV_WRITE_OPTIONS, "header": "true" if header else "false"}
    out.write.mode("overwrite").options(**opts).csv(path)
