"""Adding columns that Python computes from a text column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handled at once; one longer text is handled alone.
PIECE_BYTES = 1 << 20

_TEXT = "__text"


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Cut a string array into runs of whole texts of about ``limit`` bytes."""
    first = size = 0
    lengths = pc.binary_length(column).fill_null(0).to_pylist()
    for i, n in enumerate(lengths):
        if size and size + n > limit:
            yield column.slice(first, i - first)
            first, size = i, 0
        size += n
    if len(column) > first:
        yield column.slice(first)


def with_text_columns(
    df: DataFrame,
    text: str,
    columns: list[str],
    fields: str,
    start: Callable[[], Callable[[pa.Array], list]],
) -> DataFrame:
    """``columns`` of ``df`` and new ``fields`` computed from its ``text``.

    ``start`` runs once per task and returns the function that turns a string
    array into one list or array per field. A column of ``columns`` whose name
    is also a new field is replaced.
    """
    added = T.StructType.fromDDL(fields)
    columns = [c for c in columns if c not in added.names]
    source = df.select(*[F.col(f"`{c}`") for c in columns], F.col(f"`{text}`").cast("string").alias(_TEXT))
    schema = T.StructType(source.schema.fields[:-1] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = start()
        types = [to_arrow_type(f.dataType) for f in added.fields]
        for batch in batches:
            at = 0
            for piece in pieces(batch.column(len(columns))):
                old = [batch.column(i).slice(at, len(piece)) for i in range(len(columns))]
                new = [pa.array(v, type=t) for v, t in zip(compute(piece), types)]
                at += len(piece)
                yield pa.RecordBatch.from_arrays(old + new, names=schema.names)

    return source.mapInArrow(run, schema)
