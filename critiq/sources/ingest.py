"""Validating raw review JSON Lines and quarantining the lines that fail.

A line is taken without outer spaces, tabs and line breaks.  Empty lines are blank and are
neither kept nor rejected.  A line is valid when it is exactly one JSON object
whose fields of the nine-field review schema have the right JSON types: stars
a number, useful/funny/cool integers, the other fields strings; absent fields
and explicit nulls give null and unknown fields are ignored.  Every other line
is rejected with a reason: ``not_json``, ``not_object`` or ``bad_type``.

Each line is parsed once, into a VARIANT, with native functions.  The line is
parsed inside a two-element array ``[<line>, <end mark>]``: JSON readers stop
after the first complete value, and the end mark is only found in its place
when the line held exactly one value and nothing after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critiq.schema import INTEGER_FIELDS, NUMBER_FIELDS, REVIEW_SCHEMA, STRING_FIELDS

MAX_RECORD_BYTES = 1_048_576

# The end mark as JSON text and as the string it decodes to.
_END_MARK_JSON = '"\\u0000end-of-line\\u0000"'
_END_MARK = "\u0000end-of-line\u0000"

# The JSON reader's own limits would reject long or nested valid lines.  Depth
# stays limited, as each level takes a part of the task's stack.  By default the
# reader also takes single quotes, NaN and infinities, which are not JSON.
_JSON_OPTIONS = {
    "maxStringLen": "2147483647",
    "maxNestingDepth": "3000",
    "maxNumLen": "2147483647",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# White space that may surround a JSON value.
_JSON_SPACE = " \t\n\r"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("DOUBLE", "FLOAT")


def trim_outer(col: Column) -> Column:
    """``col`` without leading and trailing spaces, tabs and line breaks."""
    return F.trim(col, F.lit(_JSON_SPACE))


def _type_col(name: str) -> str:
    return f"_t_{name}"


def _is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def _type_of(value: Column) -> Column:
    """The JSON type of a value, without looking into objects and arrays."""
    nested = _is_object(value) | F.try_variant_get(value, "$", "array<variant>").isNotNull()
    return F.when(nested, F.lit("NESTED")).otherwise(F.schema_of_variant(value))


def _type_ok(name: str) -> Column:
    t = F.col(_type_col(name))
    absent = t.isNull() | (t == "VOID")
    if name in STRING_FIELDS:
        return absent | (t == "STRING")
    if name in NUMBER_FIELDS:
        return absent | t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    if name in INTEGER_FIELDS:
        fits = F.try_variant_get(F.col("_obj"), f"$.{name}", "int").isNotNull()
        return absent | (t.isin(*_INTEGER_TYPES) & fits)
    raise ValueError(name)


def with_json_value(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``_w`` (the parse), ``_one`` (exactly one JSON value) and ``_obj`` (that value).

    ``text_col`` must already be trimmed.  Of a repeated key, the last value
    counts; the session setting that allows this is switched on.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.concat(F.lit("["), F.col(text_col), F.lit("," + _END_MARK_JSON + "]"))
    wrapped = df.withColumn("_w", F.from_json(text, "variant", _JSON_OPTIONS))
    w = F.col("_w")
    return wrapped.withColumn(
        "_one",
        F.coalesce(
            w.isNotNull()
            & (F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARK))
            & F.try_variant_get(w, "$[2]", "variant").isNull(),
            F.lit(False),
        ),
    ).withColumn("_obj", F.try_variant_get(w, "$[0]", "variant"))


def classify_json(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``status``, ``reason`` and the typed review fields for ``text_col``.

    ``text_col`` must already be trimmed.  ``status`` is ``blank``, ``valid``
    or ``invalid``; ``reason`` is null unless invalid; the fields are null
    unless valid.  The parse runs once per row: each step below is its own
    projection, so the variant is computed once and reused by reference.
    """
    text = F.col(text_col)
    located = with_json_value(df, text_col)
    obj = F.col("_obj")
    typed = located.select(
        "*",
        _is_object(obj).alias("_t_top"),
        *[
            _type_of(F.try_variant_get(obj, f"$.{f.name}", "variant")).alias(_type_col(f.name))
            for f in REVIEW_SCHEMA.fields
        ],
    )
    types_ok = None
    for f in REVIEW_SCHEMA.fields:
        ok = _type_ok(f.name)
        types_ok = ok if types_ok is None else (types_ok & ok)
    reason = (
        F.when(text == F.lit(""), F.lit(None).cast("string"))
        .when(~F.col("_one"), F.lit("not_json"))
        .when(~F.coalesce("_t_top", F.lit(False)), F.lit("not_object"))
        .when(~F.coalesce(types_ok, F.lit(False)), F.lit("bad_type"))
    )
    reasoned = typed.withColumn("reason", reason)
    status = (
        F.when(text == F.lit(""), F.lit("blank"))
        .when(F.col("reason").isNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    with_status = reasoned.withColumn("status", status)
    valid = F.col("status") == "valid"
    fields = [
        F.when(valid, F.try_variant_get(obj, f"$.{f.name}", f.dataType.simpleString())).alias(f.name)
        for f in REVIEW_SCHEMA.fields
    ]
    keep = [F.col(c) for c in with_status.columns if not c.startswith("_t_") and c not in ("_w", "_one", "_obj")]
    return with_status.select(*keep, *fields)


def digest(data: F.Column) -> F.Column:
    """The 32 bytes that stand for a text or payload when copies are searched."""
    return F.unhex(F.sha2(data, 256))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status``, ``reason``, ``oversized`` and the typed review fields."""
    trimmed = lines.withColumn("_trimmed", trim_outer(F.col(line_col))).withColumn(
        "oversized", F.octet_length("_trimmed") > MAX_RECORD_BYTES
    )
    return classify_json(trimmed, "_trimmed").drop("_trimmed")


def keep_status(classified: DataFrame, status: str, cols: list[str]) -> DataFrame:
    """Rows of ``classified`` with the given status, projected to ``cols``.

    Written as the explode of a one-element array that is null for other rows,
    not as a filter: the optimizer pushes filters below the projections they
    read, which would inline the JSON parse into the filter and parse every
    row twice.  A generator keeps the status computed once per row.
    """
    picked = F.when(F.col("status") == status, F.array(F.struct(*[F.col(c) for c in cols])))
    return classified.select(F.inline(picked))


def valid_records(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The valid lines as typed review rows, with the columns in ``keep``."""
    return keep_status(classified, "valid", list(keep or []) + [f.name for f in REVIEW_SCHEMA.fields])


def rejects(classified: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """The invalid lines with their raw text and reason."""
    return keep_status(classified, "invalid", [*keep, line_col, "reason"])


def ingest_counts(classified: DataFrame) -> DataFrame:
    """Numbers of valid, invalid and blank lines, as one row."""
    s = F.col("status")
    return classified.agg(
        F.count(F.when(s == "valid", 1)).alias("valid"),
        F.count(F.when(s == "invalid", 1)).alias("invalid"),
        F.count(F.when(s == "blank", 1)).alias("blank"),
    )


def save_classified(classified: DataFrame, path: str) -> DataFrame:
    """Write classified lines as a table with a folder per status, and return it as read back.

    Lines are parsed once, whatever is then asked of the table.  Valid lines
    are kept as typed fields only, others with their raw text.
    """
    text = F.when(F.col("status") != "valid", F.col("line")).alias("line")
    kept = classified.select(*[text if c == "line" else F.col(c) for c in classified.columns])
    kept.write.partitionBy("status").parquet(path)
    return classified.sparkSession.read.schema(kept.schema).parquet(path)


def line_validation_audit(lines: DataFrame) -> DataFrame:
    """Per source file: lines, blank, valid, invalid, oversized and repeated.

    ``repeated`` counts lines whose exact text occurred at a smaller line_id
    anywhere in the table.  Texts are compared by SHA-256 digest, so the lines
    themselves are not shuffled.  Lines are first counted per (digest, file),
    which collapses copies map-side: a text repeated millions of times becomes
    one row per file before the per-text step.
    """
    classified = classify_lines(lines.select("line_id", "source_file", "line")).select(
        "source_file", "status", "oversized"
    )
    s = F.col("status")
    counts = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(s == "blank", 1)).alias("blank"),
        F.count(F.when(s == "valid", 1)).alias("valid"),
        F.count(F.when(s == "invalid", 1)).alias("invalid"),
        F.count(F.when(F.col("oversized"), 1)).alias("oversized"),
    )
    per_file = lines.groupBy(digest(F.col("line")).alias("line"), "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first_id")
    )
    first_anywhere = F.min("first_id").over(Window.partitionBy("line"))
    repeated = (
        per_file.withColumn(
            "rep",
            F.col("n") - F.when(F.col("first_id") == first_anywhere, 1).otherwise(0),
        )
        .groupBy("source_file")
        .agg(F.sum("rep").alias("repeated"))
    )
    return counts.join(repeated, "source_file", "left").select(
        "source_file",
        "lines",
        "blank",
        "valid",
        "invalid",
        "oversized",
        F.coalesce(F.col("repeated"), F.lit(0)).cast("long").alias("repeated"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Distinct non-blank lines that occur at least twice, with copy counts.

    Lines are grouped by SHA-256 digest, which keeps their text out of the shuffle.
    """
    return (
        lines.where(trim_outer(F.col("line")) != F.lit(""))
        .groupBy(digest(F.col("line")))
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.count(F.lit(1)).alias("copies"),
            F.first(F.octet_length("line")).cast("long").alias("bytes"),
        )
        .where(F.col("copies") >= 2)
        .select("first_line_id", "copies", "bytes")
    )
