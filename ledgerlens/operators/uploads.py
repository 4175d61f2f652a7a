"""Parsing of uploaded sales CSV files held as one row per raw text line.

A file is the lines of one ``upload_id``; ``line_no`` 0 is its header. Fields
are split on commas; a field starting with a double quote runs to the matching
closing quote, and a doubled quote inside it stands for one quote. Header names
match exactly, case included. A file whose header lacks a required column is
rejected whole. In accepted files blank lines are skipped and lines whose field
count differs from the header's (or whose quoting is broken) are quarantined.

Everything here is column expressions and joins on ``upload_id``; no line is
parsed outside Spark's own regular-expression engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns an upload must name in its header, in the order the typed table stores them.
REQUIRED_COLUMNS = [
    "order_id", "order_date", "customer_id", "product_id", "product_name",
    "quantity", "unit_price", "region", "segment",
]
TEXT_COLUMNS = ["order_id", "customer_id", "product_id", "product_name", "region", "segment"]
TYPED_COLUMNS = ["order_date", "quantity", "unit_price"]

# One field and its terminating comma (a comma is appended to every line):
# a quoted field, an unquoted field that does not start with a quote, or an empty field.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|),'
_DATE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
_INTEGER = r"^[+-]?\d+\z"
_DECIMAL = r"^[+-]?\d+(\.\d+)?\z"
_BLANK = r"(?U)^\s*$"


def split_fields(line: Column) -> tuple[Column, Column]:
    """(fields, well_formed): the raw fields of a CSV line, and whether they cover it exactly."""
    text = F.concat(line, F.lit(","))
    pieces = F.regexp_extract_all(text, F.lit(_FIELD), 0)
    fields = F.regexp_extract_all(text, F.lit(_FIELD), 1)
    covered = F.aggregate(pieces, F.lit(0), lambda acc, x: acc + F.length(x))
    return fields, covered == F.length(text)


def unquote(field: Column) -> Column:
    """Field text with its quotes removed (a doubled quote inside stands for one); empty becomes NULL."""
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def parse_order_date(text: Column) -> Column:
    """A real calendar date ``yyyy-MM-dd``, optionally with a valid ``HH:mm:ss``; else NULL."""
    return F.when(text.rlike(_DATE), text.try_cast("timestamp_ntz"))


def parse_quantity(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_unit_price(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


PARSERS = {"order_date": parse_order_date, "quantity": parse_quantity, "unit_price": parse_unit_price}


def headers(uploads: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per upload: its header names, field count, missing required names and status."""
    # File name and upload time repeat on every line of a file: grouping by all three keeps the
    # map-side aggregation hash-based and leaves one row per file before the shuffle.
    per_file = uploads.select("upload_id", "file_name", "uploaded_at").distinct()
    files = per_file.groupBy("upload_id").agg(F.min("file_name").alias("file_name"),
                                             F.min("uploaded_at").alias("uploaded_at"))
    head = uploads.where(F.col("line_no") == 0).select("upload_id", "line")
    fields, _ = split_fields(F.col("line"))
    head = head.select("upload_id", F.transform(fields, unquote).alias("names"))
    req = F.array(*[F.lit(c) for c in required])
    out = files.join(head, "upload_id", "left").withColumn(
        "missing_columns",
        F.array_sort(F.filter(req, lambda c: ~F.coalesce(F.array_contains(F.col("names"), c), F.lit(False)))),
    )
    return out.select(
        "upload_id", "file_name", "uploaded_at", "names",
        F.coalesce(F.size("names"), F.lit(0)).alias("n_fields"),
        "missing_columns",
        F.when(F.size("missing_columns") == 0, "accepted").otherwise("rejected").alias("status"),
    )


def data_lines(uploads: DataFrame, heads: DataFrame) -> DataFrame:
    """Non-blank data lines with their file's header, raw fields and line class.

    ``kind`` is ``kept`` for a well-formed line with the header's field count in
    an accepted file, ``quarantined`` for any other line of an accepted file, and
    ``rejected`` for lines of rejected files. The header table has one row per
    file; the planner broadcasts it when small and otherwise shuffles both sides
    on ``upload_id``, with adaptive execution splitting an oversized file.
    """
    lines = uploads.where((F.col("line_no") > 0) & ~F.col("line").rlike(_BLANK)).select("upload_id", "line_no", "line")
    fields, well_formed = split_fields(F.col("line"))
    lines = lines.select("upload_id", "line_no", fields.alias("fields"), well_formed.alias("well_formed"))
    joined = lines.join(heads.select("upload_id", "names", "n_fields", "status"), "upload_id", "inner")
    kind = (
        F.when(F.col("status") != "accepted", "rejected")
        .when(F.col("well_formed") & (F.size("fields") == F.col("n_fields")), "kept")
        .otherwise("quarantined")
    )
    reason = (
        F.when(F.col("status") != "accepted", None)
        .when(~F.col("well_formed"), "malformed quoting")
        .when(F.size("fields") != F.col("n_fields"), "field count differs from header")
    )
    return joined.withColumn("kind", kind).withColumn("reason", reason)


def field_of(name: str) -> Column:
    """The unquoted text of the named column on a data line (first header match)."""
    pos = F.array_position(F.col("names"), F.lit(name))
    return unquote(F.get(F.col("fields"), (pos - 1).cast("int")))


def typed_lines(classified: DataFrame) -> DataFrame:
    """Kept lines as typed order lines with revenue = quantity × unit_price."""
    return with_types(classified.where(F.col("kind") == "kept"))


def with_types(lines: DataFrame, *also: str) -> DataFrame:
    """Typed order-line columns and revenue of parsed lines, with the columns ``also``."""
    cols = {c: field_of(c) for c in REQUIRED_COLUMNS}
    typed = lines.select(
        "upload_id", "line_no", *also,
        *[(PARSERS[c](cols[c]) if c in PARSERS else cols[c]).alias(c) for c in REQUIRED_COLUMNS],
    )
    return typed.withColumn("revenue", F.col("quantity").cast("double") * F.col("unit_price"))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "quarantined").select("upload_id", "line_no", "reason")


def file_check(heads: DataFrame, classified: DataFrame) -> DataFrame:
    """Per upload: status, missing required columns, data lines, kept and quarantined lines."""
    counts = classified.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("kind") == "kept").alias("kept_lines"),
        F.count_if(F.col("kind") == "quarantined").alias("quarantined_lines"),
    )
    return heads.join(counts, "upload_id", "left").select(
        "upload_id", "file_name", "uploaded_at", "status", "missing_columns",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "kept_lines", "quarantined_lines")],
    )


def value_errors(heads: DataFrame, classified: DataFrame) -> DataFrame:
    """Per accepted upload and typed column: kept lines whose field is non-empty but invalid."""
    kept = classified.where(F.col("kind") == "kept")
    bad = kept.select("upload_id", *[
        (field_of(c).isNotNull() & PARSERS[c](field_of(c)).isNull()).alias(c) for c in TYPED_COLUMNS
    ]).groupBy("upload_id").agg(*[F.count_if(F.col(c)).alias(c) for c in TYPED_COLUMNS])
    accepted = heads.where(F.col("status") == "accepted").select("upload_id")
    wide = accepted.join(bad, "upload_id", "left")
    return wide.select("upload_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("bad_values"))
        for c in TYPED_COLUMNS
    ])).alias("e")).select("upload_id", "e.column_name", "e.bad_values")


def upload_sales_report(typed: DataFrame, heads: DataFrame) -> DataFrame:
    """Per accepted upload: kept lines, total sales, and the product on the single best line."""
    from ledgerlens.functions.columns import money_sum

    best_key = F.when(F.col("revenue").isNotNull(), F.struct(F.col("revenue"), -F.col("line_no")))
    per_file = typed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money_sum("revenue").alias("total_sales"),
        F.max_by("product_name", best_key).alias("best_product"),
        F.max(best_key).alias("_best"),
    )
    accepted = heads.where(F.col("status") == "accepted").select("upload_id")
    out = accepted.join(per_file, "upload_id", "left")
    return out.select(
        "upload_id", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("total_sales"), F.lit(0.0)).alias("total_sales"),
        F.when(F.col("_best").isNotNull(), F.col("best_product")).alias("best_product"),
    )
