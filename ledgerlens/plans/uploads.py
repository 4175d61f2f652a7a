"""Ingest of uploaded sales CSV files: typed lines, file checks, value errors,
per-file reports and replacement of the active sales data set."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ledgerlens.operators import sales as S
from ledgerlens.operators import uploads as U
from ledgerlens.operators.ordered import materialize
from ledgerlens.session import work_dir
from ledgerlens.streaming.commits import CommitLog
from ledgerlens.sources.tables import read_table

TYPED_COLUMNS = ["upload_id", "line_no", *U.REQUIRED_COLUMNS, "revenue"]


def _parsed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Headers, written once as every report needs them twice, and the data lines classified by them."""
    uploads = read_table(spark, folder, "upload_lines")
    heads = materialize(U.headers(uploads), "upload-headers")
    return heads, U.data_lines(uploads, heads)


def ingest_uploads(uploads: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted lines as a typed table and quarantined lines with their reason.

    Each run writes fresh folders under ``out_dir`` and then commits them in a
    log there; readers take the latest committed run. A run that stops before
    its commit is simply run again: nothing it wrote is read, and nothing
    already written is overwritten or duplicated.
    """
    spark = uploads.sparkSession
    log = CommitLog(spark, out_dir)
    last = log.latest()
    version = 1 if last is None else last.version + 1
    path = log.version_path(version, "lines")
    # One pass parses every line and writes both tables, each to its own folder by kind.
    parsed = U.with_types(U.data_lines(uploads, U.headers(uploads)).where("kind <> 'rejected'"), "kind", "reason")
    parsed.write.partitionBy("kind").parquet(path)
    log.commit(version, version, None, {"lines": path})
    stored = spark.read.schema(parsed.schema).parquet(path)
    return (stored.where("kind = 'kept'").select(*TYPED_COLUMNS),
            stored.where("kind = 'quarantined'").select("upload_id", "line_no", "reason"))


def order_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines of every accepted upload, written and read back from the ingest table."""
    lines, _ = ingest_uploads(read_table(spark, folder, "upload_lines"), work_dir(spark, "upload-ingest"))
    return lines


def upload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines of accepted uploads with the reason, written and read back from the ingest.

    A quarantined line is one whose quoting is broken or whose field count differs
    from its file's header; the table lets an operator see exactly which lines of
    which file were held back instead of silently losing them.
    """
    _, quarantine = ingest_uploads(read_table(spark, folder, "upload_lines"), work_dir(spark, "upload-ingest"))
    return quarantine


def upload_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: accepted or rejected, missing columns, data/kept/quarantined line counts."""
    heads, classified = _parsed(spark, folder)
    return U.file_check(heads, classified)


def upload_value_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted upload and typed column, the non-empty values that fail to parse."""
    heads, classified = _parsed(spark, folder)
    return U.value_errors(heads, classified)


def csv_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted upload: line count, total sales and the product on the best single line."""
    heads, classified = _parsed(spark, folder)
    return U.upload_sales_report(U.typed_lines(classified), heads)


# ---------------------------------------------------------------- active data set

def _latest_pointer(spark: SparkSession, store: str) -> DataFrame | None:
    try:
        pointers = spark.read.json(f"{store}/_pointers")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return pointers.orderBy(F.col("version").desc()).limit(1)


def apply_uploads(uploads: DataFrame, store: str) -> DataFrame:
    """Apply uploads in (uploaded_at, upload_id) order to the active sales data set in ``store``.

    A rejected file changes nothing. An accepted file is validated fully, its
    typed lines are written to a new version folder, and only then is a new
    pointer row appended; readers take the pointer with the highest version, so
    a stop before the pointer is written leaves the previous data set active.
    Within one call, an accepted upload followed by a later accepted upload is
    replaced at once, so only the last accepted upload of the call is written.
    The product, region and segment choice lists are rebuilt from the new set.
    Returns the pointer row of the active data set (no row if none).
    """
    spark = uploads.sparkSession
    heads = materialize(U.headers(uploads), "upload-headers")
    accepted = heads.where("status = 'accepted'")
    chosen = accepted.orderBy(F.col("uploaded_at").desc(), F.col("upload_id").desc()).limit(1).collect()
    current = _latest_pointer(spark, store)
    if not chosen:
        return current if current is not None else spark.createDataFrame(
            [], "upload_id bigint, file_name string, uploaded_at timestamp_ntz, row_count bigint")
    row = chosen[0]
    previous_version = current.first()["version"] if current is not None and current.first() is not None else 0
    version = int(previous_version) + 1
    data_path = f"{store}/versions/v{version:08d}-{uuid.uuid4().hex[:12]}"
    # Only the lines of the new data set are parsed.
    U.typed_lines(U.data_lines(uploads.where(F.col("upload_id") == row["upload_id"]), heads)).write.parquet(f"{data_path}/lines")
    active = spark.read.parquet(f"{data_path}/lines")
    S.filter_options(active).write.parquet(f"{data_path}/choices")
    pointer = spark.createDataFrame(
        [(version, row["upload_id"], row["file_name"], row["uploaded_at"], active.count(), data_path)],
        "version bigint, upload_id bigint, file_name string, uploaded_at timestamp_ntz, row_count bigint, path string",
    )
    pointer.coalesce(1).write.mode("append").json(f"{store}/_pointers")
    return pointer


def dataset_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The upload that is the active sales data set after applying every upload in time order."""
    store = work_dir(spark, "active-sales")
    pointer = apply_uploads(read_table(spark, folder, "upload_lines"), store)
    return pointer.select("upload_id", "file_name", F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"),
                          "row_count")


# DuckDB statements of the ingest results: the same field rules written with DuckDB's regular expressions.
_PARSED_SQL = r"""
fields AS (
    SELECT upload_id, file_name, uploaded_at, line_no, line,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS raw,
           list_sum(list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 0),
                                   lambda x: length(x))) = length(line) + 1 AS well_formed
    FROM upload_lines
),
unq AS (
    SELECT *, list_transform(raw, lambda f: nullif(CASE WHEN starts_with(f, '"')
                                                   THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                                                   ELSE f END, '')) AS vals
    FROM fields
),
files AS (SELECT upload_id, min(file_name) AS file_name, min(uploaded_at) AS uploaded_at FROM upload_lines GROUP BY 1),
heads AS (
    SELECT files.*, h.vals AS names, coalesce(len(h.vals), 0) AS n_fields,
           list_sort(list_filter(['order_id', 'order_date', 'customer_id', 'product_id', 'product_name',
                                  'quantity', 'unit_price', 'region', 'segment'],
                                 lambda c: NOT coalesce(list_contains(h.vals, c), false))) AS missing_columns
    FROM files LEFT JOIN unq h ON h.upload_id = files.upload_id AND h.line_no = 0
),
data AS (
    SELECT d.upload_id, d.line_no, d.vals, h.names,
           CASE WHEN len(h.missing_columns) > 0 THEN 'rejected'
                WHEN d.well_formed AND len(d.raw) = h.n_fields THEN 'kept' ELSE 'quarantined' END AS kind
    FROM unq d JOIN heads h USING (upload_id)
    WHERE d.line_no > 0 AND NOT regexp_full_match(d.line, '\s*')
),
kept AS (
    SELECT upload_id, line_no,
           vals[list_position(names, 'order_id')] AS order_id,
           vals[list_position(names, 'order_date')] AS order_date_text,
           vals[list_position(names, 'customer_id')] AS customer_id,
           vals[list_position(names, 'product_id')] AS product_id,
           vals[list_position(names, 'product_name')] AS product_name,
           vals[list_position(names, 'quantity')] AS quantity_text,
           vals[list_position(names, 'unit_price')] AS unit_price_text,
           vals[list_position(names, 'region')] AS region,
           vals[list_position(names, 'segment')] AS segment
    FROM data WHERE kind = 'kept'
),
typed AS (
    SELECT upload_id, line_no, order_id,
           CASE WHEN regexp_full_match(order_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(order_date_text, '%Y-%m-%d') AS TIMESTAMP)
                WHEN regexp_full_match(order_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(order_date_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS order_date,
           customer_id, product_id, product_name,
           CASE WHEN regexp_full_match(quantity_text, '[+-]?[0-9]+') THEN TRY_CAST(quantity_text AS BIGINT) END
               AS quantity,
           CASE WHEN regexp_full_match(unit_price_text, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(unit_price_text AS DOUBLE) END AS unit_price,
           region, segment, order_date_text, quantity_text, unit_price_text
    FROM kept
)"""

ORDER_LINES_INGEST_SQL = "WITH " + _PARSED_SQL + """
SELECT upload_id, line_no, order_id, order_date, customer_id, product_id, product_name, quantity, unit_price,
       region, segment, quantity * unit_price AS revenue
FROM typed
"""

UPLOAD_QUARANTINE_SQL = "WITH " + _PARSED_SQL + """
SELECT upload_id, line_no,
       CASE WHEN NOT f.well_formed THEN 'malformed quoting' ELSE 'field count differs from header' END AS reason
FROM data JOIN fields f USING (upload_id, line_no)
WHERE kind = 'quarantined'
"""

UPLOAD_FILE_CHECK_SQL = "WITH " + _PARSED_SQL + """
SELECT h.upload_id, h.file_name, h.uploaded_at,
       CASE WHEN len(h.missing_columns) = 0 THEN 'accepted' ELSE 'rejected' END AS status, h.missing_columns,
       count(d.line_no) AS data_lines, count(d.line_no) FILTER (WHERE d.kind = 'kept') AS kept_lines,
       count(d.line_no) FILTER (WHERE d.kind = 'quarantined') AS quarantined_lines
FROM heads h LEFT JOIN data d USING (upload_id)
GROUP BY h.upload_id, h.file_name, h.uploaded_at, h.missing_columns
"""

UPLOAD_VALUE_ERRORS_SQL = "WITH " + _PARSED_SQL + """,
accepted AS (SELECT upload_id FROM heads WHERE len(missing_columns) = 0),
bad AS (
    SELECT upload_id,
           count(*) FILTER (WHERE order_date_text IS NOT NULL AND order_date IS NULL) AS order_date,
           count(*) FILTER (WHERE quantity_text IS NOT NULL AND quantity IS NULL) AS quantity,
           count(*) FILTER (WHERE unit_price_text IS NOT NULL AND unit_price IS NULL) AS unit_price
    FROM typed GROUP BY 1
)
SELECT a.upload_id, c.column_name,
       coalesce(CASE c.column_name WHEN 'order_date' THEN b.order_date WHEN 'quantity' THEN b.quantity
                ELSE b.unit_price END, 0) AS bad_values
FROM accepted a CROSS JOIN (SELECT unnest(['order_date', 'quantity', 'unit_price']) AS column_name) c
LEFT JOIN bad b USING (upload_id)
"""

CSV_SALES_REPORT_SQL = "WITH " + _PARSED_SQL + """,
accepted AS (SELECT upload_id FROM heads WHERE len(missing_columns) = 0),
rev AS (SELECT upload_id, line_no, product_name, quantity * unit_price AS revenue FROM typed),
best AS (
    SELECT upload_id, product_name AS best_product FROM rev WHERE revenue IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY revenue DESC, line_no) = 1
),
agg AS (
    SELECT upload_id, count(*) AS line_count,
           CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 6))), 0) AS DOUBLE) AS total_sales
    FROM rev GROUP BY 1
)
SELECT a.upload_id, coalesce(agg.line_count, 0) AS line_count, coalesce(agg.total_sales, 0.0) AS total_sales,
       best.best_product
FROM accepted a LEFT JOIN agg USING (upload_id) LEFT JOIN best USING (upload_id)
"""

DATASET_REPLACE_SQL = "WITH " + _PARSED_SQL + """,
checked AS (
    SELECT h.upload_id, h.file_name, h.uploaded_at, count(d.line_no) FILTER (WHERE d.kind = 'kept') AS row_count
    FROM heads h LEFT JOIN data d USING (upload_id)
    WHERE len(h.missing_columns) = 0 GROUP BY h.upload_id, h.file_name, h.uploaded_at
)
SELECT upload_id, file_name, uploaded_at, row_count FROM checked
ORDER BY uploaded_at DESC, upload_id DESC LIMIT 1
"""
