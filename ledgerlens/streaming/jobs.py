"""Structured Streaming queries over the order-line and upload feeds, and the
scheduled high-water-mark job for daily sales.

Streams read the Parquet feed in stored order and merge every micro-batch
with ``foreachBatch`` into tables kept by :mod:`ledgerlens.streaming.state`.
The stream's own checkpoint records which input was consumed; the state's
commit log records which batches were merged, so a restarted query neither
loses nor double-counts lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.streaming.state import CustomerRfm, DailySales, LineUpsert, UploadIngest


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of files) as a stream.

    The file source needs a folder or a pattern; a one-character class turns the
    table's own path into a pattern that matches only that path.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file arriving in ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def merge_stream(stream: DataFrame, state, checkpoint: str, available_now: bool = True):
    """Run ``state.apply`` on every micro-batch; with ``available_now`` process what exists and stop."""
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: state.apply(df, batch_id)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streaming_line_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current-state order lines kept up to date from the feed read as a stream."""
    root = root or work_dir(spark, "stream-line-upsert")
    state = LineUpsert(spark, f"{root}/state")
    merge_stream(table_stream(spark, folder, "order_lines"), state, f"{root}/checkpoint")
    return state.table()


def streaming_daily_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily revenue, orders and lines maintained from the feed read as a stream."""
    root = root or work_dir(spark, "stream-daily-sales")
    state = DailySales(spark, f"{root}/state")
    merge_stream(table_stream(spark, folder, "order_lines"), state, f"{root}/checkpoint")
    return state.table()


def streaming_rfm_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Per-customer recency, frequency and monetary state from the feed read as a stream."""
    root = root or work_dir(spark, "stream-rfm")
    state = CustomerRfm(spark, f"{root}/state")
    merge_stream(table_stream(spark, folder, "order_lines"), state, f"{root}/checkpoint")
    return state.table()


def streaming_upload_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed order lines from upload lines arriving as a stream, with file checks and quarantine."""
    root = root or work_dir(spark, "stream-upload-ingest")
    state = UploadIngest(spark, f"{root}/state")
    merge_stream(table_stream(spark, folder, "upload_lines"), state, f"{root}/checkpoint")
    return state.typed()


# ---------------------------------------------------------------- scheduled batch job

def run_daily_sales_increment(feed: DataFrame, state_root: str, upto=None) -> bool:
    """One scheduled run: merge feed rows ingested after the stored high-water mark (and up to ``upto``).

    The mark is stored with the table in the commit log. Returns False when
    there was nothing new.
    """
    spark = feed.sparkSession
    state = DailySales(spark, state_root)
    mark = state.high_water()
    new = feed
    if mark is not None:
        new = new.where(F.col("ingested_at") > _ntz(mark))
    if upto is not None:
        new = new.where(F.col("ingested_at") <= _ntz(upto))
    top = new.agg(F.max("ingested_at").cast("string").alias("m")).first()["m"]
    if top is None:
        return False
    batch = new.where(F.col("ingested_at") <= _ntz(top))
    return state.apply(batch, state.last_batch() + 1, top)


def _ntz(value) -> F.Column:
    """A timestamp-without-time-zone literal from text or a naive datetime (read as wall-clock time)."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def daily_sales_table(spark: SparkSession, state_root: str) -> DataFrame:
    return DailySales(spark, state_root).table()


def daily_sales_incremental(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Run the scheduled daily-sales merge once against ``state_root`` and return the daily table."""
    root = state_root or work_dir(spark, "daily-sales")
    run_daily_sales_increment(read_table(spark, folder, "order_lines"), root)
    return daily_sales_table(spark, root)


# DuckDB statements of the final tables: the one-pass results the merges must reproduce.
_CURRENT_SQL = """
current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1
),
sales AS (
    SELECT *, CASE WHEN quantity IS NULL OR unit_price IS NULL OR isnan(unit_price) THEN NULL
                   ELSE quantity * unit_price END AS revenue
    FROM current_lines
)"""

DAILY_SALES_SQL = "WITH " + _CURRENT_SQL + """
SELECT CAST(order_date AS DATE) AS order_day,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 6))), 0) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM sales WHERE order_date IS NOT NULL GROUP BY 1
"""

RFM_STATE_SQL = "WITH " + _CURRENT_SQL + """,
anchor AS (SELECT max(order_date) + INTERVAL 1 DAY AS a FROM sales)
SELECT customer_id, max(order_date) AS last_order,
       CAST(floor((epoch_us(max(anchor.a)) - epoch_us(max(order_date))) / 86400000000.0) AS BIGINT) AS recency,
       count(DISTINCT order_id) AS frequency,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 6))), 0) AS DOUBLE) AS monetary
FROM sales, anchor WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
