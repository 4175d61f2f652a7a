"""The current order lines as a stored table that all dashboard views read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.lines import current_lines, with_revenue
from ledgerlens.session import work_dir
from ledgerlens.sources.tables import read_table, table_path

#: Bytes of the feed whose current lines go into one bucket, about. Their rows take over ten times as much memory and
#: are sorted twice, by line and by date; larger buckets would spill.
BUCKET_BYTES = 8 << 20


def _state_of(spark: SparkSession, path: str) -> tuple[int, str]:
    """Size of all files under ``path``, and a name that changes when any of them does. Reads no file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    size, state = files.agg(F.sum("length"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return size or 0, format(int(state or 0) % (1 << 64), "016x")


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every order line with its ``revenue``, from a table that is written once per state of the feed.

    Finding the latest versions shuffles the whole feed. The result is kept as an external table of the session's
    catalog, bucketed by ``line_id`` and sorted by ``order_date`` within buckets, so that views only read their
    columns and dates. A feed with new, changed or removed files gets a new table. With a shared catalog,
    later sessions find the table too; drop it, then its folder under the checkpoint folder, to free the space.
    """
    size, state = _state_of(spark, table_path(folder, "order_lines"))
    name = f"current_order_lines_{state}"
    if not (spark.catalog.tableExists(name) and spark.table(name).inputFiles()):
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
        buckets = min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
        # Partitioned like the buckets, so each task writes one file and nothing is shuffled twice.
        feed = read_table(spark, folder, "order_lines").repartition(buckets, "line_id")
        (with_revenue(current_lines(feed)).write.bucketBy(buckets, "line_id").sortBy("order_date")
         .option("path", work_dir(spark, "current-lines")).mode("overwrite").saveAsTable(name))
    return spark.table(name)
