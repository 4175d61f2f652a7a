"""Tables kept current from the order-line and upload feeds, one merge per batch.

Each merge reads the last committed version, combines it with the batch and
writes the next version, committing through :class:`CommitLog`. The same merge
serves a scheduled batch job (rows past a high-water mark) and a Structured
Streaming query (``foreachBatch``), so both give the result of one pass over
the whole feed, however the rows were divided into batches.

Per batch, only the affected keys are recomputed: the order days (or
customers) of the new rows and of the older versions those rows replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import days_between, money_sum, revenue
from ledgerlens.operators import uploads as U
from ledgerlens.operators.lines import LINE_COLUMNS, current_lines
from ledgerlens.streaming.commits import Commit, CommitLog

LINE_SCHEMA = (
    "line_id bigint, order_id string, order_date timestamp_ntz, customer_id string, customer_name string, "
    "product_id string, product_name string, quantity bigint, unit_price double, region string, segment string, "
    "ingested_at timestamp_ntz"
)


class _Merged:
    """Common commit handling: skip batches already committed, number versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = CommitLog(spark, root)

    def _begin(self, batch_id: int) -> tuple[Commit | None, int] | None:
        """(last commit, next version), or None when the batch was already committed."""
        last = self.log.latest()
        if last is not None and batch_id <= last.batch_id:
            return None
        return last, (last.version + 1 if last is not None else 1)

    def last_batch(self) -> int:
        last = self.log.latest()
        return -1 if last is None else last.batch_id

    def high_water(self) -> str | None:
        last = self.log.latest()
        return None if last is None else last.high_water


def _parts(commit: Commit | None, table: str) -> dict[str, str]:
    """Partition key → folder of the committed partitions of ``table``."""
    prefix = f"{table}@"
    return {k[len(prefix):]: v for k, v in (commit.paths if commit else {}).items() if k.startswith(prefix)}


def _read_paths(spark: SparkSession, paths, schema: str) -> DataFrame:
    """Read committed folders. Partition folders are read through the version folder that holds
    them, with a filter on the partition key, so the file listing is one per version folder."""
    paths = list(paths)
    empty = spark.createDataFrame([], schema)
    if not paths:
        return empty
    columns = empty.columns
    by_folder: dict[str, list[int]] = {}
    plain = []
    for path in paths:
        folder, sep, key = path.rpartition("/pkey=")
        if sep:
            by_folder.setdefault(folder, []).append(int(key))
        else:
            plain.append(path)
    parts = [spark.read.schema(schema).parquet(*plain)] if plain else []
    for folder, keys in by_folder.items():
        parts.append(spark.read.parquet(folder).where(F.col("pkey").isin(keys)).select(*columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _keys(df: DataFrame, key: F.Column) -> set[str]:
    """Distinct partition keys a batch touches (bounded by the number of partitions)."""
    return {str(r["k"]) for r in df.select(key.alias("k")).distinct().collect()}


# Lines are stored in ranges of 2^24 consecutive line ids: a batch of new lines touches the newest
# ranges, and a correction only the range of its own id.
LINE_RANGE = 1 << 24


def _line_range(c: str = "line_id") -> F.Column:
    return F.floor(F.col(c) / LINE_RANGE).cast("bigint")


def _day_key(c: str) -> F.Column:
    """Partition key of an order day: yyyymmdd, or -1 without a date."""
    return F.coalesce(F.date_format(F.col(c), "yyyyMMdd").cast("bigint"), F.lit(-1).cast("bigint"))


def latest_in_ranges(lines: DataFrame) -> DataFrame:
    """Latest version of every line, dealt to tasks by ranges of line ids.

    The ranges bring the versions of a line together and also suit the stored line-id ranges, so whole
    lines are shuffled once.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return current_lines(lines.repartitionByRange(tasks, "line_id"), LINE_COLUMNS)


class LineUpsert(_Merged):
    """Current-state order-line table keyed by ``line_id``: the newest version of each line wins.

    The table is stored in line-id ranges, and a batch rewrites only the ranges
    its lines fall in; every other range keeps its committed folder.
    """

    def apply(self, batch: DataFrame, batch_id: int, high_water: str | None = None) -> bool:
        begun = self._begin(batch_id)
        if begun is None:
            return False
        last, version = begun
        rows = batch.select(*LINE_COLUMNS)
        old = _parts(last, "lines")
        touched = _keys(rows, _line_range())
        current = _read_paths(self.spark, [old[k] for k in touched if k in old], LINE_SCHEMA)
        merged = latest_in_ranges(current.unionByName(rows))
        path = self.log.version_path(version, "lines")
        merged.withColumn("pkey", _line_range()).write.partitionBy("pkey").parquet(path)
        # Each touched range holds at least the lines that touched it.
        parts = {**old, **{k: f"{path}/pkey={k}" for k in touched}}
        self.log.commit(version, batch_id, high_water, {f"lines@{k}": v for k, v in parts.items()})
        return True

    def table(self) -> DataFrame:
        return _read_paths(self.spark, _parts(self.log.latest(), "lines").values(), LINE_SCHEMA)


_DAILY_LINES = "line_id bigint, ingested_at timestamp_ntz, order_id string, order_day date, revenue double"
_DAILY = "order_day date, revenue double, orders bigint, lines bigint"


def _daily_lines(feed: DataFrame) -> DataFrame:
    return feed.select(
        "line_id", "ingested_at", "order_id", F.to_date("order_date").alias("order_day"),
        revenue("quantity", "unit_price").alias("revenue"),
    )


def _aggregate_days(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_day").isNotNull()).groupBy("order_day").agg(
        money_sum("revenue").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def _merge_day_partitions(state: _Merged, last: Commit | None, version: int, new: DataFrame,
                          schema: str, seen: list[str]) -> tuple[DataFrame, DataFrame, set[str], dict[str, str]]:
    """Merge the line versions ``new`` into lines stored by order day.

    The older versions of the batch's lines are found with a narrow scan (line id, day and
    the columns ``seen``) of the stored lines; the days of both are the touched
    partitions, which are rewritten, while other days keep their folders.
    Returns (distinct days and ``seen`` of the older versions, lines of the touched days, touched keys, new
    partition map). The lines are read from their new folders, so they are merged and sorted only once.
    """
    old = _parts(last, "lines")
    stored = _read_paths(state.spark, old.values(), schema).select("line_id", "order_day", *seen)
    replaced = stored.join(new.select("line_id"), "line_id", "left_semi").drop("line_id").distinct().persist()
    touched = _keys(new, _day_key("order_day")) | _keys(replaced, _day_key("order_day"))
    previous = _read_paths(state.spark, [old[k] for k in touched if k in old], schema)
    merged = current_lines(previous.unionByName(new))
    path = state.log.version_path(version, "lines")
    # Small days share a task, and a very large one is written by several.
    merged.withColumn("pkey", _day_key("order_day")).hint("rebalance", "pkey").write.partitionBy("pkey").parquet(path)
    written = state.spark.read.schema(f"{schema}, pkey bigint").parquet(path)
    parts = {k: v for k, v in old.items() if k not in touched}
    parts.update({k: f"{path}/pkey={k}" for k in _keys(written, F.col("pkey"))})
    return replaced, written.drop("pkey"), touched, parts


class DailySales(_Merged):
    """Daily revenue, distinct orders and line counts, revised when late or corrected lines arrive.

    Lines are stored by order day; a batch rewrites the days its lines (and the
    older versions they replace) belong to, and recomputes only those days.
    """

    def apply(self, batch: DataFrame, batch_id: int, high_water: str | None = None) -> bool:
        begun = self._begin(batch_id)
        if begun is None:
            return False
        last, version = begun
        replaced, merged, touched, parts = _merge_day_partitions(self, last, version, _daily_lines(batch), _DAILY_LINES, [])
        recomputed = _aggregate_days(merged)
        old_daily = self.log.read(last, "daily", _DAILY)
        keep = old_daily.where(~_day_key("order_day").cast("string").isin(sorted(touched)))
        daily_path = self.log.version_path(version, "daily")
        keep.unionByName(recomputed).write.parquet(daily_path)
        self.log.commit(version, batch_id, high_water, {"daily": daily_path, **{f"lines@{k}": v for k, v in parts.items()}})
        replaced.unpersist()
        return True

    def table(self) -> DataFrame:
        return self.log.read(self.log.latest(), "daily", _DAILY)


_RFM_LINES = (
    "line_id bigint, ingested_at timestamp_ntz, customer_id string, order_id string, "
    "order_date timestamp_ntz, revenue double, order_day date"
)
_RFM = "customer_id string, last_order timestamp_ntz, frequency bigint, monetary double"
_RFM_COLS = ["line_id", "ingested_at", "customer_id", "order_id", "order_date", "revenue"]


class CustomerRfm(_Merged):
    """Per-customer last order, distinct orders and revenue; a corrected line replaces its old contribution.

    Lines are stored by order day as in :class:`DailySales`. The customers of the
    batch's lines and of the versions they replace are recomputed from all their
    current lines (a narrow scan joined to those customers); other customers'
    rows are carried over.
    """

    def apply(self, batch: DataFrame, batch_id: int, high_water: str | None = None) -> bool:
        begun = self._begin(batch_id)
        if begun is None:
            return False
        last, version = begun
        rows = batch.select(*[c for c in _RFM_COLS if c != "revenue"], revenue("quantity", "unit_price").alias("revenue"))
        new = rows.withColumn("order_day", F.to_date("order_date"))
        replaced, merged, touched, parts = _merge_day_partitions(self, last, version, new, _RFM_LINES, ["customer_id"])
        old = _parts(last, "lines")
        untouched = _read_paths(self.spark, [v for k, v in old.items() if k not in touched], _RFM_LINES)
        current = untouched.unionByName(merged)
        customers_hit = new.select("customer_id").union(replaced.select("customer_id")).where(
            F.col("customer_id").isNotNull()).distinct()
        recomputed = current.join(customers_hit, "customer_id", "left_semi").groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            F.count_distinct("order_id").alias("frequency"),
            money_sum("revenue").alias("monetary"),
        )
        kept = self.log.read(last, "customers", _RFM).join(customers_hit, "customer_id", "left_anti")
        customers_path = self.log.version_path(version, "customers")
        kept.unionByName(recomputed).write.parquet(customers_path)
        self.log.commit(version, batch_id, high_water,
                        {"customers": customers_path, **{f"lines@{k}": v for k, v in parts.items()}})
        replaced.unpersist()
        return True

    def table(self) -> DataFrame:
        """Current state with recency against the latest order date of all lines plus one day.

        The latest date is the highest day partition's maximum, so only that partition is read.
        """
        last = self.log.latest()
        customers = self.log.read(last, "customers", _RFM)
        parts = _parts(last, "lines")
        dated = sorted((int(k) for k in parts if int(k) >= 0), reverse=True)
        top = [parts[str(dated[0])]] if dated else []
        anchor = _read_paths(self.spark, top, _RFM_LINES).agg(
            (F.max("order_date") + F.expr("INTERVAL 1 DAY")).alias("_anchor"))
        return customers.crossJoin(F.broadcast(anchor)).select(
            "customer_id", "last_order", days_between("_anchor", "last_order").alias("recency"),
            "frequency", "monetary",
        )


_UPLOAD_ROW = "upload_id bigint, file_name string, uploaded_at timestamp_ntz, line_no bigint, line string"


class UploadIngest(_Merged):
    """Typed lines from uploads arriving line by line; data lines wait until their file's header is known."""

    def apply(self, batch: DataFrame, batch_id: int, high_water: str | None = None) -> bool:
        begun = self._begin(batch_id)
        if begun is None:
            return False
        last, version = begun
        rows = batch.select("upload_id", "file_name", "uploaded_at", "line_no", "line")
        headers = self.log.read(last, "headers", _UPLOAD_ROW).unionByName(rows.where(F.col("line_no") == 0))
        waiting = self.log.read(last, "pending", _UPLOAD_ROW).unionByName(rows.where(F.col("line_no") > 0))
        known = waiting.join(headers.select("upload_id"), "upload_id", "left_semi")
        still_waiting = waiting.join(headers.select("upload_id"), "upload_id", "left_anti")
        classified = U.data_lines(known, U.headers(headers))
        paths = {"headers": self.log.version_path(version, "headers"),
                 "pending": self.log.version_path(version, "pending"),
                 f"typed/{batch_id}": self.log.version_path(version, "typed"),
                 f"quarantine/{batch_id}": self.log.version_path(version, "quarantine")}
        U.typed_lines(classified).write.parquet(paths[f"typed/{batch_id}"])
        U.quarantined_lines(classified).write.parquet(paths[f"quarantine/{batch_id}"])
        headers.write.parquet(paths["headers"])
        still_waiting.write.parquet(paths["pending"])
        self.log.commit(version, batch_id, high_water, paths)
        return True

    def _committed(self, name: str, schema: str) -> DataFrame:
        paths = self.log.committed_paths(f"{name}/")
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def typed(self) -> DataFrame:
        schema = ("upload_id bigint, line_no bigint, order_id string, order_date timestamp_ntz, customer_id string, "
                  "product_id string, product_name string, quantity bigint, unit_price double, region string, "
                  "segment string, revenue double")
        return self._committed("typed", schema)

    def quarantine(self) -> DataFrame:
        return self._committed("quarantine", "upload_id bigint, line_no bigint, reason string")
