"""The current state of the order-line feed.

The feed repeats some lines as exact copies and re-sends others later with a
corrected quantity under the same ``line_id``. The current state holds, per
``line_id``, the version with the latest ``ingested_at``; versions equal in
``(line_id, ingested_at)`` are copies, so which one is kept does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import revenue

LINE_COLUMNS = [
    "line_id", "order_id", "order_date", "customer_id", "customer_name", "product_id",
    "product_name", "quantity", "unit_price", "region", "segment", "ingested_at",
]


def current_lines(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every line, keeping only ``columns`` (all by default).

    One shuffle on ``line_id``: each task sorts its lines by ``(line_id,
    ingested_at desc)`` and keeps the first row of each id. ``line_id`` is nearly
    unique, so no task receives a hot key. Projecting ``columns`` first keeps
    the shuffle narrow and lets the Parquet scan read only those columns.
    """
    keep = list(columns) if columns is not None else [c for c in feed.columns]
    needed = list(dict.fromkeys(["line_id", "ingested_at", *keep]))
    w = Window.partitionBy("line_id").orderBy(F.col("ingested_at").desc())
    latest = (
        feed.select(*needed)
        .withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
    )
    return latest.select(*keep)


def with_revenue(lines: DataFrame, name: str = "revenue") -> DataFrame:
    """Add quantity × unit_price (NULL when either is NULL or NaN)."""
    return lines.withColumn(name, revenue("quantity", "unit_price"))


def current_sales(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current lines with ``columns`` (revenue excluded) plus their ``revenue``."""
    cols = list(dict.fromkeys([*columns, "quantity", "unit_price"]))
    return with_revenue(current_lines(feed, cols)).select(*columns, "revenue")
