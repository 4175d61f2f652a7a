"""Distributed running sums, global row numbers and row-based moving averages.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
These operators compute the same results without that bottleneck, at any size:

1. range-partition the rows on the sort key and store them with the number of
   their partition;
2. sum within each partition with an ordinary window;
3. turn the partition totals (one row per partition and group) into offsets and
   join them back.

The rows are written to the session's checkpoint folder, so all steps read the
same partitions even if an executor is lost and work is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import work_dir

_PID = "_part_id"
# Rows whose moving averages one task computes.
_BLOCK_ROWS = 100_000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint folder and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sort_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def _default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: dict[str, Column | str],
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``values`` in ``order_by`` order, restarting per ``group_by``.

    ``order_by`` must be a total order within each group (add a unique key as the last
    tie-break) for the result to be deterministic. Missing values count as 0. The sums are
    ``bigint`` for integral values, otherwise ``double``.
    """
    base = df
    for name, expr in values.items():
        base = base.withColumn(f"_v_{name}", F.col(expr) if isinstance(expr, str) else expr)
        kind = "bigint" if isinstance(base.schema[f"_v_{name}"].dataType, (T.IntegralType, T.BooleanType)) else "double"
        base = base.withColumn(f"_v_{name}", F.coalesce(F.col(f"_v_{name}").cast(kind), F.lit(0).cast(kind)))
    order = _sort_columns(order_by)
    ranged = base.repartitionByRange(num_partitions or _default_partitions(df), *[F.col(g).asc_nulls_last() for g in group_by], *order)
    placed = materialize(ranged.withColumn(_PID, F.spark_partition_id()), "ranked-rows")

    before = Window.partitionBy(*group_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(_PID, *group_by).agg(*[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values])
    offsets = totals.select(
        F.col(_PID).alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group_by],
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in values])
    upto = Window.partitionBy(_PID, *group_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.select("*", *[F.sum(f"_v_{name}").over(upto).alias(f"_l_{name}") for name in values])
    same = F.col(_PID) == F.col("_o_pid")
    for g in group_by:
        same = same & local[g].eqNullSafe(offsets[f"_o_{g}"])
    sums = [(F.col(f"_l_{name}") + F.col(f"_off_{name}")).alias(name) for name in values]
    return local.join(offsets, same).select(*[c for c in df.columns if c not in values], *sums)


def row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "position",
    group_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """1-based row number in ``order_by`` order (a total order), restarting per ``group_by``."""
    return running_sums(df, order_by, {name: F.lit(1).cast("bigint")}, group_by, num_partitions)


def moving_average_rows(
    df: DataFrame,
    order_col: str,
    value_col: str,
    rows: int,
    name: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Mean of ``value_col`` over each row and up to ``rows - 1`` preceding rows.

    Rows are numbered with :func:`row_numbers` and averaged in blocks of consecutive
    numbers; each block also gets the last ``rows - 1`` rows of the one before it. The
    value is summed as an exact decimal, so the mean does not depend on the order of
    the additions.
    """
    numbered = row_numbers(df, [order_col], "_rn", group_by)
    block = F.floor(F.col("_rn") / _BLOCK_ROWS)
    reach = F.floor((F.col("_rn") + (rows - 1)) / _BLOCK_ROWS)
    spread = numbered.withColumn("_own", block).withColumn("_block", F.explode(F.sequence(block, reach)))
    w = Window.partitionBy(*group_by, "_block").orderBy("_rn").rowsBetween(-(rows - 1), 0)
    value = F.col(value_col).cast("decimal(38,6)")
    mean = F.sum(value).over(w).cast("double") / F.count(value).over(w)
    return spread.withColumn(name, mean).where("_own = _block").drop("_rn", "_own", "_block")
