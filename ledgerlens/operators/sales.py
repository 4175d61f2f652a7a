"""Sales dashboard operators: filters, trends, KPIs, top products, hierarchy, RFM.

Every function maps DataFrames to DataFrames. Inputs are order lines with at
least the columns an operator names; ``revenue`` is expected where a function
sums it (see :func:`ledgerlens.operators.lines.with_revenue`). Grouping keys that
are NULL are dropped before grouping, as a dashboard never offers them, while
ungrouped totals still count those rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    MONEY_SUM_TYPE,
    days_between,
    first_token,
    money_sum,
    month_key,
    rupees,
)
from ledgerlens.operators.ordered import moving_average_rows, row_numbers

ALL = "ALL"


# ---------------------------------------------------------------- filters

def _as_midnight(value: str | dt.date | dt.datetime) -> Column:
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return F.to_timestamp_ntz(F.lit(text[:10]), F.lit("yyyy-MM-dd")) if len(text) <= 10 else F.lit(text).cast("timestamp_ntz")


def filter_date_range(lines: DataFrame, start=None, end=None, date_col: str = "order_date") -> DataFrame:
    """Keep lines with start ≤ date ≤ end; a date-only bound means midnight; absent bounds impose nothing."""
    out = lines
    if start is not None:
        out = out.where(F.col(date_col) >= _as_midnight(start))
    if end is not None:
        out = out.where(F.col(date_col) <= _as_midnight(end))
    return out


def filter_in_list(lines: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Keep listed values; ``None`` or an empty list keeps everything."""
    if not values:
        return lines
    return lines.where(F.col(column).isin(list(values)))


def filter_equals_or_all(lines: DataFrame, column: str, value: str | None) -> DataFrame:
    """Equality filter; ``None``, ``""`` or ``"ALL"`` keeps everything."""
    if value is None or value == "" or value == ALL:
        return lines
    return lines.where(F.col(column) == F.lit(value))


def filter_sales(lines: DataFrame, start=None, end=None, products: Sequence[str] | None = None,
                 region: str | None = None, segment: str | None = None) -> DataFrame:
    """The dashboard filter: date bounds, product list, region and segment, each optional (AND-ed)."""
    out = filter_date_range(lines, start, end)
    out = filter_in_list(out, "product_id", products)
    out = filter_equals_or_all(out, "region", region)
    return filter_equals_or_all(out, "segment", segment)


def with_choices(lines: DataFrame, column: str, choice: str) -> DataFrame:
    """Repeat each line once under ``'ALL'`` and once under its own non-null ``column`` value.

    This answers every dashboard choice in one grouped pass instead of one job
    per choice. A line whose value is literally ``'ALL'`` is not counted twice.
    """
    return (
        lines.withColumn(choice, F.explode(F.array_distinct(F.array(F.lit(ALL), F.col(column)))))
        .where(F.col(choice).isNotNull())
    )


# ---------------------------------------------------------------- trends and KPIs

def daily_sales(lines: DataFrame, group_by: Sequence[str] = (), date_col: str = "order_date") -> DataFrame:
    """Revenue and distinct orders per non-null date value (times of day kept)."""
    return (
        lines.where(F.col(date_col).isNotNull())
        .groupBy(*group_by, date_col)
        .agg(money_sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )


def sales_trend(lines: DataFrame, group_by: Sequence[str] = (), window_rows: int = 7) -> DataFrame:
    """Daily revenue and orders plus ``ma7``: mean revenue of the row and up to six preceding rows.

    The window counts rows (dates with sales), not calendar days; gaps are not filled.
    """
    return trend_of_days(daily_sales(lines, group_by), group_by, window_rows)


def trend_of_days(daily: DataFrame, group_by: Sequence[str] = (), window_rows: int = 7) -> DataFrame:
    """Add ``ma7`` to revenue and orders that are already summed per date."""
    return moving_average_rows(daily, "order_date", "revenue", window_rows, "ma7", group_by).select(
        *group_by, "order_date", "revenue", "orders", "ma7"
    )


def counted_once(rows: DataFrame, owner: Sequence[str], levels: dict[str, Sequence[str]]) -> DataFrame:
    """Mark where an owner counts at each level, so that sums of the marks are distinct counts.

    ``rows`` holds one row per owner (the last column of ``owner`` is its id, the others what it is counted within)
    and combination of the level's columns. For every entry of ``levels`` a column of that name is 1 on one row per
    owner and value of the entry's columns, else 0; owners without an id count nowhere. All marks need the rows of
    an owner together and in one order, which is one shuffle and one sort however many levels there are. A value of the
    columns sorted by first is new where it differs from the row before, any other one where no row before has it.
    """
    order: list[str] = []
    for columns in sorted(levels.values(), key=len):
        if set(order) <= set(columns):
            order += [c for c in columns if c not in order]
    window = Window.partitionBy(*owner).orderBy(*(order or [F.lit(1)]))

    def mark(columns: Sequence[str]) -> Column:
        value = F.struct(F.lit(1), *columns)
        if set(columns) == set(order[:len(columns)]):
            known = value.eqNullSafe(F.lag(value).over(window))
        else:
            known = F.array_contains(F.collect_set(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), value)
        return (~known & F.col(owner[-1]).isNotNull()).cast("bigint")
    return rows.repartition(*owner).select("*", *[mark(columns).alias(name) for name, columns in levels.items()])


def daily_sales_by_choice(lines: DataFrame, choices: dict[str, str]) -> DataFrame:
    """:func:`daily_sales` for every combination of choices, ``'ALL'`` included.

    ``choices`` maps filtered columns to the names of their choice columns. Lines are summed per date and value
    combination first; only that small table is repeated per choice. An order can span several combinations, so it
    is marked once for each way to leave columns open.
    """
    levels = _open_choices(choices)
    revenue = F.sum(F.col("revenue").cast(MONEY_SUM_TYPE))
    orders = lines.where("order_date IS NOT NULL").groupBy("order_date", "order_id", *choices).agg(revenue.alias("revenue"))
    leaves = counted_once(orders, ["order_date", "order_id"], levels).groupBy("order_date", *choices).agg(
        F.sum("revenue").alias("revenue"), *[F.sum(name).alias(name) for name in levels])
    for column, choice in choices.items():
        leaves = with_choices(leaves, column, choice)
    return leaves.groupBy(*choices.values(), "order_date").agg(
        money_sum("revenue").alias("revenue"), F.sum(_count_of_choice(choices, levels)).alias("orders"))


def _open_choices(choices: dict[str, str]) -> dict[str, list[str]]:
    """Levels for :func:`counted_once`: the columns that are fixed, for each way to leave the others open."""
    columns = list(choices)
    subsets = [[c for i, c in enumerate(columns) if bits >> i & 1] for bits in range(1 << len(columns))]
    return {"_once_" + "_".join(s): s for s in subsets}


def _count_of_choice(choices: dict[str, str], levels: dict[str, list[str]]) -> Column:
    """The count of the level whose columns a row's choices fix."""
    fixed = lambda subset: [F.col(choices[c]) != ALL if c in subset else F.col(choices[c]) == ALL for c in choices]
    return F.coalesce(*[F.when(reduce(Column.__and__, fixed(s)), F.col(name)) for name, s in levels.items()])


def total_sales(lines: DataFrame) -> DataFrame:
    """Grand total of revenue; 0 over no rows."""
    return lines.agg(money_sum("revenue").alias("total_sales"))


def sales_kpis(lines: DataFrame) -> DataFrame:
    """One row: total revenue (0 if none), distinct orders, and revenue per order (0 without orders)."""
    agg = lines.agg(money_sum("revenue").alias("total_revenue"), F.count_distinct("order_id").alias("orders"))
    return agg.select(
        "total_revenue", "orders",
        F.coalesce(F.try_divide(F.col("total_revenue"), F.col("orders")), F.lit(0.0)).alias("avg_order_value"),
    )


def kpi_text(kpis: DataFrame) -> DataFrame:
    """The one-line KPI caption: rupee amounts with thousands separators and two decimals."""
    return kpis.select(
        F.concat(
            F.lit("Total Revenue: "), rupees("total_revenue"),
            F.lit("  |  Orders: "), F.col("orders").cast("string"),
            F.lit("  |  Avg Order Value: "), rupees("avg_order_value"),
        ).alias("text")
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Revenue and line count per ``yyyy-MM`` month; months without lines are absent."""
    return (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(month_key("order_date").alias("month"))
        .agg(money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )


def share_of_total(grouped: DataFrame, value: str = "revenue", name: str = "share") -> DataFrame:
    """Each row's share of the column total; NULL when the total is 0.

    The total is a one-row aggregate, so joining it is a broadcast of one row.
    """
    total = grouped.agg(F.sum(value).alias("_total"))
    return grouped.crossJoin(F.broadcast(total)).withColumn(
        name, F.try_divide(F.col(value), F.nullif(F.col("_total"), F.lit(0.0)))
    ).drop("_total")


def product_sales(lines: DataFrame) -> DataFrame:
    """Revenue per product name as stored, with each name's share of the total (the pie chart)."""
    grouped = lines.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        money_sum("revenue").alias("revenue")
    )
    return share_of_total(grouped)


def category_monthly_sales(lines: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per month and product category."""
    return (
        lines.withColumn("category", first_token("product_name"))
        .where(F.col("order_date").isNotNull() & F.col("category").isNotNull())
        .groupBy(month_key("order_date").alias("month"), "category")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


# ---------------------------------------------------------------- products and customers

def product_totals(lines: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Revenue and units per (product_id, product_name) as stored; groups with a NULL key are dropped."""
    return (
        lines.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
        .groupBy(*group_by, "product_id", "product_name")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        )
    )


def top_products(lines: DataFrame, n: int = 8, group_by: Sequence[str] = ()) -> DataFrame:
    """Top ``n`` products by revenue (ties by id, then name), ranked 1..n, per ``group_by`` group.

    Without groups this is a distributed top-k (``TakeOrderedAndProject``); with
    groups the rank filter is pushed below the shuffle as a per-group limit.
    """
    totals = product_totals(lines, group_by)
    order = [F.col("revenue").desc(), F.col("product_id").asc(), F.col("product_name").asc()]
    if not group_by:
        top = totals.orderBy(*order).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        w = Window.partitionBy(*group_by).orderBy(*order)
        ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(*group_by, "rank", "product_id", "product_name", "revenue", "quantity")


def customer_revenue_ranking(lines: DataFrame) -> DataFrame:
    """Revenue per customer name as stored, ranked by revenue descending, ties by name."""
    totals = lines.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        money_sum("revenue").alias("revenue")
    )
    ranked = row_numbers(totals, [F.col("revenue").desc(), F.col("customer_name").asc()], "rank")
    return ranked.select("customer_name", "revenue", F.col("rank").cast("int").alias("rank"))


def modal_value(lines: DataFrame, key: str, column: str, name: str | None = None) -> DataFrame:
    """Most frequent non-null ``column`` value per ``key`` by row count, ties to the smallest value."""
    return lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.mode(column, True).alias(name or column))


def top_customers(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customer names with the most revenue (ties by name)."""
    totals = lines.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(
        money_sum("revenue").alias("revenue"))
    order = [F.col("revenue").desc(), F.col("customer_name").asc()]
    return totals.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def segment_hierarchy(lines: DataFrame) -> DataFrame:
    """Revenue and distinct customers for region → segment → category, every level and the total.

    ``level`` is 3 for leaves down to 0 for the grand total. A customer counts once at every
    level, however many leaves they buy in.
    """
    keys = ["region", "segment", "category"]
    leaves = lines.withColumn("category", first_token("product_name")).dropna(subset=keys).groupBy("customer_id", *keys).agg(
        F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("revenue"))
    levels = {f"_level_{depth}": keys[:depth] for depth in range(len(keys) + 1)}
    rolled = counted_once(leaves, ["customer_id"], levels).rollup(*keys).agg(
        (F.lit(3) - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        money_sum("revenue").alias("revenue"), *[F.sum(name).alias(name) for name in levels])
    customers = F.coalesce(F.get(F.array(*levels), F.col("level")), F.lit(0))
    return rolled.select("level", *keys, "revenue", customers.alias("customers"))


def customer_orders(lines: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Latest order date, distinct orders, revenue and modal segment per customer (within each group).

    The segment is the most frequent one by line count, ties to the smallest
    value. All four come from one aggregation, which combines partial results
    map-side, so a customer holding a large share of the lines does not
    overload a task. Lines without a customer stay as one null-customer row per
    group, so the group's latest order date can be read from this table alone.
    """
    return lines.groupBy(*group_by, "customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_id").alias("frequency"),
        money_sum("revenue").alias("monetary"),
        F.mode("segment", True).alias("segment"),
    )


def customer_orders_by_choice(lines: DataFrame, choices: dict[str, str]) -> DataFrame:
    """:func:`customer_orders` for every combination of choices, ``'ALL'`` included.

    ``choices`` maps filtered columns to the names of their choice columns. As in :func:`daily_sales_by_choice`,
    only sums per customer and value combination are repeated per choice, never the lines.
    """
    levels, parts = _open_choices(choices), list(dict.fromkeys([*choices, "segment"]))
    orders = lines.groupBy("customer_id", "order_id", *parts).agg(
        F.max("order_date").alias("last_order"), F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("revenue"), F.count("*").alias("n"))
    leaves = counted_once(orders, ["customer_id", "order_id"], levels).groupBy("customer_id", *parts).agg(
        F.max("last_order").alias("last_order"), F.sum("revenue").alias("revenue"), F.sum("n").alias("n"),
        *[F.sum(name).alias(name) for name in levels])
    for column, choice in choices.items():
        leaves = with_choices(leaves, column, choice)
    keys = [*choices.values(), "customer_id"]
    by_segment = leaves.groupBy(*keys, "segment").agg(
        F.max("last_order").alias("last_order"), F.sum("revenue").alias("revenue"), F.sum("n").alias("n"),
        F.sum(_count_of_choice(choices, levels)).alias("orders"))
    most = F.min(F.when(F.col("segment").isNotNull(), F.struct((-F.col("n")).alias("n"), "segment")))
    return by_segment.groupBy(*keys).agg(
        F.max("last_order").alias("last_order"), F.sum("orders").alias("frequency"),
        money_sum("revenue").alias("monetary"), most["segment"].alias("segment"))


def rfm_from_customer_orders(per_customer: DataFrame, group_by: Sequence[str] = (), reference_date=None) -> DataFrame:
    """Recency from a :func:`customer_orders` table; its null-customer rows are dropped.

    The anchor is the group's latest order date plus one day, so recency is at
    least 1; it is whole elapsed days, rounded down. The anchor is a second,
    narrow aggregation over the per-customer table: written once (see the
    dashboard jobs), that table is read twice instead of the lines. A ``reference_date``
    takes the anchor's place; recency is then negative for customers who ordered after it.
    """
    group_by = list(group_by)
    customers = per_customer.where(F.col("customer_id").isNotNull())
    if reference_date is not None:
        joined = customers.withColumn("_anchor", _as_midnight(reference_date))
    else:
        anchors = per_customer.groupBy(*group_by).agg(
            (F.max("last_order") + F.expr("INTERVAL 1 DAY")).alias("_anchor"))
        joined = customers.join(anchors, on=group_by, how="left") if group_by else customers.crossJoin(F.broadcast(anchors))
    return joined.select(
        *group_by, "customer_id", "last_order",
        days_between("_anchor", "last_order").alias("recency"),
        "frequency", "monetary", "segment",
    )


def rfm(lines: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Recency, frequency, monetary value and modal segment per customer (within each group).

    Frequency counts distinct orders and monetary sums revenue; see
    :func:`customer_orders` and :func:`rfm_from_customer_orders`.
    """
    return rfm_from_customer_orders(customer_orders(lines, group_by), group_by)


# ---------------------------------------------------------------- choice lists and previews

def date_bounds(lines: DataFrame) -> DataFrame:
    """Earliest and latest non-null order date (times kept)."""
    return lines.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


def filter_options(lines: DataFrame) -> DataFrame:
    """Choice lists: products labelled ``name (id)``, and sorted distinct regions and segments."""
    products = (
        lines.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
        .select("product_id", "product_name").distinct()
        .select(
            F.lit("product").alias("kind"), F.col("product_id").alias("value"),
            F.concat(F.col("product_name"), F.lit(" ("), F.col("product_id"), F.lit(")")).alias("label"),
            F.lit(None).cast("int").alias("position"),
        )
    )
    parts = [products]
    for kind in ("region", "segment"):
        values = lines.where(F.col(kind).isNotNull()).select(F.col(kind).alias("value")).distinct()
        ranked = row_numbers(values, ["value"], "position")
        parts.append(ranked.select(
            F.lit(kind).alias("kind"), "value", F.col("value").alias("label"),
            F.col("position").cast("int").alias("position"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def best_line(lines: DataFrame, value: str, label: str, order_col: str) -> DataFrame:
    """``label`` of the single row with the highest ``value`` (NULL values ignored), ties to the smallest
    ``order_col`` — the best line, not the label with the largest total."""
    top = lines.where(F.col(value).isNotNull()).orderBy(F.col(value).desc(), F.col(order_col).asc()).limit(1)
    return top.select(label, value, order_col)


def first_rows(lines: DataFrame, n: int = 5, order_col: str = "line_id") -> DataFrame:
    """The ``n`` lines with the smallest ``order_col``, numbered 1..n (a distributed top-k)."""
    top = lines.orderBy(F.col(order_col).asc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(order_col)).cast("int").alias("position"), *lines.columns)


def lines_by_date(lines: DataFrame) -> DataFrame:
    """Every line's 1-based place by order date ascending, missing dates last, ties by line id."""
    narrow = lines.select("line_id", "order_date")
    return row_numbers(narrow, [F.col("order_date").asc_nulls_last(), F.col("line_id").asc()], "position")


def scatter_points(lines: DataFrame, *columns: str) -> DataFrame:
    """Point table for a scatter plot: the plotted columns of every row."""
    return lines.select(*columns)


def sales_scatter_points(lines: DataFrame) -> DataFrame:
    """Each line's date, revenue, customer and product where date and revenue are present."""
    return scatter_points(
        lines.where(F.col("order_date").isNotNull() & F.col("revenue").isNotNull()),
        "line_id", "order_date", "revenue", "customer_name", "product_name",
    )


def enrich_with_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join on product id (a NULL id matches the catalog's NULL-id row) adding name and price.

    The planner broadcasts the catalog when its measured size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    cat = catalog.select(
        F.col("product_id").alias("_cat_id"),
        F.col("product_name").alias("catalog_name"),
        F.col("list_price"),
    )
    joined = lines.join(cat, lines["product_id"].eqNullSafe(cat["_cat_id"]), "left")
    return joined.select("line_id", "product_id", "product_name", "catalog_name", "list_price")


# ---------------------------------------------------------------- customers and baskets over time

def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers active again, their share and revenue.

    Lines are first reduced to one row per customer and month, so a customer with very many
    lines costs no more than one with a few.
    """
    month = F.trunc("order_date", "month")
    monthly = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        "customer_id", month.alias("month")).agg(money_sum("revenue").alias("revenue"))
    started = monthly.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    offset = (F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")
    cells = started.groupBy(month_key("first").alias("cohort"), offset.cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active"), money_sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        "cohort", "month_offset", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"), "revenue")


def baskets(lines: DataFrame) -> DataFrame:
    """The different products of every order that has any."""
    return lines.groupBy("order_id").agg(F.collect_set("product_id").alias("products")).where(F.size("products") > 0)


def bought_together(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products most often in the same basket as each product, with confidence and lift.

    ``orders`` is a :func:`baskets` table. An order has few lines, so the pairs of a basket are
    few; they are counted before they meet the others of their product.
    """
    pairs = orders.select(F.explode("products").alias("product_id"), "products").select(
        "product_id", F.explode("products").alias("companion_id"))
    counted = pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("together"))
    holding = orders.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("held"))
    best = Window.partitionBy("product_id").orderBy(F.col("together").desc(), "companion_id")
    top = counted.where("product_id <> companion_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    other = holding.select(F.col("product_id").alias("companion_id"), F.col("held").alias("companion_held"))
    confidence = F.col("together") / F.col("held")
    return (top.join(holding, "product_id").join(other, "companion_id")
            .crossJoin(F.broadcast(orders.agg(F.count(F.lit(1)).alias("orders"))))
            .select("product_id", "rank", "companion_id", "together", confidence.alias("confidence"),
                    (confidence / (F.col("companion_held") / F.col("orders"))).alias("lift")))


def revenue_restatement(feed: DataFrame) -> DataFrame:
    """Each month's revenue as known when the month ended and as known now, with what arrived late.

    ``feed`` holds all versions of the lines with their ``revenue``. A version counted at the
    end of its month if it had arrived by then and its successor had not. One pass over the
    versions of each line answers that, whatever the number of months.
    """
    versions = Window.partitionBy("line_id").orderBy("ingested_at")
    known = feed.select(
        "revenue", "ingested_at", F.trunc("order_date", "month").alias("first_day"),
        F.lead("ingested_at").over(versions).alias("replaced_at"), F.first("ingested_at").over(versions).alias("arrived_at"),
    ).where("first_day IS NOT NULL AND (replaced_at IS NULL OR replaced_at > ingested_at)")
    close = F.add_months("first_day", 1).cast("timestamp_ntz")
    now = F.col("replaced_at").isNull()
    at_close = (F.col("ingested_at") < close) & (now | (F.col("replaced_at") >= close))
    late = now & (F.col("arrived_at") >= close)
    return known.where(now | at_close).groupBy(month_key("first_day").alias("month")).agg(
        money_sum(F.when(at_close, F.col("revenue"))).alias("revenue_at_close"),
        money_sum(F.when(now, F.col("revenue"))).alias("revenue_now"),
        F.count_if(late).alias("late_lines"),
        money_sum(F.when(late, F.col("revenue"))).alias("late_revenue"))
