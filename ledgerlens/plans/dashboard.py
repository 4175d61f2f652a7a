"""The sales dashboard's views as jobs over the order-line feed.

Each ``*(spark, folder)`` function reads the tables it needs from ``folder`` and
returns the view as a DataFrame. The ``*_SQL`` constants state the same results
in DuckDB SQL over views named like the tables; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import month_key
from ledgerlens.operators import sales as S
from ledgerlens.operators.lines import LINE_COLUMNS
from ledgerlens.operators.ordered import materialize
from ledgerlens.session import work_dir
from ledgerlens.sources.current import current_table
from ledgerlens.sources.tables import read_table, write_tables


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


# Shared SQL: current version of every line, and its revenue.
CURRENT_SALES_SQL = """
current_lines AS (
    SELECT * FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1
),
sales AS (
    SELECT *, CASE WHEN quantity IS NULL OR unit_price IS NULL OR isnan(unit_price) THEN NULL
                   ELSE quantity * unit_price END AS revenue
    FROM current_lines
)"""

MONEY_SQL = "CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 6))), 0) AS DOUBLE)"


# ---------------------------------------------------------------- sales trend

def sales_trend_view(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Daily revenue, distinct orders and 7-row moving average over all current lines.

    The KPI row above the chart, which also counts lines without a date, is written as table
    ``kpis`` to the folder ``report`` (a new one under the checkpoint folder by default).
    """
    lines = current_table(spark, folder).select("order_id", "order_date", "revenue")
    write_tables({"kpis": S.sales_kpis(lines)}, report or work_dir(spark, "sales-trend"))
    return S.sales_trend(lines)


SALES_TREND_VIEW_SQL = "WITH " + CURRENT_SALES_SQL + f""",
daily AS (
    SELECT order_date, {MONEY_SQL} AS revenue, count(DISTINCT order_id) AS orders
    FROM sales WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT order_date, revenue, orders,
       avg(revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7
FROM daily
"""


def dashboard_trend_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The trend view for every (region, segment) choice pair, 'ALL' included."""
    lines = current_table(spark, folder).select("order_id", "order_date", "region", "segment", "revenue")
    choices = ["region_choice", "segment_choice"]
    return S.trend_of_days(S.daily_sales_by_choice(lines, dict(zip(["region", "segment"], choices))), choices)


DASHBOARD_TREND_CUBE_SQL = "WITH " + CURRENT_SALES_SQL + f""",
choices AS (
    SELECT r.c AS region_choice, s.c AS segment_choice, order_id, order_date, revenue
    FROM sales,
         (SELECT 'ALL' AS c UNION SELECT DISTINCT region FROM current_lines WHERE region IS NOT NULL) r,
         (SELECT 'ALL' AS c UNION SELECT DISTINCT segment FROM current_lines WHERE segment IS NOT NULL) s
    WHERE (r.c = 'ALL' OR r.c = sales.region) AND (s.c = 'ALL' OR s.c = sales.segment)
),
daily AS (
    SELECT region_choice, segment_choice, order_date, {MONEY_SQL} AS revenue,
           count(DISTINCT order_id) AS orders
    FROM choices WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT region_choice, segment_choice, order_date, revenue, orders,
       avg(revenue) OVER (PARTITION BY region_choice, segment_choice ORDER BY order_date
                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7
FROM daily
"""


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue, distinct orders and average order value over all current lines."""
    return S.sales_kpis(current_table(spark, folder).select("order_id", "revenue"))


SALES_KPIS_SQL = "WITH " + CURRENT_SALES_SQL + f"""
SELECT {MONEY_SQL} AS total_revenue, count(DISTINCT order_id) AS orders,
       CASE WHEN count(DISTINCT order_id) = 0 THEN 0.0
            ELSE {MONEY_SQL} / count(DISTINCT order_id) END AS avg_order_value
FROM sales
"""


def kpi_text(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's KPI caption with rupee amounts."""
    return S.kpi_text(sales_kpis(spark, folder))


KPI_TEXT_SQL = "WITH " + CURRENT_SALES_SQL + f""",
k AS (
    SELECT {MONEY_SQL} AS total_revenue, count(DISTINCT order_id) AS orders FROM sales
)
SELECT 'Total Revenue: ₹' || format('{{:,.2f}}', total_revenue) || '  |  Orders: ' || CAST(orders AS VARCHAR)
       || '  |  Avg Order Value: ₹'
       || format('{{:,.2f}}', CASE WHEN orders = 0 THEN 0.0 ELSE total_revenue / orders END) AS text
FROM k
"""


def filter_sales(spark: SparkSession, folder: str, start="2024-03-01", end="2024-06-30",
                 products=("P00001", "P00002", "P00003", "P00004", "P00005"),
                 region="North", segment="ALL") -> DataFrame:
    """Current lines matching the dashboard filters, with revenue."""
    cols = [c for c in LINE_COLUMNS if c not in ("customer_name", "ingested_at")]
    return S.filter_sales(current_table(spark, folder), start, end, products, region, segment).select(*cols, "revenue")


FILTER_SALES_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT line_id, order_id, order_date, customer_id, product_id, product_name, quantity, unit_price,
       region, segment, revenue
FROM sales
WHERE order_date >= TIMESTAMP '2024-03-01 00:00:00' AND order_date <= TIMESTAMP '2024-06-30 00:00:00'
  AND product_id IN ('P00001', 'P00002', 'P00003', 'P00004', 'P00005') AND region = 'North'
"""


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per calendar month, over all current lines."""
    return S.monthly_sales(current_table(spark, folder).select("order_date", "revenue"))


MONTHLY_SALES_SQL = "WITH " + CURRENT_SALES_SQL + f"""
SELECT strftime(order_date, '%Y-%m') AS month, {MONEY_SQL} AS revenue, count(*) AS lines
FROM sales WHERE order_date IS NOT NULL GROUP BY 1
"""


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product name and its share of the total."""
    return S.product_sales(current_table(spark, folder).select("product_name", "revenue"))


PRODUCT_SALES_SQL = "WITH " + CURRENT_SALES_SQL + f""",
p AS (SELECT product_name, {MONEY_SQL} AS revenue FROM sales WHERE product_name IS NOT NULL GROUP BY 1)
SELECT product_name, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE revenue / sum(revenue) OVER () END AS share
FROM p
"""


def category_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, orders and customers per product category (first word of the name)."""
    lines = current_table(spark, folder).select("order_id", "order_date", "customer_id", "product_name", "revenue")
    return S.category_monthly_sales(lines)


CATEGORY_MONTHLY_SALES_SQL = "WITH " + CURRENT_SALES_SQL + f""",
c AS (SELECT *, nullif(regexp_extract(product_name, '\\S+', 0), '') AS category FROM sales)
SELECT strftime(order_date, '%Y-%m') AS month, category, {MONEY_SQL} AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM c WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- products

def top_products_view(spark: SparkSession, folder: str, top_n: int = 8) -> DataFrame:
    """Top products by revenue over all current lines (the product filter never applies here)."""
    lines = current_table(spark, folder).select("product_id", "product_name", "quantity", "revenue")
    return S.top_products(lines, top_n)


TOP_PRODUCTS_VIEW_SQL = "WITH " + CURRENT_SALES_SQL + f""",
p AS (
    SELECT product_id, product_name, {MONEY_SQL} AS revenue, coalesce(sum(quantity), 0) AS quantity
    FROM sales WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id, product_name) AS INTEGER) AS rank,
       product_id, product_name, revenue, quantity
FROM p QUALIFY rank <= 8
"""


def top_products_by_region(spark: SparkSession, folder: str, top_n: int = 8) -> DataFrame:
    """Top products by revenue for every region choice, 'ALL' included."""
    lines = current_table(spark, folder).select("product_id", "product_name", "quantity", "region", "revenue")
    return S.top_products(S.with_choices(lines, "region", "region_choice"), top_n, ["region_choice"])


TOP_PRODUCTS_BY_REGION_SQL = "WITH " + CURRENT_SALES_SQL + f""",
choices AS (
    SELECT 'ALL' AS region_choice, * FROM sales
    UNION ALL SELECT region AS region_choice, * FROM sales WHERE region IS NOT NULL AND region <> 'ALL'
),
p AS (
    SELECT region_choice, product_id, product_name, {MONEY_SQL} AS revenue,
           coalesce(sum(quantity), 0) AS quantity
    FROM choices WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2, 3
)
SELECT region_choice,
       CAST(row_number() OVER (PARTITION BY region_choice ORDER BY revenue DESC, product_id, product_name)
            AS INTEGER) AS rank,
       product_id, product_name, revenue, quantity
FROM p QUALIFY rank <= 8
"""


def top_products_by_filter(spark: SparkSession, folder: str, top_n: int = 8) -> DataFrame:
    """Top products by revenue for every region choice and segment choice pair, 'ALL' included.

    Each line is repeated under at most four choice pairs, so one grouped pass
    answers every combination the dashboard's two drop-downs offer.
    """
    lines = current_table(spark, folder).select("product_id", "product_name", "quantity", "region", "segment", "revenue")
    choices = S.with_choices(S.with_choices(lines, "region", "region_choice"), "segment", "segment_choice")
    return S.top_products(choices, top_n, ["region_choice", "segment_choice"])


TOP_PRODUCTS_BY_FILTER_SQL = "WITH " + CURRENT_SALES_SQL + f""",
by_region AS (
    SELECT 'ALL' AS region_choice, * FROM sales
    UNION ALL SELECT region AS region_choice, * FROM sales WHERE region IS NOT NULL AND region <> 'ALL'
),
choices AS (
    SELECT 'ALL' AS segment_choice, * FROM by_region
    UNION ALL SELECT segment AS segment_choice, * FROM by_region WHERE segment IS NOT NULL AND segment <> 'ALL'
),
p AS (
    SELECT region_choice, segment_choice, product_id, product_name, {MONEY_SQL} AS revenue,
           coalesce(sum(quantity), 0) AS quantity
    FROM choices WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT region_choice, segment_choice,
       CAST(row_number() OVER (PARTITION BY region_choice, segment_choice
                               ORDER BY revenue DESC, product_id, product_name) AS INTEGER) AS rank,
       product_id, product_name, revenue, quantity
FROM p QUALIFY rank <= 8
"""


# ---------------------------------------------------------------- customers

def customer_segmentation_view(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and distinct customers for the region → segment → category hierarchy."""
    lines = current_table(spark, folder).select("customer_id", "product_name", "region", "segment", "revenue")
    return S.segment_hierarchy(lines)


CUSTOMER_SEGMENTATION_VIEW_SQL = "WITH " + CURRENT_SALES_SQL + f""",
c AS (
    SELECT *, nullif(regexp_extract(product_name, '\\S+', 0), '') AS category FROM sales
    WHERE region IS NOT NULL AND segment IS NOT NULL
      AND nullif(regexp_extract(product_name, '\\S+', 0), '') IS NOT NULL
)
SELECT CAST(3 - grouping(region) - grouping(segment) - grouping(category) AS INTEGER) AS level,
       region, segment, category, {MONEY_SQL} AS revenue, count(DISTINCT customer_id) AS customers
FROM c GROUP BY ROLLUP (region, segment, category)
"""


def _rfm(per_customer: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """RFM with the per-customer table written once, so the lines are scanned once."""
    per_customer = materialize(per_customer, "rfm-customer-orders")
    return S.rfm_from_customer_orders(per_customer, group_by).drop("last_order")


def rfm_view(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency, monetary value and modal segment per customer over all current lines."""
    lines = current_table(spark, folder).select("order_id", "order_date", "customer_id", "segment", "revenue")
    return _rfm(S.customer_orders(lines))


RFM_SQL_BODY = f"""
anchor AS (SELECT {{group}} max(order_date) + INTERVAL 1 DAY AS anchor FROM base {{group_by}}),
seg AS (
    SELECT {{group}} customer_id, segment FROM (
        SELECT {{group}} customer_id, segment, count(*) AS n FROM base
        WHERE customer_id IS NOT NULL AND segment IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY {{group}} customer_id ORDER BY n DESC, segment) = 1
),
agg AS (
    SELECT {{group}} customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS frequency,
           {MONEY_SQL} AS monetary
    FROM base WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT {{agg_group}} agg.customer_id,
       CAST(floor((epoch_us(anchor.anchor) - epoch_us(agg.last_order)) / 86400000000.0) AS BIGINT) AS recency,
       frequency, monetary, seg.segment
FROM agg
LEFT JOIN anchor ON {{anchor_on}}
LEFT JOIN seg ON seg.customer_id = agg.customer_id {{seg_on}}
"""

RFM_VIEW_SQL = "WITH " + CURRENT_SALES_SQL + ",\nbase AS (SELECT * FROM sales),\n" + RFM_SQL_BODY.format(
    group="", group_by="", agg_group="", anchor_on="TRUE", seg_on=""
)


def rfm_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Customer RFM and modal segment for every region choice, 'ALL' included."""
    lines = current_table(spark, folder).select("order_id", "order_date", "customer_id", "segment", "region", "revenue")
    return _rfm(S.customer_orders_by_choice(lines, {"region": "region_choice"}), ["region_choice"])


RFM_BY_REGION_SQL = "WITH " + CURRENT_SALES_SQL + """,
base AS (
    SELECT 'ALL' AS region_choice, * FROM sales
    UNION ALL SELECT region AS region_choice, * FROM sales WHERE region IS NOT NULL AND region <> 'ALL'
),
""" + RFM_SQL_BODY.format(
    group="region_choice,", group_by="GROUP BY region_choice", agg_group="agg.region_choice,",
    anchor_on="anchor.region_choice = agg.region_choice", seg_on="AND seg.region_choice = agg.region_choice",
)


def rfm_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Customer RFM and modal segment for every region choice and segment choice pair, 'ALL' included.

    The anchor date is taken within each pair, as the dashboard computes RFM
    over the lines its filters leave.
    """
    lines = current_table(spark, folder).select("order_id", "order_date", "customer_id", "segment", "region", "revenue")
    choices = {"region": "region_choice", "segment": "segment_choice"}
    return _rfm(S.customer_orders_by_choice(lines, choices), list(choices.values()))


RFM_BY_FILTER_SQL = "WITH " + CURRENT_SALES_SQL + """,
by_region AS (
    SELECT 'ALL' AS region_choice, * FROM sales
    UNION ALL SELECT region AS region_choice, * FROM sales WHERE region IS NOT NULL AND region <> 'ALL'
),
base AS (
    SELECT 'ALL' AS segment_choice, * FROM by_region
    UNION ALL SELECT segment AS segment_choice, * FROM by_region WHERE segment IS NOT NULL AND segment <> 'ALL'
),
""" + RFM_SQL_BODY.format(
    group="region_choice, segment_choice,", group_by="GROUP BY region_choice, segment_choice",
    agg_group="agg.region_choice, agg.segment_choice,",
    anchor_on="anchor.region_choice = agg.region_choice AND anchor.segment_choice = agg.segment_choice",
    seg_on="AND seg.region_choice = agg.region_choice AND seg.segment_choice = agg.segment_choice",
)


def customer_sales_dashboard(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Revenue per customer name, ranked; the static dashboard's top five are ranks 1-5.

    Its other charts are written as tables ``monthly``, ``products`` (with their shares) and
    ``points`` (single purchases) to the folder ``report``, by default a new one under the
    checkpoint folder.
    """
    lines = current_table(spark, folder).select("line_id", "order_date", "customer_name", "product_name", "revenue")
    write_tables({"monthly": S.monthly_sales(lines), "products": S.product_sales(lines), "points": S.sales_scatter_points(lines)},
                 report or work_dir(spark, "customer-sales"))
    return S.customer_revenue_ranking(lines)


CUSTOMER_SALES_DASHBOARD_SQL = "WITH " + CURRENT_SALES_SQL + f""",
c AS (SELECT customer_name, {MONEY_SQL} AS revenue FROM sales WHERE customer_name IS NOT NULL GROUP BY 1)
SELECT customer_name, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, customer_name) AS INTEGER) AS rank
FROM c
"""


def sales_scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """Date, revenue, customer and product of every current line with a date and a revenue."""
    lines = current_table(spark, folder).select("line_id", "order_date", "customer_name", "product_name", "revenue")
    return S.sales_scatter_points(lines)


SALES_SCATTER_POINTS_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT line_id, order_date, revenue, customer_name, product_name
FROM sales WHERE order_date IS NOT NULL AND revenue IS NOT NULL
"""


# ---------------------------------------------------------------- choices, previews, catalog

def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest order date over the raw feed (repeats cannot change them)."""
    return S.date_bounds(_feed(spark, folder))


DATE_BOUNDS_SQL = "SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM order_lines"


def filter_options(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """The dashboard's product, region and segment choice lists.

    The range of the date picker is written as table ``date_bounds`` to the folder ``report``,
    by default a new one under the checkpoint folder.
    """
    lines = current_table(spark, folder).select("product_id", "product_name", "region", "segment")
    write_tables({"date_bounds": date_bounds(spark, folder)}, report or work_dir(spark, "filter-options"))
    return S.filter_options(materialize(lines.distinct(), "choices"))


FILTER_OPTIONS_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT DISTINCT 'product' AS kind, product_id AS value, product_name || ' (' || product_id || ')' AS label,
       CAST(NULL AS INTEGER) AS position
FROM sales WHERE product_id IS NOT NULL AND product_name IS NOT NULL
UNION ALL
SELECT 'region', region, region, CAST(row_number() OVER (ORDER BY region) AS INTEGER)
FROM (SELECT DISTINCT region FROM sales WHERE region IS NOT NULL)
UNION ALL
SELECT 'segment', segment, segment, CAST(row_number() OVER (ORDER BY segment) AS INTEGER)
FROM (SELECT DISTINCT segment FROM sales WHERE segment IS NOT NULL)
"""


def first_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first five current lines by line id, all columns."""
    return S.first_rows(current_table(spark, folder).drop("revenue"), n)


FIRST_ROWS_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS position, line_id, order_id, order_date,
       customer_id, customer_name, product_id, product_name, quantity, unit_price, region, segment, ingested_at
FROM current_lines QUALIFY position <= 5
"""


def lines_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every current line's place in order-date order, missing dates last."""
    return S.lines_by_date(current_table(spark, folder).select("line_id", "order_date"))


LINES_BY_DATE_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT line_id, order_date, row_number() OVER (ORDER BY order_date ASC NULLS LAST, line_id) AS position
FROM current_lines
"""


def enrich_with_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines with the catalog's name and list price, unmatched lines kept."""
    lines = current_table(spark, folder).select("line_id", "product_id", "product_name")
    return S.enrich_with_catalog(lines, read_table(spark, folder, "products"))


ENRICH_WITH_CATALOG_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT l.line_id, l.product_id, l.product_name, p.product_name AS catalog_name, p.list_price
FROM current_lines l LEFT JOIN products p ON l.product_id IS NOT DISTINCT FROM p.product_id
"""


# ---------------------------------------------------------------- approximate aggregates

def approx_monthly_customers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month (HyperLogLog++, about 1% relative error)."""
    feed = _feed(spark, folder)
    return (
        feed.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(month_key("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_revenue_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate revenue quartiles per region (rank error at most n / accuracy); n is exact."""
    lines = current_table(spark, folder).select("region", "revenue").where(
        F.col("region").isNotNull() & F.col("revenue").isNotNull()
    )
    q = F.percentile_approx("revenue", [0.25, 0.5, 0.75], accuracy)
    return lines.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "region", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


# ---------------------------------------------------------------- raw-table profile

def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column types and non-missing counts (NULL and NaN are missing) of the raw feed."""
    from ledgerlens.operators.profiling import table_info

    return table_info(_feed(spark, folder))


def order_lines_upsert(spark: SparkSession, folder: str, state_root: str | None = None) -> DataFrame:
    """Merge the feed into the current-state order-line table kept under ``state_root`` and return it.

    The table holds the latest version of each line_id; merging the same feed again leaves it
    unchanged, because a version only replaces an older one.
    """
    from ledgerlens.streaming.state import LineUpsert

    state = LineUpsert(spark, state_root or work_dir(spark, "line-upsert"))
    state.apply(_feed(spark, folder), state.last_batch() + 1)
    return state.table()


ORDER_LINES_UPSERT_SQL = "WITH " + CURRENT_SALES_SQL + """
SELECT line_id, order_id, order_date, customer_id, customer_name, product_id, product_name, quantity,
       unit_price, region, segment, ingested_at FROM current_lines
"""



# Profile of the raw feed: one row per column with its Spark type name.
_FEED_TYPES = [
    ("line_id", "bigint"), ("order_id", "string"), ("order_date", "timestamp_ntz"), ("customer_id", "string"),
    ("customer_name", "string"), ("product_id", "string"), ("product_name", "string"), ("quantity", "bigint"),
    ("unit_price", "double"), ("region", "string"), ("segment", "string"), ("ingested_at", "timestamp_ntz"),
]

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, '{dtype}' AS data_type, "
    f"count(*) AS row_count, count({name}) "
    + (f"FILTER (WHERE NOT isnan({name})) " if dtype == "double" else "")
    + "AS non_missing FROM order_lines"
    for i, (name, dtype) in enumerate(_FEED_TYPES)
)
