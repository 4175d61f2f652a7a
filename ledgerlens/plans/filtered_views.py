"""The sales dashboard's views under its filters, and what customers do over time.

The views take the dashboard's choices as arguments; an absent date, an absent or empty
product list, and an absent, empty or ``'ALL'`` region or segment impose no condition. The
``*_SQL`` constants state the results for the default choices in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import first_token, missing_to_null, money_sum
from ledgerlens.operators import sales as S
from ledgerlens.operators.lines import with_revenue
from ledgerlens.operators.ordered import materialize, running_sums
from ledgerlens.plans.dashboard import CURRENT_SALES_SQL, MONEY_SQL, RFM_SQL_BODY, RFM_VIEW_SQL, rfm_view
from ledgerlens.sources.current import current_table
from ledgerlens.sources.tables import read_table

FIRST_DAY, LAST_DAY = "2024-01-01", "2024-12-31"
PRODUCTS = tuple(f"P{number:05d}" for number in range(1, 21))

_IN_2024 = "order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'"
_LISTED = "product_id BETWEEN 'P00001' AND 'P00020' AND length(product_id) = 6"


def _kept(spark: SparkSession, folder: str, columns: Sequence[str], **choices) -> DataFrame:
    """Current lines that the filters leave, with ``columns``, the filtered columns and revenue."""
    columns = list(dict.fromkeys([*columns, "order_date", "product_id", "region", "segment"]))
    return S.filter_sales(current_table(spark, folder), **choices).select(*columns, "revenue")


def sales_trend_filtered(spark: SparkSession, folder: str, start=FIRST_DAY, end=LAST_DAY, products=PRODUCTS,
                         region="North", segment="Consumer") -> DataFrame:
    """Daily revenue, orders and moving average (kind ``day``), and their totals (kind ``kpi``)."""
    lines = _kept(spark, folder, ["order_id"], start=start, end=end, products=products, region=region, segment=segment)
    lines = lines.select("order_date", "order_id", "revenue")
    days = S.sales_trend(lines).select(
        F.lit("day").alias("kind"), "order_date", "revenue", "orders", "ma7", F.lit(None).cast("double").alias("avg_order_value"))
    totals = S.sales_kpis(lines).where("orders > 0").select(
        F.lit("kpi").alias("kind"), F.lit(None).cast("timestamp_ntz").alias("order_date"),
        F.col("total_revenue").alias("revenue"), "orders", F.lit(None).cast("double").alias("ma7"), "avg_order_value")
    return days.unionByName(totals)


SALES_TREND_FILTERED_SQL = "WITH " + CURRENT_SALES_SQL + f""",
kept AS (SELECT * FROM sales WHERE {_IN_2024} AND {_LISTED} AND region = 'North' AND segment = 'Consumer'),
daily AS (SELECT order_date, {MONEY_SQL} AS revenue, count(DISTINCT order_id) AS orders FROM kept GROUP BY 1)
SELECT 'day' AS kind, order_date, revenue, orders,
       avg(revenue) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
       CAST(NULL AS DOUBLE) AS avg_order_value
FROM daily
UNION ALL
SELECT 'kpi', NULL, {MONEY_SQL}, count(DISTINCT order_id), NULL, {MONEY_SQL} / count(DISTINCT order_id)
FROM kept HAVING count(*) > 0
"""


def top_products_filtered(spark: SparkSession, folder: str, start=FIRST_DAY, end=LAST_DAY, region="North",
                          segment="Consumer", top_n: int = 20) -> DataFrame:
    """The ``top_n`` products (3 to 20) by revenue; this view has no product filter."""
    if not 3 <= top_n <= 20:
        raise ValueError(f"top_n must lie between 3 and 20, not {top_n}")
    lines = _kept(spark, folder, ["product_name", "quantity"], start=start, end=end, region=region, segment=segment)
    return S.top_products(lines, top_n)


TOP_PRODUCTS_FILTERED_SQL = "WITH " + CURRENT_SALES_SQL + f""",
p AS (
    SELECT product_id, product_name, {MONEY_SQL} AS revenue, coalesce(sum(quantity), 0) AS quantity
    FROM sales WHERE {_IN_2024} AND region = 'North' AND segment = 'Consumer'
                 AND product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id, product_name) AS INTEGER) AS rank,
       product_id, product_name, revenue, quantity
FROM p QUALIFY rank <= 20
"""


def customer_segmentation_filtered(spark: SparkSession, folder: str, start=FIRST_DAY, end=LAST_DAY, products=PRODUCTS,
                                   region="South") -> DataFrame:
    """Revenue and customers at every level of region, segment and category; there is no segment filter."""
    return S.segment_hierarchy(_kept(spark, folder, ["customer_id", "product_name"], start=start, end=end,
                                     products=products, region=region))


CUSTOMER_SEGMENTATION_FILTERED_SQL = "WITH " + CURRENT_SALES_SQL + f""",
c AS (
    SELECT *, nullif(regexp_extract(product_name, '\\S+', 0), '') AS category FROM sales
    WHERE {_IN_2024} AND {_LISTED} AND region = 'South' AND segment IS NOT NULL
)
SELECT CAST(3 - grouping(region) - grouping(segment) - grouping(category) AS INTEGER) AS level,
       region, segment, category, {MONEY_SQL} AS revenue, count(DISTINCT customer_id) AS customers
FROM c WHERE category IS NOT NULL GROUP BY ROLLUP (region, segment, category) HAVING count(*) > 0
"""


def rfm_segments_filtered(spark: SparkSession, folder: str, start=FIRST_DAY, end=LAST_DAY, region="North",
                          segment="Consumer") -> DataFrame:
    """Recency, frequency, monetary value and modal segment of the customers; there is no product filter."""
    lines = _kept(spark, folder, ["order_id", "customer_id"], start=start, end=end, region=region, segment=segment)
    per_customer = materialize(S.customer_orders(lines), "rfm-customer-orders")
    return S.rfm_from_customer_orders(per_customer).drop("last_order")


RFM_SEGMENTS_FILTERED_SQL = "WITH " + CURRENT_SALES_SQL + f""",
base AS (SELECT * FROM sales WHERE {_IN_2024} AND region = 'North' AND segment = 'Consumer'),
""" + RFM_SQL_BODY.format(group="", group_by="", agg_group="", anchor_on="TRUE", seg_on="")


def rfm_at_reference_date(spark: SparkSession, folder: str, reference_date="2025-07-01") -> DataFrame:
    """Every customer's recency on a chosen day; frequency and monetary value cover all their lines."""
    lines = current_table(spark, folder).select("order_id", "order_date", "customer_id", "segment", "revenue")
    return S.rfm_from_customer_orders(S.customer_orders(lines), reference_date=reference_date).drop("last_order", "segment")


RFM_AT_REFERENCE_DATE_SQL = "WITH " + CURRENT_SALES_SQL + f"""
SELECT customer_id,
       CAST(floor((epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(max(order_date))) / 86400000000.0) AS BIGINT) AS recency,
       count(DISTINCT order_id) AS frequency, {MONEY_SQL} AS monetary
FROM sales WHERE customer_id IS NOT NULL GROUP BY 1
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new customers buy again in every later month, and for how much."""
    return S.cohort_retention(current_table(spark, folder).select("customer_id", "order_date", "revenue"))


CUSTOMER_COHORT_RETENTION_SQL = "WITH " + CURRENT_SALES_SQL + f""",
l AS (
    SELECT customer_id, revenue, date_trunc('month', order_date) AS month,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS first
    FROM sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
c AS (
    SELECT first, CAST(date_diff('month', first, month) AS INTEGER) AS month_offset,
           count(DISTINCT customer_id) AS active, {MONEY_SQL} AS revenue
    FROM l GROUP BY 1, 2
),
s AS (SELECT first, count(DISTINCT customer_id) AS cohort_size FROM l GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort, month_offset, cohort_size, active, active / cohort_size AS retention, revenue
FROM c JOIN s USING (first)
"""


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five most often bought in the same order."""
    lines = current_table(spark, folder).select("order_id", "product_id")
    return S.bought_together(materialize(S.baskets(lines), "baskets"))


BOUGHT_TOGETHER_SQL = "WITH " + CURRENT_SALES_SQL + """,
b AS (SELECT DISTINCT order_id, product_id FROM current_lines WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS held FROM b GROUP BY 1),
t AS (
    SELECT x.product_id, y.product_id AS companion_id, count(*) AS together
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2
)
SELECT t.product_id,
       CAST(row_number() OVER (PARTITION BY t.product_id ORDER BY together DESC, companion_id) AS INTEGER) AS rank,
       companion_id, together, together / n.held AS confidence,
       together / n.held / (m.held / (SELECT count(DISTINCT order_id) FROM b)) AS lift
FROM t JOIN n ON n.product_id = t.product_id JOIN n m ON m.product_id = companion_id
QUALIFY rank <= 5
"""


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How far late and corrected lines have moved each month's revenue since the month ended."""
    return S.revenue_restatement(with_revenue(read_table(spark, folder, "order_lines")))


REVENUE_RESTATEMENT_SQL = f"""
WITH v AS (
    SELECT DISTINCT ON (line_id, ingested_at) line_id, ingested_at, date_trunc('month', order_date) AS month,
           CASE WHEN NOT isnan(unit_price) THEN quantity * unit_price END AS revenue
    FROM order_lines
),
months AS (SELECT DISTINCT month, month + INTERVAL 1 MONTH AS close FROM v WHERE month IS NOT NULL),
known AS (
    SELECT m.month AS closed, v.* FROM months m JOIN v ON v.ingested_at < m.close
    QUALIFY row_number() OVER (PARTITION BY m.month, line_id ORDER BY ingested_at DESC) = 1
),
past AS (SELECT closed AS month, {MONEY_SQL} AS revenue_at_close FROM known WHERE month = closed GROUP BY 1),
latest AS (
    SELECT *, min(ingested_at) OVER (PARTITION BY line_id) AS arrived FROM v
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC) = 1
),
present AS (
    SELECT month, {MONEY_SQL} AS revenue_now, count(*) FILTER (WHERE arrived >= month + INTERVAL 1 MONTH) AS late_lines,
           CAST(coalesce(sum(CAST(revenue AS DECIMAL(38, 6))) FILTER (WHERE arrived >= month + INTERVAL 1 MONTH), 0) AS DOUBLE)
               AS late_revenue
    FROM latest WHERE month IS NOT NULL GROUP BY 1
)
SELECT strftime(month, '%Y-%m') AS month, coalesce(revenue_at_close, 0) AS revenue_at_close,
       coalesce(revenue_now, 0) AS revenue_now, coalesce(late_lines, 0) AS late_lines, coalesce(late_revenue, 0) AS late_revenue
FROM past FULL JOIN present USING (month)
"""


def price_realisation(spark: SparkSession, folder: str) -> DataFrame:
    """How much of its list price each product earns; a renamed product's lines count at the price under their name."""
    own_name = F.trim("product_name").alias("name")
    prices = (read_table(spark, folder, "products").select("product_id", own_name, missing_to_null("list_price").alias("list_price"))
              .groupBy("product_id", "name").agg(F.max("list_price").alias("list_price")).where("list_price IS NOT NULL"))
    lines = current_table(spark, folder).where("revenue IS NOT NULL").select("product_id", own_name, "quantity", "revenue")
    listed = lines.join(prices, ["product_id", "name"]).withColumn("list_value", F.col("quantity") * F.col("list_price"))
    return listed.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), money_sum("revenue").alias("revenue"), money_sum("list_value").alias("list_value")
    ).withColumn("realisation", F.try_divide("revenue", "list_value"))


PRICE_REALISATION_SQL = "WITH " + CURRENT_SALES_SQL + f""",
prices AS (
    SELECT product_id, trim(product_name, ' ') AS name, max(list_price) AS list_price
    FROM products WHERE NOT isnan(list_price) GROUP BY 1, 2
),
p AS (
    SELECT s.product_id, CAST(sum(quantity) AS BIGINT) AS units, {MONEY_SQL} AS revenue,
           CAST(sum(CAST(quantity * list_price AS DECIMAL(38, 6))) AS DOUBLE) AS list_value
    FROM sales s JOIN prices p ON s.product_id = p.product_id AND trim(s.product_name, ' ') = p.name
    WHERE revenue IS NOT NULL GROUP BY 1
)
SELECT *, revenue / nullif(list_value, 0) AS realisation FROM p
"""


def customer_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's revenue against the year before, by what customers did: new, returned, grown, shrunk, unchanged or lost."""
    lines = current_table(spark, folder).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    years = lines.groupBy("customer_id", F.year("order_date").alias("year")).agg(F.round(money_sum("revenue"), 2).alias("revenue"))
    years = years.withColumn("first", F.min("year").over(Window.partitionBy("customer_id")))
    # A year's revenue is also what the next year is compared with.
    sides = F.array(F.struct("year", F.col("revenue").alias("now"), F.lit(None).cast("double").alias("before")),
                    F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("double").alias("now"), F.col("revenue").alias("before")))
    compared = years.select("customer_id", "first", F.inline(sides)).groupBy("customer_id", "first", "year").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    span = lines.agg(F.year(F.min("order_date")).alias("_from"), F.year(F.max("order_date")).alias("_to"))
    now, before = F.col("now"), F.col("before")
    movement = (F.when(now.isNull(), "lost").when(before.isNull(), F.when(F.col("first") == F.col("year"), "new").otherwise("returned"))
                .when(now > before, "grown").when(now < before, "shrunk").otherwise("unchanged"))
    return (compared.crossJoin(F.broadcast(span)).where("year > _from AND year <= _to").groupBy("year", movement.alias("movement"))
            .agg(F.count("*").alias("customers"), money_sum("before").alias("revenue_before"), money_sum("now").alias("revenue_now")))


CUSTOMER_REVENUE_BRIDGE_SQL = "WITH " + CURRENT_SALES_SQL + f""",
y AS (
    SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year, round({MONEY_SQL}, 2) AS revenue
    FROM sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
),
pairs AS (
    SELECT coalesce(n.year, b.year + 1) AS year, n.revenue AS now, b.revenue AS before,
           EXISTS (FROM y e WHERE e.customer_id = n.customer_id AND e.year < n.year) AS known
    FROM y n FULL JOIN y b ON n.customer_id = b.customer_id AND n.year = b.year + 1
)
SELECT CAST(year AS INTEGER) AS year,
       CASE WHEN now IS NULL THEN 'lost' WHEN before IS NULL AND known THEN 'returned' WHEN before IS NULL THEN 'new'
            WHEN now > before THEN 'grown' WHEN now < before THEN 'shrunk' ELSE 'unchanged' END AS movement,
       count(*) AS customers, CAST(coalesce(sum(CAST(before AS DECIMAL(38, 6))), 0) AS DOUBLE) AS revenue_before,
       CAST(coalesce(sum(CAST(now AS DECIMAL(38, 6))), 0) AS DOUBLE) AS revenue_now
FROM pairs WHERE year > (SELECT min(year) FROM y) AND year <= (SELECT max(year) FROM y) GROUP BY 1, 2
"""


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value, 5 being best.

    A score says in which fifth of all customers someone stands, by how many do worse. Equal values share
    a score. Customers are counted per value first, so only distinct values are put in order.
    """
    measures = ("recency", "frequency", "monetary")
    # Higher is better in every measure once recency is negative.
    better = {"recency": -F.col("recency"), "frequency": F.col("frequency"), "monetary": F.round("monetary", 2)}
    values = materialize(rfm_view(spark, folder).select("customer_id", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), better[m].cast("double").alias("value")) for m in measures]))), "customer-measures")
    counts = values.where("value IS NOT NULL").groupBy("measure", "value").agg(F.count("*").alias("n"))
    placed = running_sums(counts, ["value"], {"upto": "n"}, ["measure"])
    totals = counts.groupBy("measure").agg(F.sum("n").alias("total"))  # three rows
    scores = placed.join(F.broadcast(totals), "measure").select(
        "measure", "value", (1 + F.floor(5 * (F.col("upto") - F.col("n")) / F.col("total"))).cast("int").alias("score"))
    return (values.join(scores, ["measure", "value"], "left").groupBy("customer_id")
            .agg(*[F.max(F.when(F.col("measure") == m, F.col("score"))).alias(f"{m}_score") for m in measures])
            .withColumn("code", F.concat(*[F.col(f"{m}_score").cast("string") for m in measures])))


RFM_SCORES_SQL = "WITH rfm AS (" + RFM_VIEW_SQL + """),
v AS (SELECT customer_id, recency, frequency, round(monetary, 2) AS monetary FROM rfm),
s AS (
    SELECT customer_id,
           CASE WHEN recency IS NOT NULL THEN CAST(1 + floor(5 * (rank() OVER (ORDER BY recency DESC NULLS LAST) - 1)
                / count(recency) OVER ()) AS INTEGER) END AS recency_score,
           CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS frequency_score,
           CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS monetary_score
    FROM v
)
SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS code FROM s
"""


def sales_alerts(spark: SparkSession, folder: str, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Days on which a category's revenue left the usual range of the ``days`` days before.

    Days without sales count as 0, so a category that stops selling is reported too. Lines are summed per
    category and day first; the windows hold one row per day.
    """
    lines = (current_table(spark, folder).select(first_token("product_name").alias("category"), F.to_date("order_date").alias("order_day"), "revenue")
             .where("category IS NOT NULL AND order_day IS NOT NULL"))
    sold = materialize(lines.groupBy("category", "order_day").agg(money_sum("revenue").alias("revenue")), "category-days")
    span = sold.agg(F.min("order_day").alias("_from"), F.max("order_day").alias("_to"))
    calendar = sold.select("category").distinct().crossJoin(F.broadcast(span)).select(
        "category", F.explode(F.sequence("_from", "_to")).alias("order_day"))
    before = Window.partitionBy("category").orderBy("order_day").rowsBetween(-days, -1)
    daily = (calendar.join(sold, ["category", "order_day"], "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
             .withColumn("expected", F.avg("revenue").over(before)).withColumn("_spread", F.stddev_samp("revenue").over(before))
             .withColumn("_days", F.count("*").over(before)))
    gap = F.col("revenue") - F.col("expected")
    return (daily.where((F.col("_days") == days) & (F.col("_spread") > 0) & (F.abs(gap) > deviations * F.col("_spread")))
            .select("category", "order_day", "revenue", "expected", (gap / F.col("_spread")).alias("deviations")))


SALES_ALERTS_SQL = "WITH " + CURRENT_SALES_SQL + f""",
l AS (
    SELECT nullif(regexp_extract(product_name, '\\S+', 0), '') AS category, CAST(order_date AS DATE) AS order_day, revenue FROM sales
    WHERE order_date IS NOT NULL AND nullif(regexp_extract(product_name, '\\S+', 0), '') IS NOT NULL
),
sold AS (SELECT category, order_day, {MONEY_SQL} AS revenue FROM l GROUP BY 1, 2),
calendar AS (
    SELECT category, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS order_day
    FROM (SELECT DISTINCT category FROM l), (SELECT min(order_day) AS first_day, max(order_day) AS last_day FROM l)
),
d AS (
    SELECT category, order_day, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN sold USING (category, order_day)
),
w AS (
    SELECT *, avg(revenue) OVER b AS expected, stddev_samp(revenue) OVER b AS s, count(*) OVER b AS n
    FROM d WINDOW b AS (PARTITION BY category ORDER BY order_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT category, order_day, revenue, expected, (revenue - expected) / s AS deviations
FROM w WHERE n = 28 AND s > 0 AND abs(revenue - expected) > 3 * s
"""
