"""Dashboard views against their DuckDB statements, on the regular and the odd tables."""

import pytest

from ledgerlens.plans import dashboard as D
from tests.oracle import assert_same

CASES = [
    (D.sales_trend_view, D.SALES_TREND_VIEW_SQL),
    (D.dashboard_trend_cube, D.DASHBOARD_TREND_CUBE_SQL),
    (D.sales_kpis, D.SALES_KPIS_SQL),
    (D.kpi_text, D.KPI_TEXT_SQL),
    (D.filter_sales, D.FILTER_SALES_SQL),
    (D.monthly_sales, D.MONTHLY_SALES_SQL),
    (D.product_sales, D.PRODUCT_SALES_SQL),
    (D.category_monthly_sales, D.CATEGORY_MONTHLY_SALES_SQL),
    (D.top_products_view, D.TOP_PRODUCTS_VIEW_SQL),
    (D.top_products_by_region, D.TOP_PRODUCTS_BY_REGION_SQL),
    (D.top_products_by_filter, D.TOP_PRODUCTS_BY_FILTER_SQL),
    (D.customer_segmentation_view, D.CUSTOMER_SEGMENTATION_VIEW_SQL),
    (D.rfm_view, D.RFM_VIEW_SQL),
    (D.rfm_by_region, D.RFM_BY_REGION_SQL),
    (D.rfm_by_filter, D.RFM_BY_FILTER_SQL),
    (D.customer_sales_dashboard, D.CUSTOMER_SALES_DASHBOARD_SQL),
    (D.sales_scatter_points, D.SALES_SCATTER_POINTS_SQL),
    (D.date_bounds, D.DATE_BOUNDS_SQL),
    (D.filter_options, D.FILTER_OPTIONS_SQL),
    (D.first_rows, D.FIRST_ROWS_SQL),
    (D.lines_by_date, D.LINES_BY_DATE_SQL),
    (D.enrich_with_catalog, D.ENRICH_WITH_CATALOG_SQL),
    (D.order_lines_upsert, D.ORDER_LINES_UPSERT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_view_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


def test_distributed_ranking_matches_window(spark, monkeypatch):
    """The range-partitioned path gives the same running sums and moving means as a plain window."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ledgerlens.operators import ordered as O

    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 5000).alias("k"),
        (F.col("id") % 11).cast("bigint").alias("v"), (F.col("id") % 13 / 4).alias("x"))
    forced = O.running_sums(df, [F.col("k").desc()], {"s": F.col("v"), "t": F.col("x")}, ["g"], num_partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    exp = df.withColumn("s", F.sum("v").over(w)).withColumn("t", F.sum("x").over(w))
    got = {(r["g"], r["k"]): (r["s"], round(r["t"], 9)) for r in forced.collect()}
    want = {(r["g"], r["k"]): (r["s"], round(r["t"], 9)) for r in exp.collect()}
    assert got == want
    w = Window.partitionBy("g").orderBy("k").rowsBetween(-6, 0)
    want = {(r["g"], r["k"]): round(r["ma"], 9) for r in df.withColumn("ma", F.avg("x").over(w)).collect()}
    for block in (O._BLOCK_ROWS, 100):
        monkeypatch.setattr(O, "_BLOCK_ROWS", block)
        assert {(r["g"], r["k"]): round(r["ma"], 9) for r in O.moving_average_rows(df, "k", "x", 7, "ma", ["g"]).collect()} == want


def test_running_sums_of_negative_and_missing_values(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators import ordered as O

    df = spark.range(100).select("id", F.when(F.col("id") != 50, -1).alias("v"))
    got = {r["id"]: r["s"] for r in O.running_sums(df, ["id"], {"s": "v"}, num_partitions=4).collect()}
    assert got == {i: -(i + 1) if i < 50 else -i for i in range(100)}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_kpi_text_matches_python_formatting(spark, request, which):
    from tests.oracle import duckdb_rows

    folder = request.getfixturevalue(which)
    _, rows = duckdb_rows(folder, D.SALES_KPIS_SQL)
    total, orders, avg = rows[0]
    expected = f"Total Revenue: ₹{total:,.2f}  |  Orders: {orders}  |  Avg Order Value: ₹{avg:,.2f}"
    assert D.kpi_text(spark, folder).first()["text"] == expected


def test_upsert_twice_leaves_the_table_unchanged(spark, odd_dir, scratch):
    first = D.order_lines_upsert(spark, odd_dir, f"{scratch}/upsert")
    rows = sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in first.collect()), key=str)
    second = D.order_lines_upsert(spark, odd_dir, f"{scratch}/upsert")
    again = sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in second.collect()), key=str)
    assert rows == again and len(rows) == len({r[0] for r in rows})
