"""Filtered dashboard views, customer analyses and report tables."""

import pytest

from ledgerlens.operators import stats
from ledgerlens.plans import dashboard, grading, reports, scoring
from ledgerlens.plans import filtered_views as V
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (V.sales_trend_filtered, V.SALES_TREND_FILTERED_SQL),
    (V.top_products_filtered, V.TOP_PRODUCTS_FILTERED_SQL),
    (V.customer_segmentation_filtered, V.CUSTOMER_SEGMENTATION_FILTERED_SQL),
    (V.rfm_segments_filtered, V.RFM_SEGMENTS_FILTERED_SQL),
    (V.rfm_at_reference_date, V.RFM_AT_REFERENCE_DATE_SQL),
    (V.customer_cohort_retention, V.CUSTOMER_COHORT_RETENTION_SQL),
    (V.bought_together, V.BOUGHT_TOGETHER_SQL),
    (V.revenue_restatement, V.REVENUE_RESTATEMENT_SQL),
    (V.price_realisation, V.PRICE_REALISATION_SQL),
    (V.customer_revenue_bridge, V.CUSTOMER_REVENUE_BRIDGE_SQL),
    (V.rfm_scores, V.RFM_SCORES_SQL),
    (V.sales_alerts, V.SALES_ALERTS_SQL),
    (scoring.model_health_monthly, scoring.MODEL_HEALTH_MONTHLY_SQL),
    (scoring.contact_profit_curve, scoring.CONTACT_PROFIT_CURVE_SQL),
    (scoring.retention_contact_list, scoring.RETENTION_CONTACT_LIST_SQL),
    (grading.final_grades, grading.FINAL_GRADES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)


def test_a_filter_that_matches_nothing(spark, sf_small):
    nowhere = {"region": "Nowhere"}
    for view in (V.sales_trend_filtered, V.top_products_filtered, V.customer_segmentation_filtered, V.rfm_segments_filtered):
        assert view(spark, sf_small, **nowhere).count() == 0


def test_absent_choices_impose_nothing(spark, sf_small):
    view = V.rfm_segments_filtered(spark, sf_small, start=None, end=None, region="ALL", segment="")
    assert_same(view, sf_small, dashboard.RFM_VIEW_SQL)


def test_a_correction_that_moves_a_line_out_of_the_filter(spark, scratch):
    """Made-up lines: the second version of line 1 belongs to another region."""
    row = "{}, 'o{}', timestamp_ntz'2024-05-01', 'c', 'n', 'P00001', 'Desk A', 1L, 2D, '{}', 'Consumer', timestamp_ntz'2024-06-0{}'"
    versions = [(1, 1, "North", 1), (1, 1, "South", 2), (2, 2, "North", 1)]
    spark.sql("SELECT * FROM VALUES " + ", ".join(f"({row.format(*v)})" for v in versions) + " AS t(line_id, order_id, order_date,"
              " customer_id, customer_name, product_id, product_name, quantity, unit_price, region, segment, ingested_at)"
              ).write.parquet(f"{scratch}/order_lines.parquet")
    assert [r["line_id"] for r in dashboard.filter_sales(spark, scratch).collect()] == [2]


def test_quantiles_of_a_dominant_value(spark):
    rows = spark.range(1001).selectExpr("'x' AS column_name", "CASE WHEN id < 900 THEN 5D ELSE CAST(id AS DOUBLE) END AS value")
    got = stats.exact_quantiles(rows, [0.25, 0.5, 0.9005, 1.0]).first()
    assert got["q25"] == got["q50"] == 5.0 and got["q90"] == pytest.approx(900.5) and got["q100"] == 1000.0


def test_report_tables_are_written(spark, sf_small, scratch):
    dashboard.sales_trend_view(spark, sf_small, f"{scratch}/trend")
    assert_same(spark.read.parquet(f"{scratch}/trend/kpis"), sf_small, dashboard.SALES_KPIS_SQL)
    dashboard.customer_sales_dashboard(spark, sf_small, f"{scratch}/customers")
    for name, sql in (("monthly", dashboard.MONTHLY_SALES_SQL), ("products", dashboard.PRODUCT_SALES_SQL),
                      ("points", dashboard.SALES_SCATTER_POINTS_SQL)):
        assert_same(spark.read.parquet(f"{scratch}/customers/{name}"), sf_small, sql)
    dashboard.filter_options(spark, sf_small, f"{scratch}/options")
    assert_same(spark.read.parquet(f"{scratch}/options/date_bounds"), sf_small, dashboard.DATE_BOUNDS_SQL)
    reports.student_score_summary(spark, sf_small, f"{scratch}/students")
    assert_same(spark.read.parquet(f"{scratch}/students/subject_means"), sf_small, reports.SUBJECT_MEANS_SQL)
    points = duckdb_rows(sf_small, "SELECT count(DISTINCT Student_ID) FROM student_scores WHERE Study_Hours + Math_Score IS NOT NULL")
    assert spark.read.parquet(f"{scratch}/students/study_vs_math").count() == points[1][0][0]
    reports.marketing_stats_report(spark, sf_small, f"{scratch}/marketing")
    assert_same(spark.read.parquet(f"{scratch}/marketing/histogram"), sf_small, reports.SALES_HISTOGRAM_SQL)
    assert_same(spark.read.parquet(f"{scratch}/marketing/trendline"), sf_small, reports.SALES_TRENDLINE_SQL)
    assert spark.read.parquet(f"{scratch}/marketing/summary").count() == 2
