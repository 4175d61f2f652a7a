"""Statistics, grading and score-evaluation jobs against DuckDB and known answers."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as E
from ledgerlens.operators import grading as G
from ledgerlens.operators import stats as ST
from ledgerlens.plans import grading as PG
from ledgerlens.plans import reports as R
from ledgerlens.plans import scoring as SC
from tests.oracle import assert_same

CASES = [
    (R.student_score_summary, R.STUDENT_SCORE_SUMMARY_SQL),
    (R.subject_means, R.SUBJECT_MEANS_SQL),
    (R.sales_histogram, R.SALES_HISTOGRAM_SQL),
    (R.sales_trendline, R.SALES_TRENDLINE_SQL),
    (R.market_regressions, R.MARKET_REGRESSIONS_SQL),
    (PG.grade_marks, PG.GRADE_MARKS_SQL),
    (PG.grade_distribution, PG.GRADE_DISTRIBUTION_SQL),
    (SC.score_metrics, SC.SCORE_METRICS_SQL),
    (SC.confusion_matrix, SC.CONFUSION_MATRIX_SQL),
    (SC.classification_report, SC.CLASSIFICATION_REPORT_SQL),
    (SC.roc_auc, SC.ROC_AUC_SQL),
    (SC.roc_curve, SC.ROC_CURVE_SQL),
    (SC.cost_threshold_report, SC.COST_THRESHOLD_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql, rel=1e-7, abs_=1e-7)


def test_marketing_report_of_four_months(spark, scratch):
    """Made-up months with sums that can be done by hand: spend deviates by 15 and 5, sales by 29 and 11."""
    rows = [("M", "2023-01", 60_031, 10), ("M", "2023-02", 60_049, 20), ("M", "2023-03", 60_071, 30), ("M", "2023-04", 60_089, 40),
            ("M", "2023-04", 60_089, 40)]  # the last row is repeated
    df = spark.createDataFrame(rows, "market string, Month string, Sales bigint, Marketing_Spend bigint")
    df.write.parquet(f"{scratch}/marketing_spend.parquet")
    row = R.marketing_stats_report(spark, scratch, f"{scratch}/report").first()
    t = 60 / math.sqrt(1924 / 3 / 4)
    angle = math.atan(t / math.sqrt(3))  # Student's t with three degrees of freedom has a closed form
    want = {"n_rows": 4, "sales_mean": 60_060.0, "sales_std": math.sqrt(1924 / 3), "spend_mean": 25.0, "spend_std": math.sqrt(500 / 3),
            "pearson_r": 980 / math.sqrt(500 * 1924), "t_stat": t, "p_value": 1 - 2 / math.pi * (angle + math.sin(angle) * math.cos(angle)),
            "reject_h0": True, "slope": 1.96, "intercept": 60_011.0, "predicted_sales": 60_011 + 1.96 * 30_000}
    assert row.asDict().keys() == want.keys()
    assert all(math.isclose(row[k], v, rel_tol=1e-9) for k, v in want.items())
    assert [r["count"] for r in spark.read.parquet(f"{scratch}/report/histogram").orderBy("bin").collect()] == [1, 1, 0, 0, 1, 1]
    summary = {r["column_name"]: r for r in spark.read.parquet(f"{scratch}/report/summary").collect()}
    assert [summary["Sales"][q] for q in ("q25", "q50", "q75")] == [60_044.5, 60_060.0, 60_075.5]


def test_quantiles_of_any_values(spark):
    """Against sorting: repeats, extremes, tiny and huge numbers, and single values."""
    draw = random.Random(6)
    groups = {"even": [float(i) for i in range(5000)], "one": [3.5], "same": [2.0] * 70, "two": [1.0, 9.0],
              "wide": [draw.choice([-1, 1]) * 10.0 ** draw.randint(-300, 300) * draw.random() for _ in range(3000)],
              "ends": [float("-inf"), -1e308, 0.0, 5e-324, 1e308, float("inf")], "skewed": [0.0] * 900 + [draw.random() for _ in range(99)]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "column_name string, value double")
    got = {r["column_name"]: r for r in ST.exact_quantiles(rows, [0.1, 0.5, 0.93]).collect()}
    for name, values in groups.items():
        values = sorted(values)
        for q in (0.1, 0.5, 0.93):
            at = q * (len(values) - 1)
            low, high = values[math.floor(at)], values[math.ceil(at)]
            want = low if low == high else low + (at - math.floor(at)) * (high - low)
            assert got[name][f"q{round(q * 100)}"] == want or math.isnan(want), name


def test_degenerate_statistics_are_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    row = df.agg(ST.pearson(F.col("x"), F.col("y")).alias("r"), F.regr_slope("x", "y").alias("s")).first()
    assert row["r"] is None and row["s"] is None
    one = ST.equal_width_histogram(spark.createDataFrame([(4.0,), (4.0,)], "v double"), "v", 6).orderBy("bin").collect()
    assert [r["count"] for r in one] == [0, 0, 0, 2, 0, 0]
    assert one[0]["lower"] == 3.5 and one[-1]["upper"] == 4.5


def test_marks_examples(spark):
    # Made-up marks covering every outcome.
    rows = ["100", "90", "89.99", "80", " 85 ", "70", "60", "50", "49.99", "0", "-0.01", "100.01", "inf",
            "abc", "85d", "", None, "nan", "1e2", "８５", "85,5", "-inf", "--5", "Infinity"]
    df = spark.createDataFrame([(r,) for r in rows], "raw string")
    got = [(r["status"], r["grade"]) for r in G.grade_marks(df, "raw", ("raw",)).collect()]
    expected = [("ok", "A+"), ("ok", "A+"), ("ok", "A"), ("ok", "A"), ("ok", "A"), ("ok", "B"), ("ok", "C"),
                ("ok", "D"), ("ok", "F"), ("ok", "F"), ("out_of_range", None), ("out_of_range", None),
                ("out_of_range", None), ("not_a_number", None), ("not_a_number", None), ("not_a_number", None),
                ("not_a_number", None), ("not_a_number", None), ("ok", "A+"), ("ok", "A"), ("not_a_number", None),
                ("out_of_range", None), ("not_a_number", None), ("out_of_range", None)]
    assert got == expected


SCORED = [(0.9, 1), (0.8, 1), (0.8, 0), (0.5, 1), (0.4, 0), (0.1, 1), (0.1, 0), (0.05, 0)]


def test_scored_known_answers(spark):
    df = spark.createDataFrame([("m", p, y) for p, y in SCORED], "model_version string, p double, label bigint")
    auc = E.roc_auc(df, ["model_version"]).first()
    assert auc["auc"] == 0.75
    approx = E.approx_roc_auc(df, ["model_version"]).first()
    assert abs(approx["auc"] - 0.75) < 0.005
    cm = {(r["actual"], r["predicted"]): r["count"] for r in E.confusion_matrix(df, ["model_version"]).collect()}
    assert cm == {(1, 1): 2, (0, 1): 1, (1, 0): 2, (0, 0): 3}
    c = E.contact_report(df, ["model_version"], 0.1).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (4, 3, 0, 1)
    fit = E.platt_fit(df, ["model_version"]).first()
    assert math.isclose(fit["a"], 1.51923, abs_tol=5e-5)
    assert math.isclose(fit["b"], -0.69276, abs_tol=5e-5)


def test_platt_gradient_is_zero(spark, sf_small):
    scores = spark.read.parquet(f"{sf_small}/model_scores.parquet")
    fit = SC.platt_calibration(spark, sf_small)
    rows = E.scored_rows(scores)
    n = rows.groupBy("model_version").agg(F.sum((F.col("label") == 1).cast("double")).alias("n1"),
                                          F.sum((F.col("label") != 1).cast("double")).alias("n0"))
    cal = E.apply_calibration(rows, fit, ["model_version"]).join(n, "model_version")
    t = F.when(F.col("label") == 1, (F.col("n1") + 1) / (F.col("n1") + 2)).otherwise(1 / (F.col("n0") + 2))
    g = cal.groupBy("model_version").agg(F.sum(F.col("p_cal") - t).alias("gb"),
                                         F.sum((F.col("p_cal") - t) * F.col("p")).alias("ga")).collect()
    for r in g:
        assert abs(r["gb"]) < 1e-6 and abs(r["ga"]) < 1e-6


def test_calibrated_scores_shape(spark, sf_small):
    out = SC.calibrated_scores(spark, sf_small)
    rows = out.collect()
    assert all(0 <= r["p_cal"] <= 1 and r["contact"] == (r["p_cal"] >= 0.1) for r in rows)
    n = spark.read.parquet(f"{sf_small}/model_scores.parquet").where("p IS NOT NULL").count()
    assert len(rows) == n


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_profile_and_messages_match_sql(spark, request, which):
    from ledgerlens.plans import dashboard as D

    folder = request.getfixturevalue(which)
    assert_same(D.table_profile(spark, folder), folder, D.TABLE_PROFILE_SQL)
    assert_same(PG.grade_messages(spark, folder), folder, PG.GRADE_MESSAGES_SQL)


def test_calibration_curve_known_answer(spark):
    # made-up scores: odd rows with a null score, a null label and a score of exactly 1
    df = spark.createDataFrame(
        [("v", 0.05, 0), ("v", 0.07, 1), ("v", 0.55, 1), ("v", 1.0, 1), ("v", 0.95, 0), ("v", None, 1), ("v", 0.3, None)],
        "model_version string, p double, label int",
    )
    got = {r["bin"]: (r["n"], r["mean_score"], r["churn_share"], r["bin_low"], r["bin_high"])
           for r in E.calibration_curve(df, ["model_version"]).collect()}
    assert got.keys() == {0, 5, 9}
    assert got[0][:3] == (2, pytest.approx(0.06), 0.5)
    assert got[5][:3] == (1, pytest.approx(0.55), 1.0)
    assert got[9] == (2, pytest.approx(0.975), 0.5, 0.9, 1.0)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_calibration_curve_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    fit = {r["model_version"]: (r["a"], r["b"]) for r in SC.platt_calibration(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/model_scores.parquet").select("model_version", "p", "label").collect()
    want = {}
    for r in rows:
        if r["p"] is None or r["label"] is None:
            continue
        a, b = fit[r["model_version"]]
        q = 1 / (1 + math.exp(-(a * r["p"] + b)))
        cell = want.setdefault((r["model_version"], min(int(q * 10), 9)), [0, 0.0, 0])
        cell[0] += 1
        cell[1] += q
        cell[2] += r["label"] == 1
    got = {(r["model_version"], r["bin"]): r for r in SC.calibration_curve(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (n, total, pos) in want.items():
        r = got[key]
        assert r["n"] == n
        assert r["mean_p_cal"] == pytest.approx(total / n, abs=1e-9)
        assert r["churn_share"] == pytest.approx(pos / n, abs=1e-12)
        assert r["gap"] == pytest.approx(pos / n - total / n, abs=1e-9)
