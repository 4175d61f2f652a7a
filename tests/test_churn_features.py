"""Churn preparation jobs: DuckDB checks, split and vector invariants."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as FE
from ledgerlens.plans import churn_features as CF
from tests.oracle import assert_same

CASES = [
    (CF.subscriber_null_counts, CF.SUBSCRIBER_NULL_COUNTS_SQL),
    (CF.churn_shares, CF.CHURN_SHARES_SQL),
    (CF.churn_labels, CF.CHURN_LABELS_SQL),
    (CF.churn_feature_table, CF.CHURN_FEATURE_TABLE_SQL),
    (CF.class_weights, CF.CLASS_WEIGHTS_SQL),
    (CF.churn_rule_risk, CF.CHURN_RULE_RISK_SQL),
    (CF.churn_rate_by_contract, CF.CHURN_RATE_BY_CONTRACT_SQL),
    (CF.clip_monthly_charges, CF.CLIP_MONTHLY_CHARGES_SQL),
    (CF.billed_charges, CF.BILLED_CHARGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql, rel=1e-9, abs_=1e-12)


def test_column_roles(spark, sf_small):
    roles = {r["column_name"]: r["role"] for r in CF.churn_column_roles(spark, sf_small).collect()}
    assert roles["customerID"] == "dropped" and roles["Churn"] == "target"
    assert roles["tenure_months"] == "numeric" and roles["Contract"] == "categorical"
    df = spark.createDataFrame([(1, "x", 2.0)], "paid int, name string, amount double")
    r = {x["column_name"]: x["role"] for x in FE.column_roles(df, "t").collect()}
    assert r == {"paid": "dropped", "name": "categorical", "amount": "numeric"}


def test_split_sizes_and_repeatability(spark, odd_dir):
    a = CF.churn_split(spark, odd_dir)
    rows = a.collect()
    n = len(rows)
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    by = {}
    for r in rows:
        by.setdefault(r["label"], [0, 0])[r["split"] == "test"] += 1
    for label, (train, tst) in by.items():
        assert abs(tst - 0.2 * (train + tst)) <= 1
    b = CF.churn_split(spark, odd_dir).repartition(3)
    assert sorted((r["customerID"], r["split"]) for r in b.collect()) == sorted((r["customerID"], r["split"]) for r in rows)


def test_vectors_and_names(spark, sf_small):
    vec = CF.assembled_features(spark, sf_small)
    names = [r["feature"] for r in CF.feature_names(spark, sf_small).orderBy("position").collect()]
    assert names[:6] == ["SeniorCitizen", "tenure_months", "MonthlyCharges", "TotalCharges",
                         "charge_per_month_of_tenure", "has_internet"]
    assert "Contract_Month-to-month" in names
    first = vec.first()["features"]
    assert len(first) == len(names)
    groups = {}
    for i, n in enumerate(names[6:], start=6):
        groups.setdefault(n.split("_")[0], []).append(i)
    for row in vec.limit(50).collect():
        for col, idx in groups.items():
            if col in ("SeniorCitizen",):
                continue
            assert sum(row["features"][i] for i in idx) == 1.0
    scaled = CF.scaled_features(spark, sf_small)
    stats = scaled.select(F.posexplode("scaled").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).collect()
    for s in stats:
        assert abs(s["m"]) < 1e-9
        assert abs(s["s"] - 1) < 1e-9 or s["s"] == 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_roles_and_names_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(CF.churn_column_roles(spark, folder), folder, CF.CHURN_COLUMN_ROLES_SQL)
    assert_same(CF.feature_names(spark, folder), folder, CF.FEATURE_NAMES_SQL)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_vectors_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(CF.assembled_features(spark, folder), folder, CF.ASSEMBLED_FEATURES_SQL)
    assert_same(CF.scaled_features(spark, folder), folder, CF.SCALED_FEATURES_SQL, rel=1e-9, abs_=1e-9)
