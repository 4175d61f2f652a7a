"""Known answers on small literal tables."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import sales as S
from ledgerlens.operators import stats as ST
from ledgerlens.operators.lines import with_revenue

# Made-up purchases at a garden shop over two months: customer, product, quantity, price, day.
PURCHASES = [
    (7, "Okonkwo", "Spade", 2, 15.0, "2023-03-02"), (8, "Lindqvist", "Seeds", 10, 1.5, "2023-03-09"),
    (7, "Okonkwo", "Seeds", 4, 1.5, "2023-04-01"), (9, "Moreau", "Bench", 1, 120.0, "2023-04-11"),
    (8, "Lindqvist", "Spade", 1, 15.0, "2023-04-20"), (10, "Tanaka", "Seeds", 20, 1.5, "2023-04-30"),
]


def test_customer_sales_answers(spark):
    df = spark.createDataFrame(PURCHASES, "customer_id bigint, customer_name string, product_name string, "
                                          "quantity bigint, unit_price double, day string")
    lines = with_revenue(df.withColumn("order_date", F.to_timestamp_ntz("day")))
    assert S.total_sales(lines).first()["total_sales"] == 216.0
    top = [(r["customer_name"], r["revenue"]) for r in S.top_customers(lines, 3).orderBy("rank").collect()]
    assert top == [("Moreau", 120.0), ("Okonkwo", 36.0), ("Lindqvist", 30.0)]  # Tanaka's 30 comes later by name
    assert {(r["month"], r["revenue"]) for r in S.monthly_sales(lines).collect()} == {("2023-03", 45.0), ("2023-04", 171.0)}
    products = {r["product_name"]: (r["revenue"], round(r["share"], 6)) for r in S.product_sales(lines).collect()}
    assert products == {"Spade": (45.0, 0.208333), "Seeds": (51.0, 0.236111), "Bench": (120.0, 0.555556)}


def test_best_line_is_not_best_total(spark):
    # Made-up CSV report rows: A sells most in total, B has the single best line, C ties B later.
    df = spark.createDataFrame([(1, "A", 3, 20.0), (2, "B", 1, 100.0), (3, "A", 3, 20.0), (4, "C", 2, 50.0)],
                               "row bigint, product string, units_sold bigint, price double")
    lines = df.withColumn("revenue", F.col("units_sold") * F.col("price"))
    assert S.total_sales(lines).first()["total_sales"] == 320.0
    assert S.best_line(lines, "revenue", "product", "row").first()["product"] == "B"


def test_modal_segment_ties_and_nulls(spark):
    rows = [("C1", "Home"), ("C1", "Corp"), ("C1", "Corp"), ("C1", "Home"), ("C2", None), ("C3", "Zed"),
            ("C3", None), (None, "Corp")]
    df = spark.createDataFrame(rows, "customer_id string, segment string")
    got = {r["customer_id"]: r["segment"] for r in S.modal_value(df, "customer_id", "segment").collect()}
    assert got == {"C1": "Corp", "C2": None, "C3": "Zed"}


def test_rfm_recency_floors_elapsed_days(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("C1", "O1", t, 10.0, "A"), ("C2", "O2", t + dt.timedelta(hours=26), 5.0, "B"),
            ("C2", "O3", None, None, "B")]
    df = spark.createDataFrame(rows, "customer_id string, order_id string, order_date timestamp_ntz, "
                                     "revenue double, segment string")
    got = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in S.rfm(df).collect()}
    assert got == {"C1": (2, 1, 10.0), "C2": (1, 2, 5.0)}


def test_ols_predict(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    out = ST.ols_predict(df, ST.ols_fit(df, "x", "y"), "x").orderBy("x").collect()
    assert [r["fitted"] for r in out] == [3.0, 5.0, 7.0]
