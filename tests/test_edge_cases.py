"""Small inputs, made up for the tests, that once gave wrong results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import columns as C
from ledgerlens.operators import evaluation as E
from ledgerlens.operators import features, uploads


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_days_and_dates_ignore_clock_changes(new_york):
    days = lambda a, b: C.days_between(F.lit(a).cast("timestamp_ntz"), F.lit(b).cast("timestamp_ntz"))
    row = new_york.range(1).select(
        days("2024-03-11 00:00:00", "2024-03-10 00:00:00").alias("change"), days("2024-05-02 01:00:00", "2024-05-01 02:00:00").alias("short"),
        uploads.parse_order_date(F.lit("2024-03-10 02:30:00")).alias("gap"), uploads.parse_order_date(F.lit("2024-02-30")).alias("none")).first()
    assert tuple(row) == (1, 0, dt.datetime(2024, 3, 10, 2, 30), None)


def test_upload_fields(spark):
    long = '"' + 'a""' * 50_000 + '",5\r'
    fields, whole = uploads.split_fields(F.lit(long))
    row = spark.range(1).select(F.size(fields).alias("n"), whole.alias("whole"), uploads.parse_quantity(F.lit("5\r")).alias("five")).first()
    assert tuple(row) == (2, True, None)


def test_labels(spark):
    row = spark.range(1).select(C.rupees(F.lit(1234.505)), C.zero_padded_id("CUST_", F.lit(12345), 4)).first()
    assert tuple(row) == (f"₹{1234.505:,.2f}", "CUST_12345")


def test_class_weight_of_a_single_class(spark):
    assert features.class_weights(spark.createDataFrame([(1,)] * 4, "label int")).first()["weight"] == 0.5


def test_calibration_of_separated_scores_converges(spark):
    rows = [("v", 0.1, 0)] * 2000 + [("v", 0.9, 1)] * 20
    fit = E.platt_fit(spark.createDataFrame(rows, "g string, p double, label int"), ["g"]).first()
    target = {0.1: 1 / 2002, 0.9: 21 / 22}  # two distinct scores: the curve meets both targets
    for p, t in target.items():
        assert 1 / (1 + 2.718281828459045 ** -(fit["a"] * p + fit["b"])) == pytest.approx(t, rel=1e-6)
