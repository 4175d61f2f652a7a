"""CSV readers: round trips of made-up files, missing-value tokens, inferred types, column checks."""

import csv
import datetime as dt
import io
import os
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from ledgerlens.functions import columns as C


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_small_column_functions(spark):
    row = spark.range(1).select(
        C.round_money(F.lit(1.015)).alias("a"), C.round_money(F.lit(0.125)).alias("b"),
        C.zero_padded_id("CUST_", F.lit(7), 4).alias("c"),
        C.to_order_date(F.lit("2025-01-05")).alias("d"), C.to_order_date(F.lit(86400 * 365)).alias("e"),
        C.to_order_date(F.lit("yesterday")).alias("f"), C.first_token(F.lit("  Kettle Smart 1")).alias("g"),
        C.first_token(F.lit("   ")).alias("h"), C.clip(F.lit(float("nan")), 18, 200).alias("i"),
        C.days_between(F.lit("2024-01-03 02:00:00").cast("timestamp_ntz"),
                       F.lit("2024-01-02 00:00:00").cast("timestamp_ntz")).alias("j"),
    ).first()
    assert (row["a"], row["b"], row["c"]) == (1.01, 0.12, "CUST_0007")
    assert str(row["d"]) == "2025-01-05" and str(row["e"]) == "1971-01-01" and row["f"] is None
    assert row["g"] == "Kettle" and row["h"] is None and row["i"] is None and row["j"] == 1


@pytest.fixture()
def settings(spark):
    """Session settings for one test."""
    before = {}

    def change(**values):
        for name, value in values.items():
            name = name.replace("_", ".")
            before.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)
    yield change
    for name, value in before.items():
        spark.conf.set(name, value)
