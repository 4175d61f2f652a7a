"""Streaming and incremental jobs give the one-pass result however rows are batched, across restarts."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import sales as S
from ledgerlens.operators.lines import LINE_COLUMNS, current_lines, current_sales
from ledgerlens.streaming import jobs as J
from ledgerlens.streaming.state import CustomerRfm, DailySales, LineUpsert, latest_in_ranges

T0 = dt.datetime(2024, 1, 1)


def _line(line_id, order_id, day, cust, qty, price, ingested_h, region="North", segment="Consumer"):
    return {
        "line_id": line_id, "order_id": order_id,
        "order_date": None if day is None else T0 + dt.timedelta(days=day),
        "customer_id": cust, "customer_name": "Made-up Name", "product_id": "P00001",
        "product_name": "Kettle Made Up 1", "quantity": qty, "unit_price": price,
        "region": region, "segment": segment, "ingested_at": T0 + dt.timedelta(hours=ingested_h),
    }


# Made-up feed: exact repeats, a correction that moves a line to another day, a late line,
# null dates, customers and prices, a NaN price, and a zero quantity.
FEED = [
    [_line(1, "O1", 0, "C1", 2, 10.0, 1), _line(2, "O1", 0, "C1", 1, 5.5, 1), _line(3, "O2", 1, "C2", 3, 2.25, 2),
     _line(3, "O2", 1, "C2", 3, 2.25, 2), _line(4, "O3", None, "C3", 1, 1.0, 3)],
    [_line(5, "O4", 2, None, 4, 3.0, 30), _line(2, "O1", 5, "C1", 7, 5.5, 31), _line(6, "O5", 1, "C2", 1, float("nan"), 32)],
    [_line(7, "O6", 0, "C1", 0, 9.99, 60), _line(8, "O7", 3, "C4", None, 4.0, 61), _line(1, "O1", 0, "C1", 2, 10.0, 1)],
]


def _write_batches(spark, folder):
    """Write each batch of FEED as one Parquet file (the stream reads one file per trigger)."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = spark.createDataFrame([], (
        "line_id bigint, order_id string, order_date timestamp_ntz, customer_id string, customer_name string, "
        "product_id string, product_name string, quantity bigint, unit_price double, region string, "
        "segment string, ingested_at timestamp_ntz")).schema
    arrow = pa.schema([
        ("line_id", pa.int64()), ("order_id", pa.string()), ("order_date", pa.timestamp("us")),
        ("customer_id", pa.string()), ("customer_name", pa.string()), ("product_id", pa.string()),
        ("product_name", pa.string()), ("quantity", pa.int64()), ("unit_price", pa.float64()),
        ("region", pa.string()), ("segment", pa.string()), ("ingested_at", pa.timestamp("us")),
    ])
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(FEED):
        table = pa.Table.from_pandas(pd.DataFrame(rows), schema=arrow, preserve_index=False)
        pq.write_table(table, os.path.join(folder, f"part-{i}.parquet"))
    return schema


def _all(spark, schema):
    return spark.createDataFrame(pd.DataFrame([r for rows in FEED for r in rows]), schema)


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def _expected_daily(feed):
    lines = current_sales(feed, ["order_id", "order_date"]).withColumn("order_day", F.to_date("order_date"))
    return lines.where(F.col("order_day").isNotNull()).groupBy("order_day").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("lines"))


@pytest.mark.parametrize("kind", ["upsert", "daily", "rfm"])
def test_stream_in_batches_with_restart(spark, scratch, kind):
    feed_dir = os.path.join(scratch, "feed")
    schema = _write_batches(spark, feed_dir)
    state = {"upsert": LineUpsert, "daily": DailySales, "rfm": CustomerRfm}[kind](spark, f"{scratch}/state")
    ckpt = f"{scratch}/checkpoint"
    # First run sees two files, then the query stops; a restart with the same checkpoint sees the third.
    first = os.path.join(scratch, "incoming")
    os.makedirs(first)
    for i in range(2):
        os.rename(os.path.join(feed_dir, f"part-{i}.parquet"), os.path.join(first, f"part-{i}.parquet"))
    J.merge_stream(J.folder_stream(spark, first, schema, 1), state, ckpt)
    assert state.last_batch() == 1
    os.rename(os.path.join(feed_dir, "part-2.parquet"), os.path.join(first, "part-2.parquet"))
    J.merge_stream(J.folder_stream(spark, first, schema, 1), state, ckpt)
    assert state.last_batch() == 2
    # A replayed batch is skipped.
    assert state.apply(_all(spark, schema), 2) is False
    feed = _all(spark, schema)
    if kind == "upsert":
        assert _rows(state.table().select(*LINE_COLUMNS)) == _rows(current_lines(feed))
    elif kind == "daily":
        got = {r["order_day"]: (round(r["revenue"], 6), r["orders"], r["lines"]) for r in state.table().collect()}
        exp = {r["order_day"]: (round(r["revenue"], 6), r["orders"], r["lines"]) for r in _expected_daily(feed).collect()}
        assert got == exp
        assert got[dt.date(2024, 1, 1)] == (20.0, 2, 2)
    else:
        lines = current_sales(feed, ["order_id", "order_date", "customer_id", "segment"])
        exp = {r["customer_id"]: (r["recency"], r["frequency"], round(r["monetary"], 6)) for r in S.rfm(lines).collect()}
        got = {r["customer_id"]: (r["recency"], r["frequency"], round(r["monetary"], 6)) for r in state.table().collect()}
        assert got == exp


def test_incremental_runs_match_one_pass(spark, scratch):
    schema = _write_batches(spark, os.path.join(scratch, "feed"))
    feed = _all(spark, schema)
    root = f"{scratch}/daily"
    for upto in [T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=31), None]:
        J.run_daily_sales_increment(feed, root, upto)
    assert J.run_daily_sales_increment(feed, root) is False
    got = {r["order_day"]: (round(r["revenue"], 6), r["orders"], r["lines"]) for r in J.daily_sales_table(spark, root).collect()}
    exp = {r["order_day"]: (round(r["revenue"], 6), r["orders"], r["lines"]) for r in _expected_daily(feed).collect()}
    assert got == exp
    one = f"{scratch}/daily-one"
    J.run_daily_sales_increment(feed, one)
    assert _rows(J.daily_sales_table(spark, one)) == _rows(J.daily_sales_table(spark, root))


def test_stream_jobs_on_tables(spark, sf_small):
    from ledgerlens.plans import dashboard as D
    from ledgerlens.plans import uploads as PU

    upsert = J.streaming_line_upsert(spark, sf_small)
    assert _rows(upsert.select(*LINE_COLUMNS)) == _rows(D.order_lines_upsert(spark, sf_small))
    ingest = J.streaming_upload_ingest(spark, sf_small)
    assert _rows(ingest) == _rows(PU.order_lines_ingest(spark, sf_small))


def test_an_upsert_shuffles_whole_lines_once(spark, scratch):
    feed = _all(spark, _write_batches(spark, os.path.join(scratch, "feed")))
    latest = latest_in_ranges(feed)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning(line_id" in plan
    assert _rows(latest) == _rows(current_lines(feed).select(*LINE_COLUMNS))


def test_only_touched_days_are_rewritten(spark, scratch):
    schema = _write_batches(spark, os.path.join(scratch, "feed"))
    state = DailySales(spark, f"{scratch}/state")
    first = spark.createDataFrame(pd.DataFrame(FEED[0] + FEED[1]), schema)
    state.apply(first, 0)
    before = {k: v for k, v in state.log.latest().paths.items() if k.startswith("lines@")}
    # Made-up correction of line 3 (day 1) only.
    fix = spark.createDataFrame(pd.DataFrame([_line(3, "O2", 1, "C2", 5, 2.25, 90)]), schema)
    state.apply(fix, 1)
    after = {k: v for k, v in state.log.latest().paths.items() if k.startswith("lines@")}
    assert after.keys() == before.keys()
    changed = {k for k in after if after[k] != before[k]}
    assert changed == {"lines@20240102"}
    day2 = [r for r in state.table().collect() if r["order_day"] == dt.date(2024, 1, 2)][0]
    assert (day2["lines"], day2["orders"]) == (2, 2)


def test_upload_lines_wait_for_their_header(spark, scratch):
    from ledgerlens.streaming.state import UploadIngest

    schema = "upload_id bigint, file_name string, uploaded_at timestamp_ntz, line_no bigint, line string"
    when = dt.datetime(2025, 1, 2, 3, 4, 5)
    header = "region,order_id,order_date,customer_id,product_id,product_name,quantity,unit_price,segment"
    # Made-up upload whose data lines arrive one batch before its header.
    first = [(7, "made_up.csv", when, 1, 'North,O1,2024-05-06,C1,P1,"Kettle, red",2,3.50,Consumer'),
             (7, "made_up.csv", when, 2, "North,O2,2024-05-07,C1,P1,Kettle,x,3.50"),
             (7, "made_up.csv", when, 3, "   ")]
    second = [(7, "made_up.csv", when, 0, header), (7, "made_up.csv", when, 4, "South,O3,bad,C2,P2,Mug,1,2,Corporate")]
    state = UploadIngest(spark, f"{scratch}/ingest")
    state.apply(spark.createDataFrame(first, schema), 0)
    assert state.typed().count() == 0
    state.apply(spark.createDataFrame(second, schema), 1)
    rows = {r["line_no"]: r for r in state.typed().collect()}
    assert sorted(rows) == [1, 4]
    assert rows[1]["product_name"] == "Kettle, red" and rows[1]["revenue"] == 7.0
    assert rows[4]["order_date"] is None and rows[4]["region"] == "South"
    assert [(r["line_no"], r["reason"]) for r in state.quarantine().collect()] == [(2, "field count differs from header")]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_stream_results_match_sql(spark, request, which):
    from tests.oracle import assert_same

    folder = request.getfixturevalue(which)
    assert_same(J.streaming_daily_sales(spark, folder), folder, J.DAILY_SALES_SQL)
    assert_same(J.streaming_rfm_state(spark, folder), folder, J.RFM_STATE_SQL)
    assert_same(J.daily_sales_incremental(spark, folder), folder, J.DAILY_SALES_SQL)


def test_a_merge_finds_the_latest_lines_once(spark, scratch, monkeypatch):
    """Each merge sorts its lines by version a single time, whether it holds corrections or not."""
    from ledgerlens.streaming import state as ST

    folder = os.path.join(scratch, "feed")
    schema = _write_batches(spark, folder)
    calls = []
    monkeypatch.setattr(ST, "current_lines", lambda *args: calls.append(1) or current_lines(*args))
    daily = DailySales(spark, os.path.join(scratch, "state"))
    for i in range(len(FEED)):
        daily.apply(spark.read.schema(schema).parquet(os.path.join(folder, f"part-{i}.parquet")), i)
        assert len(calls) == i + 1
    assert _rows(daily.table()) == _rows(_expected_daily(_all(spark, schema)))
