"""Physical plans: no row-at-a-time Python, no single-task window over raw lines, filters and
projections pushed into the Parquet scan."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import sales as S
from ledgerlens.operators import uploads as U
from ledgerlens.operators.lines import current_sales
from ledgerlens.plans import dashboard as D
from ledgerlens.plans import scoring as SC
from ledgerlens.plans import uploads as PU


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def unpartitioned_windows(text: str) -> list[str]:
    """Window nodes without a partition spec over an input that no limit bounds."""
    bounded = "TakeOrderedAndProject" in text or "GlobalLimit" in text
    found = []
    for node in text.split("\n("):
        if node.split("\n", 1)[0].split(") ", 1)[-1].strip() == "Window":
            args = node.split("Arguments: ", 1)[1].split("\n", 1)[0]
            # Arguments list [window expressions], [partition keys], [ordering]; without
            # partition keys there are only two top-level lists.
            depth, groups = 0, 0
            for ch in args:
                if ch == "[":
                    groups += depth == 0
                    depth += 1
                elif ch == "]":
                    depth -= 1
            if groups < 3 and not bounded:
                found.append(args)
    return found


def test_window_check_catches_a_global_window(spark, sf_small):
    from pyspark.sql import Window

    lines = spark.read.parquet(f"{sf_small}/order_lines.parquet")
    bad = lines.withColumn("n", F.row_number().over(Window.orderBy("line_id")))
    assert unpartitioned_windows(plan_text(bad))


QUERIES = [
    D.sales_kpis, D.top_products_view, D.top_products_by_region, D.top_products_by_filter,
    D.customer_segmentation_view, D.rfm_view, D.rfm_by_filter,
    D.rfm_by_region, D.category_monthly_sales, D.product_sales, D.monthly_sales, D.enrich_with_catalog,
    D.filter_sales, SC.score_metrics, SC.classification_report, SC.confusion_matrix,
    PU.upload_file_check, PU.upload_value_errors, PU.csv_sales_report,
]


def test_hot_customer_is_combined_before_the_shuffle(spark, sf_small):
    """RFM aggregates partially per task, so a customer with a large share of lines is never moved whole."""
    feed = spark.read.parquet(f"{sf_small}/order_lines.parquet")
    lines = current_sales(feed, ["order_id", "order_date", "customer_id", "segment"])
    text = plan_text(S.customer_orders(lines))
    assert "partial_count(distinct order_id" in text and "partial_mode(segment" in text
    # Steps are described in the order in which they run.
    assert text.index("partial_max(order_date") < text.index("hashpartitioning(customer_id")


def test_rfm_reads_the_feed_once(spark, sf_small):
    """The anchor and the customers both come from the written per-customer table, not from the feed."""
    text = plan_text(D.rfm_by_filter(spark, sf_small))
    assert "order_lines.parquet" not in text
    assert "rfm-customer-orders" in text


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_single_partition(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in text
    assert unpartitioned_windows(text) == []


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    text = plan_text(D.filter_sales(spark, sf_small))
    scan = text[text.index("Scan parquet"):]
    assert "ReadSchema: struct<line_id:bigint,order_id:string,order_date:timestamp_ntz" in scan
    assert "customer_name" not in scan.split("ReadSchema:")[1].split("\n")[0]
    pushed = scan.split("PushedFilters:")[1].split("\n")[0]
    assert "GreaterThanOrEqual(order_date" in pushed and "EqualTo(region,North)" in pushed and "In(product_id" in pushed
    kpis = plan_text(D.sales_kpis(spark, sf_small))
    read = kpis.split("ReadSchema:")[1].split("\n")[0]
    assert "product_name" not in read and "customer_name" not in read
    headers = plan_text(U.headers(spark.read.parquet(f"{sf_small}/upload_lines.parquet")))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,0)" in headers
    assert plan_text(PU.upload_file_check(spark, sf_small)).count("upload_lines.parquet") == 1  # lines are parsed once


def test_current_lines_drop_repeats_before_the_shuffle(spark, sf_small):
    from ledgerlens.operators.lines import current_lines

    text = plan_text(current_lines(spark.read.parquet(f"{sf_small}/order_lines.parquet")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_views_share_the_table_of_current_lines(spark, scratch):
    """Views read the stored table, which follows the feed's files."""
    rows = [(1, "O1", 2.0, "2024-01-01"), (1, "O1", 3.0, "2024-01-02"), (2, "O2", 5.0, "2024-01-01")]  # made up; line 1 is corrected
    columns = ["quantity", "order_date", "customer_id", "customer_name", "product_id", "product_name", "region", "segment"]
    kinds = dict(zip(columns, ["bigint", "timestamp_ntz", *["string"] * 6]))
    feed = spark.createDataFrame(rows, "line_id long, order_id string, unit_price double, at string").select(
        "line_id", "order_id", "unit_price", *[F.lit("1" if c == "quantity" else None).cast(k).alias(c) for c, k in kinds.items()],
        F.to_timestamp_ntz("at").alias("ingested_at"))
    path = f"{scratch}/order_lines.parquet"
    feed.limit(2).write.parquet(path)
    assert D.sales_kpis(spark, scratch).first()["total_revenue"] == 3.0
    tables = len(spark.catalog.listTables())
    text = plan_text(D.monthly_sales(spark, scratch))
    assert "current-lines" in text and "line_id" not in text.split("ReadSchema")[1] and len(spark.catalog.listTables()) == tables
    feed.where("line_id = 2").write.mode("append").parquet(path)
    assert D.sales_kpis(spark, scratch).first()["total_revenue"] == 8.0


def test_customers_by_choice_are_summed_before_lines_are_repeated(spark):
    """Same figures as repeating every line per choice, but only sums per customer are repeated."""
    # Made-up lines: orders over several regions and segments, missing values, and a region that is called ALL.
    regions, segments = ["North", "South", "ALL", None], ["Consumer", "Corporate", None]
    rows = [(f"C{i % 3}" if i % 7 else None, f"O{i % 11}" if i % 5 else None, regions[i % 4], segments[i * i % 3], float(i) if i % 6 else None, i)
            for i in range(80)]
    lines = spark.createDataFrame(rows, "customer_id string, order_id string, region string, segment string, revenue double, day int")
    lines = lines.withColumn("order_date", F.expr("date_add(DATE'2024-01-01', nullif(day, 79))")).drop("day")
    for choices in ({"region": "region_choice"}, {"region": "region_choice", "segment": "segment_choice"}):
        repeated = lines
        for column, choice in choices.items():
            repeated = S.with_choices(repeated, column, choice)
        found = S.customer_orders_by_choice(lines, choices)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, S.customer_orders(repeated, list(choices.values())).collect()))
        text = plan_text(found)
        assert text.index("hashpartitioning(customer_id") < text.index(") Generate")


def test_buckets_of_current_lines_fit_into_memory(spark, sf_small, monkeypatch):
    from ledgerlens.sources import current

    monkeypatch.setattr(current, "_state_of", lambda *_: (200 << 20, "of_a_made_up_size"))
    current.current_table(spark, sf_small)
    described = spark.sql("DESCRIBE EXTENDED current_order_lines_of_a_made_up_size").where("col_name = 'Num Buckets'")
    assert int(described.first()["data_type"]) == 25


def test_marks_of_all_levels_need_one_sort(spark):
    """Every sort of a task holds all its rows in memory, so marks make do with one."""
    # Made-up rows: customers with several values per column, one without an id, and missing values.
    rows = [(f"C{i % 4}" if i % 4 else None, "abc"[i % 3] if i % 5 else None, "xyz"[i * i % 3]) for i in range(40)]
    leaves = spark.createDataFrame(rows, "customer string, a string, b string").distinct()
    for levels in ({"n": [], "n_a": ["a"], "n_ab": ["a", "b"]}, {"n": [], "n_a": ["a"], "n_b": ["b"], "n_ab": ["a", "b"]}):
        marked = S.counted_once(leaves, ["customer"], levels)
        assert plan_text(marked).count(") Sort\n") == 1
        for name, columns in levels.items():
            found, counted = marked.groupBy(*columns).agg(F.sum(name)), leaves.groupBy(*columns).agg(F.count_distinct("customer"))
            assert set(map(tuple, found.collect())) == set(map(tuple, counted.collect()))
