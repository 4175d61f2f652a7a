"""Upload ingest against a plain-Python reading of the same rules, on the test tables."""

import datetime as dt
import math
import re

import pytest

from ledgerlens.operators import uploads as U
from ledgerlens.plans import uploads as PU

REQUIRED = U.REQUIRED_COLUMNS


def split_line(line):
    """Fields of a CSV line, or None when the quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("q", "".join(buf)))
            i = j + 1
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = line.find(",", i)
            if j < 0:
                fields.append(("u", line[i:]))
                return fields
            fields.append(("u", line[i:j]))
            i = j + 1


def value(field):
    text = field[1]
    return None if text == "" else text


def parse_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S" if len(text) > 10 else "%Y-%m-%d")
    except ValueError:
        return None


def parse_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def parse_price(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    return float(text)


def brute_force(rows):
    files = {}
    for r in rows:
        files.setdefault(r["upload_id"], []).append(r)
    check, typed, errors, held = {}, {}, {}, {}
    for uid, lines in files.items():
        head = [l for l in lines if l["line_no"] == 0]
        names = [value(f) for f in (split_line(head[0]["line"]) or [])] if head else []
        missing = sorted(c for c in REQUIRED if c not in names)
        status = "accepted" if not missing else "rejected"
        data = [l for l in lines if l["line_no"] > 0 and l["line"].strip() != ""]
        kept = quarantined = 0
        bad = {"order_date": 0, "quantity": 0, "unit_price": 0}
        for l in data:
            if status != "accepted":
                continue
            fields = split_line(l["line"])
            if fields is None or len(fields) != len(names):
                quarantined += 1
                held[(uid, l["line_no"])] = "malformed quoting" if fields is None else "field count differs from header"
                continue
            kept += 1
            get = {c: value(fields[names.index(c)]) for c in REQUIRED}
            qty, price, day = parse_int(get["quantity"]), parse_price(get["unit_price"]), parse_date(get["order_date"])
            for c, parsed in (("order_date", day), ("quantity", qty), ("unit_price", price)):
                if get[c] is not None and parsed is None:
                    bad[c] += 1
            typed[(uid, l["line_no"])] = (
                get["order_id"], day, get["customer_id"], get["product_id"], get["product_name"], qty, price,
                get["region"], get["segment"], None if qty is None or price is None else qty * price)
        check[uid] = (status, missing, len(data), kept, quarantined)
        if status == "accepted":
            errors[uid] = bad
    return check, typed, errors, held


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_uploads_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/upload_lines.parquet").collect()]
    check, typed, errors, held = brute_force(rows)
    got = {r["upload_id"]: (r["status"], list(r["missing_columns"]), r["data_lines"], r["kept_lines"],
                            r["quarantined_lines"]) for r in PU.upload_file_check(spark, folder).collect()}
    assert got == check
    lines = {(r["upload_id"], r["line_no"]): tuple(r)[2:] for r in PU.order_lines_ingest(spark, folder).collect()}
    assert lines.keys() == typed.keys()
    for k, v in typed.items():
        g = lines[k]
        assert g[:-1] == v[:-1], (k, g, v)
        assert (g[-1] is None and v[-1] is None) or math.isclose(g[-1], v[-1])
    errs = {}
    for r in PU.upload_value_errors(spark, folder).collect():
        errs.setdefault(r["upload_id"], {})[r["column_name"]] = r["bad_values"]
    assert errs == errors
    got_held = {(r["upload_id"], r["line_no"]): r["reason"] for r in PU.upload_quarantine(spark, folder).collect()}
    assert got_held == held


def test_sales_report_and_replace(spark, sf_small):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf_small}/upload_lines.parquet").collect()]
    check, typed, _, _ = brute_force(rows)
    report = {r["upload_id"]: r for r in PU.csv_sales_report(spark, sf_small).collect()}
    for uid, (status, *_rest) in check.items():
        if status != "accepted":
            assert uid not in report
            continue
        mine = [(k[1], v) for k, v in typed.items() if k[0] == uid]
        total = sum(v[-1] for _, v in mine if v[-1] is not None)
        assert math.isclose(report[uid]["total_sales"], total, rel_tol=1e-9, abs_tol=1e-9)
        with_rev = [(v[-1], -ln, v[4]) for ln, v in mine if v[-1] is not None]
        best = max(with_rev)[2] if with_rev else None
        assert report[uid]["best_product"] == best
    accepted = [r for r in rows if r["line_no"] == 0 and check[r["upload_id"]][0] == "accepted"]
    last = max(accepted, key=lambda r: (r["uploaded_at"], r["upload_id"]))
    active = PU.dataset_replace(spark, sf_small).collect()
    assert [(a["upload_id"], a["row_count"]) for a in active] == [(last["upload_id"], check[last["upload_id"]][3])]


def test_split_fields_examples(spark):
    # Made-up CSV lines covering quoting edge cases.
    lines = ['a,"b, ""c""",,d', '"x"y,z', 'plain', '"unterminated,1', 'a,b,', '"",x']
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    fields, ok = U.split_fields(df["line"])
    from pyspark.sql import functions as F

    got = [(r["ok"], [None if f is None else f for f in r["f"]]) for r in
           df.select(ok.alias("ok"), F.transform(fields, U.unquote).alias("f")).collect()]
    assert got[0] == (True, ["a", 'b, "c"', None, "d"])
    assert got[1][0] is False
    assert got[2] == (True, ["plain"])
    assert got[3][0] is False
    assert got[4] == (True, ["a", "b", None])
    assert got[5] == (True, [None, "x"])


CASES = [
    (PU.order_lines_ingest, PU.ORDER_LINES_INGEST_SQL),
    (PU.upload_file_check, PU.UPLOAD_FILE_CHECK_SQL),
    (PU.upload_quarantine, PU.UPLOAD_QUARANTINE_SQL),
    (PU.upload_value_errors, PU.UPLOAD_VALUE_ERRORS_SQL),
    (PU.csv_sales_report, PU.CSV_SALES_REPORT_SQL),
    (PU.dataset_replace, PU.DATASET_REPLACE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    from tests.oracle import assert_same

    folder = request.getfixturevalue(which)
    assert_same(query(spark, folder), folder, sql)
