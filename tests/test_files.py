"""Raw purchase and stock file jobs against plain-Python statements of the same rules."""

import datetime
import json
import os
import re

import duckdb
import pytest

from shelfwise import jobs
from tests.helpers import assert_same_rows, normalize, spark_rows

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)$")


def raw_lines(tables, name):
    path = os.path.join(tables, f"{name}.parquet")
    return duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{path}')").fetchall()


def distinct_lines(rows):
    return {(f, n): line for f, n, line in rows}


def clean(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    return line


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_instant(v):
    if not isinstance(v, str) or not ISO.match(v):
        return None
    try:
        return datetime.datetime.fromisoformat(v.replace("z", "Z"))
    except ValueError:
        return None


def check_line(text):
    """(fields, reason) for one cleaned, non-blank line, as the loading rules state."""
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return None, "not_object"
    bad = False
    out = {}
    for key, test in [("product_id", is_int), ("shop_id", is_int), ("price", is_num),
                      ("item_type", lambda v: isinstance(v, str)),
                      ("payment_type", lambda v: isinstance(v, str))]:
        v = obj.get(key)
        ok = v is not None and test(v)
        bad |= v is not None and not ok
        out[key] = (float(v) if key == "price" else v) if ok else None
    ts = obj.get("purchased_at")
    out["purchased_at"] = parse_instant(ts)
    bad |= ts is not None and out["purchased_at"] is None
    loc = obj.get("location")
    if isinstance(loc, dict):
        vals = {}
        for k in ("lat", "lon"):
            x = loc.get(k)
            vals[k] = float(x) if x is not None and is_num(x) else None
            bad |= x is not None and not is_num(x)
        out["location"] = (vals["lat"], vals["lon"])
    else:
        out["location"] = None
        bad |= loc is not None
    return out, ("bad_field" if bad else None)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_purchase_quarantine(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    expected = []
    for (f, n), line in distinct_lines(raw_lines(tables, "purchase_files")).items():
        text = clean(line)
        if not text.strip():
            continue
        _, reason = check_line(text)
        if reason:
            expected.append(normalize((f, n, line, reason)))
    assert_same_rows(spark_rows(jobs.quarantine_purchase_lines(spark, tables)), expected)


@pytest.mark.parametrize("sf", ["odd"])
def test_purchase_reconciliation(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    rows = raw_lines(tables, "purchase_files")
    per = {}
    for f, n, line in rows:
        per.setdefault(f, {"deliveries": 0})
        per[f]["deliveries"] += n == 1
    lines = distinct_lines(rows)
    expected = []
    for f in per:
        mine = [(n, line) for (g, n), line in lines.items() if g == f]
        blank = sum(1 for _, line in mine if not clean(line).strip())
        corrupt = sum(1 for _, line in mine if clean(line).strip() and check_line(clean(line))[1])
        date = datetime.date.fromisoformat(re.search(r"\d{4}-\d{2}-\d{2}", f).group(0))
        expected.append((f, date, per[f]["deliveries"], len(mine), blank, len(mine) - blank, corrupt))
    assert_same_rows(spark_rows(jobs.purchase_file_reconciliation(spark, tables)), expected)


def stock_valid(text):
    if text.count(",") != 1:
        return None
    a, b = (x.strip(" \t") for x in text.split(","))
    if not (re.fullmatch(r"[0-9]+", a) and re.fullmatch(r"[0-9]+", b)):
        return None
    if int(a) >= 2**63 or int(b) >= 2**31:
        return None
    return int(a), int(b)


def stock_lines(tables):
    out = []
    for (f, n), line in distinct_lines(raw_lines(tables, "stock_files")).items():
        if n == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        date = datetime.date.fromisoformat(re.search(r"\d{4}-\d{2}-\d{2}", f).group(0))
        out.append((f, n, line, text, date, not text.strip(), stock_valid(text)))
    return out


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_stock_merge_and_quarantine(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    lines = stock_lines(tables)
    best = {}
    for f, n, _, _, date, blank, parsed in lines:
        if parsed:
            pid, qty = parsed
            key = (date, f, n)
            if pid not in best or key > best[pid][0]:
                best[pid] = (key, qty)
    expected = [(pid, qty, key[0]) for pid, (key, qty) in best.items()]
    assert_same_rows(spark_rows(jobs.merge_stock_files(spark, tables)), expected)
    rejected = [(f, n, line) for f, n, line, _, _, blank, parsed in lines if not blank and not parsed]
    assert_same_rows(spark_rows(jobs.quarantine_stock_lines(spark, tables)), rejected)


@pytest.mark.parametrize("sf", ["odd"])
def test_stock_history(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    daily = {}
    for f, n, _, _, date, _, parsed in stock_lines(tables):
        if parsed:
            pid, qty = parsed
            k = (pid, date)
            if k not in daily or (f, n) > daily[k][0]:
                daily[k] = ((f, n), qty)
    expected = []
    for (pid, date), (_, qty) in daily.items():
        earlier = [d for (p, d) in daily if p == pid and d < date]
        prev = daily[(pid, max(earlier))][1] if earlier else None
        expected.append((pid, date, qty, prev, None if prev is None else qty - prev))
    assert_same_rows(spark_rows(jobs.stock_level_history(spark, tables)), expected)


def test_purchase_schema_inference_finds_kinds(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = dict(spark_rows(jobs.purchase_schema_inference(spark, tables)))
    # product_id, price and shop_id arrive as strings on some lines, location as text
    assert got["product_id"] == "string"
    assert got["location"] == "string"
    assert "location.lon" not in got
    assert got["purchased_at"] == "string"
    assert got["tags"] == "array"


def test_stock_schema_inference(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = spark_rows(jobs.stock_schema_inference(spark, tables))
    assert sorted(got) == [("product_id", 1, "string"), ("quantity", 2, "string")]
