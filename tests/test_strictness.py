"""Prices are rounded once, lines must be one JSON object, and loads lose no part of a file."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from shelfwise.functions import unit_price
from shelfwise.operators.retail_sql import UNIT_PRICE_SQL
from shelfwise.operators.sketches import sample_purchases
from shelfwise.plans import ingest, stock_merge
from shelfwise.sources.purchase_files import parse_lines, purchase_schema_inference

LINES = "file_name string, line_no long, line string"
NAME = "purchases_2026-03-02_feed001.json"


def test_prices_are_rounded_once_and_never_dropped(spark):
    p = spark.createDataFrame([(1.0000004999999998,), (1e23,), (float("nan"),), (None,)], "price double")
    for price in (unit_price(), F.expr(UNIT_PRICE_SQL)):
        got = [None if r[0] is None else float(r[0]) for r in p.select(price).collect()]
        assert got == [1.0, 1e23, None, None]


def test_a_line_must_be_exactly_one_object(spark):
    # made-up lines, most of them deliberately malformed
    lines = [
        '{"product_id":1}',
        '{"product_id":1} trailing',
        '{"product_id":1}{"product_id":2}',
        '{"product_id":1}, "w": 2',
        '{"product_id":1}}',
        '{"product_id":1},{"product_id":2}',
        '{"product_id":1,"purchased_at":"2026-03-01T10:00:00Z\\n"}',
        '{"product_id":1,"product_id":2}',
    ]
    files = spark.createDataFrame([(NAME, k, line) for k, line in enumerate(lines)], LINES)
    got = {r["line_no"]: r["reason"] for r in parse_lines(files).collect()}
    assert got == {0: None, **dict.fromkeys(range(1, 6), "not_object"), 6: "bad_field", 7: None}
    assert {tuple(r) for r in purchase_schema_inference(files).collect()} == {("product_id", "bigint"), ("purchased_at", "string")}


def test_a_file_in_two_parts_loads_every_line_once(spark):
    files = spark.createDataFrame([(NAME, k, json.dumps({"product_id": k})) for k in range(10)], LINES)
    target = os.path.join(tempfile.mkdtemp(), "table")
    assert ingest.load_purchase_files(files.where("line_no < 5"), target).count() == 5
    assert ingest.load_purchase_files(files.where("line_no >= 5"), target).count() == 10
    assert ingest.load_purchase_files(files, target).count() == 10


def test_a_stock_file_in_two_parts_applies_every_line(spark):
    name = "stock_2026-05-31_feed001.csv"
    rows = [(name, k, line) for k, line in enumerate(["product_id,quantity", "1,5", "2,x", "3,7", "1,6", "4,n/a"], 1)]
    files = spark.createDataFrame(rows, LINES)
    target = os.path.join(tempfile.mkdtemp(), "stock")
    for part in ("line_no < 4", "line_no >= 4", "true"):
        levels = stock_merge.apply_stock_files(files.where(part), target)
    assert {(r.product_id, r.quantity) for r in levels.collect()} == {(1, 6), (3, 7)}
    assert sorted(r.line_no for r in stock_merge.quarantine(spark, target).collect()) == [3, 6]


def test_a_sample_differs_between_folders(spark):
    path = os.path.join(tempfile.mkdtemp(), "days")
    for day in range(4):  # equal file names in each folder, as a copied table may have
        spark.range(2000).coalesce(1).write.parquet(f"{path}/day={day}")
        folder = os.path.join(path, f"day={day}")
        part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        os.rename(os.path.join(folder, part), os.path.join(folder, "rows.parquet"))
    kept = sample_purchases(spark.read.parquet(path), fraction=0.1).collect()
    places = [{r.id for r in kept if r.day == day} for day in range(4)]
    assert all(places) and len(set(map(frozenset, places))) == 4


def test_fields_are_found_at_any_depth(spark):
    deep = 1
    for _ in range(40):
        deep = {"a": deep}
    files = spark.createDataFrame([(NAME, 1, json.dumps(deep))], LINES)
    assert purchase_schema_inference(files).count() == 40


def test_a_dotted_field_name_is_not_a_nested_field(spark):
    lines = [json.dumps({"a.b": 1, "a": "text"}), json.dumps({"c": {"d": 1.5}})]
    files = spark.createDataFrame(
        [("purchases_2026-03-01_feed001.json", n + 1, line) for n, line in enumerate(lines)],
        "file_name string, line_no long, line string",
    )
    found = {tuple(r) for r in purchase_schema_inference(files).collect()}
    assert found == {("a.b", "bigint"), ("a", "string"), ("c", "struct"), ("c.d", "double")}
