"""JSON Lines and CSV readers on small files written by the test."""

import os
import tempfile

from shelfwise.operators import retail
from shelfwise.sources.tables import PURCHASE_COLUMNS, read_purchases_json, read_stock_csv


def write(text: str, name: str, newline: str = "\n") -> str:
    folder = tempfile.mkdtemp(prefix="shelfwise-reader-")
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


# Made-up purchase lines for the test, including an extra field, nesting and a malformed line.
LINES = "\n".join(
    [
        '{"product_id": 1, "item_type": "shoe", "price": 10.0, "shop_id": 1, "payment_type": "paypal", '
        '"location": {"lat": 40.4, "lon": -3.7}, "purchased_at": "2026-03-01T10:00:00Z", "currency": "EUR"}',
        '{"location": {"lon": 120.5}, "product_id": 2, "price": 5, "shop_id": 2}',
        '{"product_id": 3, "item_type": "hat", "price": 2.5,',
    ]
)


def test_declared_schema_drops_extra_fields_and_keeps_malformed_lines(spark):
    df = read_purchases_json(spark, write(LINES, "purchases.json"))
    assert df.columns == PURCHASE_COLUMNS
    rows = df.orderBy("product_id").collect()
    assert len(rows) == 3
    assert rows[0]["product_id"] is None
    assert rows[1]["location"]["lon"] == -3.7 and rows[1]["payment_type"] == "paypal"
    assert rows[2]["location"]["lat"] is None and rows[2]["price"] == 5.0
    assert retail.top_products(df).count() == 3


def test_inference_keeps_unknown_fields(spark):
    df = read_purchases_json(spark, write(LINES, "purchases.json"), infer=True)
    assert "currency" in df.columns
    assert df.count() == 3


def test_stock_csv_with_crlf_and_no_final_line_end(spark):
    text = "product_id,quantity\r\n1,34\r\n2,\r\n3,22"
    df = read_stock_csv(spark, write(text, "stocks.csv"))
    assert sorted(tuple(r) for r in df.collect()) == [(1, 34), (2, None), (3, 22)]
    inferred = read_stock_csv(spark, write(text, "stocks.csv"), infer=True)
    assert dict(inferred.dtypes)["quantity"] == "int"
