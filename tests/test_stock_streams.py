"""Stock streams give one result however rows arrive, also after a restart and for a batch that runs twice."""

import datetime
import os
import time

import pytest

from shelfwise.sources.tables import PURCHASE_SCHEMA
from shelfwise.streaming.files import LINE_SCHEMA
from shelfwise.streaming.stock import stock_alerts, stream_available_stock, stream_stock_alerts_late_rows

DAY = {n: datetime.date(2026, 3, n) for n in range(1, 20)}
# Made-up purchases: (product, purchase day) by file day; product 5 is never stocked, and some rows come late.
SALES = {
    2: [(1, 1), (1, 1), (2, 2), (5, 2)],
    4: [(1, 3), (1, 4), (2, 4), (None, 4), (3, 4)],
    9: [(1, 1), (2, 2), (2, 9), (3, 8), (1, None), (1, 9)],
}
ORDERS = [[2, 4, 9], [9, 2, 4], [4, 9, 2]]


def _purchases(spark, landing, day):
    at = lambda n: n and datetime.datetime(2026, 3, n, 23, 59)
    rows = [(p, "hats", 2.5, 1, "card", None, at(n), DAY[day]) for p, n in SALES[day]]
    spark.createDataFrame(rows, PURCHASE_SCHEMA).coalesce(1).write.parquet(f"{landing}/day={day}")
    time.sleep(0.05)


@pytest.mark.parametrize("order", ORDERS)
def test_alerts_are_corrected_by_late_rows(spark, tmp_path, order):
    landing, checkpoint, output = (str(tmp_path / name) for name in ("landing", "checkpoint", "output"))
    stock = spark.createDataFrame([(1, 2), (1, 2), (1, 4), (2, 3), (3, -1), (3, None), (2, 9)], "product_id long, quantity int")
    run = lambda: stream_stock_alerts_late_rows(spark, landing, stock, checkpoint, output)
    seen = []
    for day in order:  # the stream stops and starts again between the files
        _purchases(spark, landing, day)
        seen.append({tuple(r) for r in run().collect()})
    assert sorted(map(tuple, run().collect())) == [
        (1, 2, DAY[1], 3), (1, 2, DAY[1], 3), (1, 4, DAY[4], 5), (2, 3, DAY[9], 4), (3, -1, DAY[4], 1),
    ]
    if order == ORDERS[0]:
        assert seen[0] == set() and (1, 2, DAY[3], 3) in seen[1]
        changed = spark.read.parquet(os.path.join(output, "changes", "epoch=2")).collect()
        assert {tuple(r) for r in changed} == {(1, 2, DAY[1], 3), (1, 4, DAY[4], 5), (2, 3, DAY[9], 4)}


def test_late_alerts_keep_stock_off_the_driver(spark):
    daily = spark.createDataFrame([(1, DAY[1], 3)], "product_id long, day date, units long")
    found = stock_alerts(daily, spark.createDataFrame([(1, 2)], "product_id long, quantity int"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(1, 2, DAY[1], 3)]


@pytest.mark.parametrize("order", ORDERS)
def test_available_stock_does_not_depend_on_arrival(spark, tmp_path, order):
    names = ("purchases", "lines", "checkpoint", "output")
    sales, lines, checkpoint, output = (str(tmp_path / name) for name in names)
    files = {2: ["1,10", "2,7", "3,x"], 4: ["1,8", "1,6", " 4 , 3 "], 9: ["2,1"]}
    for sale_day, stock_day in zip(order, reversed(order)):
        _purchases(spark, sales, sale_day)
        name = f"stock_2026-03-{stock_day:02}_feed001.csv"
        rows = [(name, k, line) for k, line in enumerate(["product_id,quantity", *files[stock_day]], 1)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{lines}/{name}")
        found = stream_available_stock(spark, sales, lines, checkpoint, output)
    assert sorted(map(tuple, found.collect())) == [(1, 6, DAY[4], 1, 5), (2, 1, DAY[9], 0, 1), (4, 3, DAY[4], 0, 3)]
