"""Exact results on small hand-built tables with NULLs, NaN, band edges, ties and duplicate stock rows."""

import datetime
import math

import pytest

from shelfwise.operators import breakdowns, retail, retail_sql
from shelfwise.sources.tables import PURCHASE_SCHEMA, STOCK_SCHEMA

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)
D0 = datetime.date(2026, 3, 2)

# Made-up purchases for the test: (product_id, item_type, price, shop_id, payment_type, lon)
EDGE_ROWS = [
    (1, "shoe", 10.0, 1, "paypal", -180.0),
    (1, "shoe", 10.0, 1, "paypal", -108.0),
    (1, "shoe", 10.0, 1, "card", -36.0),
    (2, "shoe", 60.0, 1, "PayPal", -36.0),
    (2, "shoe", 60.0, 1, "PayPal", 35.99999999999999),
    (3, "shoe", 30.0, 2, "cash", 36.0),
    (4, "shoe", 5.0, 3, "paypal", 108.0),
    (5, "hat", 65.0, 2, "paypal", 180.0),
    (5, "hat", 75.0, 2, "card", 107.9),
    (6, "hat", 2.0, 3, "cash", 180.1),
    (7, None, 3.0, 3, None, None),
    (8, "hat", None, 3, "card", -108.1),
]
EDGE_STOCK = [(1, 2), (2, 2), (3, None), (4, 0), (5, 1), (5, 9), (9, 0)]


def purchases(spark, rows):
    data = [
        (pid, it, price, shop, pay, None if lon is None else (0.0, lon), T0, D0)
        for pid, it, price, shop, pay, lon in rows
    ]
    return spark.createDataFrame(data, PURCHASE_SCHEMA)


@pytest.fixture(scope="module")
def p(spark):
    return purchases(spark, EDGE_ROWS)


@pytest.fixture(scope="module")
def s(spark):
    return spark.createDataFrame(EDGE_STOCK, STOCK_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_products_ties_and_short_result(p):
    assert rows(retail.top_products(p)) == [(1, 3), (2, 2), (5, 2), (3, 1), (4, 1), (6, 1), (7, 1), (8, 1)]


def test_item_type_share_null_group(p):
    assert rows(retail.item_type_share(p)) == [("shoe", 58.33), ("hat", 33.33), (None, 8.33)]


def test_top_products_per_item_type_tie_for_third(p):
    got = sorted(rows(retail.top_products_per_item_type(p)), key=lambda r: (str(r[1]), r[3]))
    assert got == [(7, None, 1, 1), (5, "hat", 2, 1), (6, "hat", 1, 2), (8, "hat", 1, 3),
                   (1, "shoe", 3, 1), (2, "shoe", 2, 2), (3, "shoe", 1, 3)]


def test_above_average_excludes_equal_and_collapses_duplicates(p):
    assert rows(retail.products_above_average_price(p)) == [
        (2, "shoe", 60.0, 30.0), (5, "hat", 65.0, 30.0), (5, "hat", 75.0, 30.0)]
    assert rows(retail.count_products_above_average_price(p)) == [(3,)]


def test_shops_units_versus_revenue(p):
    assert rows(retail.top_shop_by_units(p)) == [(1, 5)]
    assert rows(retail.top_shop_by_revenue(p)) == [(2, 170.0)]


def test_area_edges_and_unusable_longitudes(p):
    got = [r[-1] for r in rows(retail.with_area(p))]
    assert got == ["Area1", "Area2", "Area3", "Area3", "Area3", "Area4", "Area5", "Area5", "Area4",
                   "Area6", "Area6", "Area1"]
    assert [r[-1] for r in rows(retail.with_area_udf(p))] == got
    assert [r[-1] for r in rows(retail_sql.with_area_sql(p))] == got


def test_paypal_is_case_sensitive(p):
    assert rows(retail.top_area_for_payment(p)) == [("Area5", 2)]


def test_top_products_per_area(p):
    assert rows(retail.top_products_per_area(p)) == [
        ("Area1", 1, 1, 1), ("Area1", 8, 1, 2), ("Area2", 1, 1, 1), ("Area3", 2, 2, 1), ("Area3", 1, 1, 2),
        ("Area4", 3, 1, 1), ("Area4", 5, 1, 2), ("Area5", 4, 1, 1), ("Area5", 5, 1, 2), ("Area6", 6, 1, 1),
        ("Area6", 7, 1, 2)]


def test_area6_can_have_lowest_revenue(p):
    assert rows(retail.lowest_revenue_area(p)) == [("Area6", 5.0)]


def test_insufficient_stock_row_by_row(p, s):
    assert sorted(rows(retail.insufficient_stock(p, s))) == [(1, 2, 3), (4, 0, 1), (5, 1, 2)]
    assert sorted(rows(retail_sql.insufficient_stock_sql(p, s))) == [(1, 2, 3), (4, 0, 1), (5, 1, 2)]


def test_empty_input_gives_empty_results_with_schema(spark, s):
    empty = purchases(spark, [])
    for f in [retail.top_products, retail.item_type_share, retail.top_products_per_item_type,
              retail.products_above_average_price, retail.top_shop_by_units, retail.top_shop_by_revenue,
              retail.top_area_for_payment, retail.top_products_per_area, retail.lowest_revenue_area]:
        df = f(empty)
        assert df.collect() == [] and len(df.columns) >= 2
    assert retail.insufficient_stock(empty, s).collect() == []
    assert rows(retail.count_products_above_average_price(empty)) == [(0,)]


def test_percentage_is_exact_half_up(spark):
    made_up = [(i, "a" if i < 23 else "b", 1.0, 1, "card", 0.0) for i in range(160)]
    got = dict(rows(retail.item_type_share(purchases(spark, made_up))))
    assert got["a"] == 14.38


def test_mean_rounds_half_up_and_equal_prices_give_nothing(spark):
    two = purchases(spark, [(1, "x", 0.10, 1, "card", 0.0), (2, "x", 0.15, 1, "card", 0.0)])
    assert rows(retail.products_above_average_price(two)) == [(2, "x", 0.15, 0.13)]
    same = purchases(spark, [(i, "x", 0.10, 1, "card", 0.0) for i in range(10)])
    assert rows(retail.products_above_average_price(same)) == []


def test_revenue_ties_after_rounding_go_to_smaller_shop(spark):
    two = purchases(spark, [(1, "x", 10.004, 2, "card", 0.0), (1, "x", 10.001, 1, "card", 0.0)])
    assert rows(retail.top_shop_by_revenue(two)) == [(1, 10.0)]


def test_nan_price_and_lon(spark):
    odd = purchases(spark, [(1, "x", math.nan, 1, "card", math.nan), (2, "x", 4.0, 1, "card", -180.1)])
    assert [r[-1] for r in rows(retail.with_area(odd))] == ["Area6", "Area6"]
    assert rows(retail.top_shop_by_revenue(odd)) == [(1, 4.0)]


def test_all_null_prices_rank_last(spark):
    made_up = purchases(spark, [(1, "x", None, 1, "card", 0.0), (2, "x", 7.5, 1, "card", 100.0)])
    assert rows(retail.lowest_revenue_area(made_up)) == [("Area4", 7.5)]


def test_same_result_whatever_the_partitioning(p):
    for n in (1, 7):
        q = p.repartition(n)
        assert rows(retail.top_products(q)) == rows(retail.top_products(p))
        assert sorted(rows(breakdowns.product_sales_ranking(q))) == sorted(rows(breakdowns.product_sales_ranking(p)))
        assert rows(retail.lowest_revenue_area(q)) == rows(retail.lowest_revenue_area(p))


def test_building_core_analyses_starts_no_job(spark, p, s):
    sc = spark.sparkContext
    sc.setJobGroup("build-only", "building plans")
    for f in [retail.top_products, retail.item_type_share, retail.top_products_per_item_type,
              retail.products_above_average_price, retail.top_shop_by_units, retail.top_shop_by_revenue,
              retail.with_area, retail.top_area_for_payment, retail.top_products_per_area,
              retail.lowest_revenue_area]:
        f(p)
    retail.insufficient_stock(p, s)
    assert list(sc.statusTracker().getJobIdsForGroup("build-only")) == []
    sc.setJobGroup("other", "other")


def test_only_the_udf_form_has_a_python_stage(p):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "ArrowEvalPython" in plan(retail.with_area_udf(p))
    assert "Python" not in plan(retail.with_area(p))


def test_registered_views_answer_ad_hoc_sql(spark, p, s):
    retail_sql.register_views(p, s)
    got = spark.sql(
        "SELECT area, count(*) AS n FROM purchases_with_area WHERE payment_type = 'paypal' "
        "GROUP BY area ORDER BY n DESC, area LIMIT 1"
    ).collect()
    assert [tuple(r) for r in got] == [("Area5", 2)]
    assert spark.sql("SELECT count(*) FROM stock").first()[0] == 7
