"""Physical plans keep the properties the analyses rely on at scale."""

import os

from shelfwise import jobs
from shelfwise.operators import quality
from shelfwise.sources.tables import PURCHASE_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    text = plan(jobs.top_area_for_paypal(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(payment_type), EqualTo(payment_type,paypal)]" in text
    # nested-field pruning: only location.lon is read, not lat
    assert "ReadSchema: struct<payment_type:string,location:struct<lon:double>>" in text


def test_top_k_without_full_sort_and_partial_aggregation(spark, data_root):
    text = plan(jobs.top_products(spark, os.path.join(data_root, "sf0.01")))
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text
    assert "ReadSchema: struct<product_id:bigint>" in text


def test_per_group_top_n_is_cut_before_the_window_shuffle(spark, data_root):
    for name in ["top_products_per_area", "top_products_per_item_type", "top_products_per_shop", "weekly_top_products"]:
        df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
        assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString(), name


def test_purchases_are_counted_before_meeting_stock(spark, data_root):
    text = plan(jobs.insufficient_stock(spark, os.path.join(data_root, "sf0.01")))
    join_at = text.index("Join")
    assert "partial_count" in text[join_at:]


def test_whole_table_figures_are_scalar_subqueries_not_cross_joins(spark, data_root):
    for name in ["item_type_share", "products_above_average_price", "product_sales_ranking"]:
        text = plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_repeated_rows_are_dealt_evenly_before_they_are_counted(spark):
    # Made-up purchases; zero equals minus zero and NaN equals NaN, wherever the copies are read.
    rows = [(1, "hats", price, 2, None, (zero, 1.0), None, None) for price in (float("nan"), 0.0, 3.5) for zero in (0.0, -0.0)]
    found = quality.duplicate_purchase_rows(spark.createDataFrame(rows, PURCHASE_SCHEMA).repartition(6))
    text = plan(found)
    assert text.index("partial_count") < text.index("REBALANCE_PARTITIONS_BY_COL")
    assert sorted(r["copies"] for r in found.collect()) == [2, 2, 2]


def test_quality_report_deals_rows_evenly_before_it_counts_them(spark):
    report = quality.purchase_quality_report(spark.createDataFrame([(1, "hats", 0.0, 2, None, None, None, None)] * 3, PURCHASE_SCHEMA))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan(report)
    assert {r["check_name"]: r["bad_rows"] for r in report.collect()}["repeated_row"] == 2
