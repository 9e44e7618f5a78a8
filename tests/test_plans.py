"""Loads, merges and reports that write tables: exactly-once behaviour and results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators import duckdb_sql
from shelfwise.plans import ingest, monthly_close, report, stock_merge, upsert
from shelfwise.sources.purchase_files import purchases_from_files
from shelfwise.sources.stock_files import current_stock
from shelfwise.sources.tables import load_table
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows
from tests.test_files import check_line, clean, distinct_lines, raw_lines


def scratch():
    return tempfile.mkdtemp(prefix="shelfwise-plan-")


def test_ingest_matches_line_rules_and_loads_once(spark, data_root):
    tables = os.path.join(data_root, "odd")
    files = load_table(spark, tables, "purchase_files")
    target = scratch()
    first = spark_rows(ingest.load_purchase_files(files, target))
    expected = []
    import datetime
    import re

    for (f, n), line in distinct_lines(raw_lines(tables, "purchase_files")).items():
        text = clean(line)
        if not text.strip():
            continue
        fields, reason = check_line(text)
        fields = fields or {k: None for k in ["product_id", "item_type", "price", "shop_id", "payment_type",
                                              "location", "purchased_at"]}
        date = datetime.date.fromisoformat(re.search(r"\d{4}-\d{2}-\d{2}", f).group(0))
        expected.append((f, n, fields["product_id"], fields["item_type"], fields["price"], fields["shop_id"],
                         fields["payment_type"], fields["location"], fields["purchased_at"], date,
                         reason is not None))
    from tests.helpers import normalize

    assert_same_rows(first, [normalize(r) for r in expected])
    again = spark_rows(ingest.load_purchase_files(files.unionByName(files), target))
    assert_same_rows(again, first)
    bad = spark_rows(ingest.quarantine(spark, target))
    assert len(bad) == sum(1 for r in expected if r[-1])


def test_ingest_in_two_deliveries_equals_one(spark, data_root):
    files = load_table(spark, os.path.join(data_root, "odd"), "purchase_files")
    names = sorted(r[0] for r in files.select("file_name").distinct().collect())
    early = files.filter(F.col("file_name").isin(names[: len(names) // 2]))
    target = scratch()
    ingest.load_purchase_files(early, target)
    both = spark_rows(ingest.load_purchase_files(files, target))
    assert_same_rows(both, spark_rows(purchases_from_files(files)))


def test_stock_merge_in_steps_equals_all_at_once(spark, data_root):
    files = load_table(spark, os.path.join(data_root, "odd"), "stock_files")
    names = sorted(r[0] for r in files.select("file_name").distinct().collect())
    target = scratch()
    stock_merge.apply_stock_files(files.filter(F.col("file_name").isin(names[:3])), target)
    stock_merge.apply_stock_files(files.filter(F.col("file_name").isin(names[:3])), target)
    stepped = spark_rows(stock_merge.apply_stock_files(files, target))
    assert_same_rows(stepped, spark_rows(current_stock(files)))


def test_closed_months_stay_as_booked(spark, data_root):
    """Files loaded month by month give what one load gives, and leave closed months alone."""
    p = load_table(spark, os.path.join(data_root, "sf0.001"), "purchases")
    target, at_once = scratch(), scratch()
    closed = {}
    for until in ("2000-01-01", *(str(r[0]) for r in p.select(F.last_day("file_date")).distinct().orderBy(F.last_day("file_date")).collect())):
        monthly_close.book_new_files(p.where(F.col("file_date") <= F.lit(until).cast("date")), target)
        booked = {(r["month"], r["shop_id"]): tuple(r) for r in monthly_close.monthly_revenue(spark, target).collect()}
        open_from = until[:8] + "01"
        assert closed == {key: row for key, row in booked.items() if key in closed}
        closed = {key: row for key, row in booked.items() if str(key[0]) < open_from}
    monthly_close.book_new_files(p, target)
    monthly_close.book_new_files(p, at_once)
    assert closed
    assert_same_rows(spark_rows(monthly_close.monthly_revenue(spark, target)), spark_rows(monthly_close.monthly_revenue(spark, at_once)))


def test_upsert_matches_recount(spark, data_root):
    tables = os.path.join(data_root, "odd")
    assert_same_rows(
        spark_rows(jobs.upsert_product_totals(spark, tables)),
        duckdb_rows(tables, duckdb_sql.statement("upsert_product_totals")),
    )


def test_upsert_one_date_at_a_time_is_idempotent(spark, data_root):
    p = load_table(spark, os.path.join(data_root, "sf0.001"), "purchases")
    dates = sorted(r[0] for r in p.select("file_date").distinct().collect())[:6]
    subset = p.filter(F.col("file_date").isin(dates))
    target = scratch()
    upsert.merge_one_date_at_a_time(subset.filter(F.col("file_date").isin(dates[:3])), target)
    upsert.merge_file_dates(subset.filter(F.col("file_date").isin(dates[:3])), target)
    upsert.merge_one_date_at_a_time(subset, target)
    got = spark_rows(upsert.product_totals(spark, target))
    recount = subset.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.round(F.sum(F.round(F.when(~F.isnan("price"), F.col("price")).cast("decimal(38,12)"), 6)), 2)
        .cast("double").alias("revenue"),
        F.min("file_date"),
        F.max("file_date"),
    )
    assert_same_rows(got, spark_rows(recount))


def test_command_line_report_writes_tables(spark, data_root, capsys):
    from shelfwise.__main__ import main

    out = scratch()
    main(["report", "--tables", os.path.join(data_root, "sf0.001"), "--output", out])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == set(report.ANALYSES)
    assert int(printed["top_products"]) == spark.read.parquet(os.path.join(out, "top_products")).count() == 10


def test_history_table_is_partitioned_by_file_date(spark, data_root):
    from shelfwise.sources.stock_files import write_stock_level_history

    out = os.path.join(scratch(), "history")
    write_stock_level_history(load_table(spark, os.path.join(data_root, "odd"), "stock_files"), out)
    assert any(name.startswith("file_date=") for name in os.listdir(out))
    assert spark.read.parquet(out).count() > 0


def test_ingest_ignores_data_of_a_stopped_run(spark, data_root):
    from pyspark.sql import functions as fn

    from shelfwise.sources.purchase_files import PARSED_COLUMNS, parse_lines

    files = load_table(spark, os.path.join(data_root, "odd"), "purchase_files")
    target = scratch()
    # a run that stopped after writing its rows and before committing them
    parse_lines(files).withColumn("batch_id", fn.lit("stopped")).select(*PARSED_COLUMNS, "batch_id").write.partitionBy(
        "file_date"
    ).parquet(os.path.join(target, "purchases"))
    got = spark_rows(ingest.load_purchase_files(files, target))
    assert_same_rows(got, spark_rows(purchases_from_files(files)))


def test_standardized_table_is_partitioned_by_file_date(spark, data_root):
    from shelfwise.operators.quality import write_standardized

    out = os.path.join(scratch(), "standardized")
    p = load_table(spark, os.path.join(data_root, "odd"), "purchases")
    write_standardized(p, out)
    assert any(name.startswith("file_date=") for name in os.listdir(out))
    assert spark.read.parquet(out).count() == p.count()
