"""Approximate, sampled and model-based jobs, checked against exact figures and their stated bounds."""

import math
import os
from collections import Counter

import duckdb
import pytest

from shelfwise import jobs
from shelfwise.operators import duckdb_sql
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows


def duck(tables, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW purchases AS SELECT * FROM read_parquet('{tables}/purchases.parquet')")
    return con.sql(sql.replace("{area}", duckdb_sql.FRAGMENTS["area"]).replace(
        "{price6}", duckdb_sql.FRAGMENTS["price6"])).fetchall()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    exact = dict((a, (u, d)) for a, u, d in duck(
        tables, "SELECT {area}, count(*), count(DISTINCT product_id) FROM purchases GROUP BY 1"))
    got = spark_rows(jobs.approx_distinct_products_per_area(spark, tables))
    assert {a for a, _, _ in got} == set(exact)
    for area, units, est in got:
        u, d = exact[area]
        assert units == u
        assert (est == 0) if d == 0 else abs(est - d) <= 0.05 * d
    exact = dict((s, (u, d)) for s, u, d in duck(
        tables, "SELECT shop_id, count(*), count(DISTINCT product_id) FROM purchases GROUP BY 1"))
    got = spark_rows(jobs.approx_distinct_products_per_shop(spark, tables))
    assert len(got) == len(exact)
    for shop, units, est in got:
        u, d = exact[shop]
        assert units == u
        assert (est == 0) if d == 0 else abs(est - d) <= 0.05 * d


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_quantiles_rank_rule(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    prices = {}
    for t, p in duck(tables, "SELECT item_type, CAST({price6} AS DOUBLE) FROM purchases WHERE {price6} IS NOT NULL"):
        prices.setdefault(t, []).append(p)
    got = spark_rows(jobs.approx_price_quantiles_by_item_type(spark, tables))
    assert len(got) == len(prices)
    for t, n, p50, p90 in got:
        values = prices[t]
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            assert v in values
            # a tied value holds every rank from (count below it) + 1 to (count up to it)
            low = sum(1 for x in values if x < v) + 1
            high = sum(1 for x in values if x <= v)
            target, tol = q * n, 0.01 * n + 1
            assert low - tol <= target <= high + tol


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_top_products_bounds(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    counts = dict(duck(tables, "SELECT product_id, count(*) FROM purchases GROUP BY 1"))
    n = sum(counts.values())
    got = dict(spark_rows(jobs.approx_top_products(spark, tables)))
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= 0.001 * n


def test_sample_is_sub_multiset_within_bounds(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    full = Counter(spark_rows(jobs.purchases_with_area(spark, tables).drop("area")))
    sample = spark_rows(jobs.sample_purchases(spark, tables))
    again = spark_rows(jobs.sample_purchases(spark, tables))
    assert sorted(map(repr, sample)) == sorted(map(repr, again))
    n = sum(full.values())
    assert abs(len(sample) - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    picked = Counter(sample)
    assert all(picked[r] <= full[r] for r in picked)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_preview_is_five_rows_of_the_table(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    full = Counter(spark_rows(jobs.purchases_with_area(spark, tables).drop("area")))
    preview = Counter(spark_rows(jobs.preview_purchases(spark, tables)))
    assert sum(preview.values()) == 5
    assert all(preview[r] <= full[r] for r in preview)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["balanced_longitude_bands", "demand_forecast_per_product"])
def test_matches_duckdb(spark, data_root, name, sf):
    tables = os.path.join(data_root, sf)
    actual = spark_rows(getattr(jobs, name)(spark, tables))
    assert_same_rows(actual, duckdb_rows(tables, duckdb_sql.statement(name)))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_location_clusters_fixed_point(spark, data_root, sf):
    tables = os.path.join(data_root, sf)
    pts = duck(tables, """SELECT location.lon, location.lat FROM purchases
        WHERE location.lat IS NOT NULL AND location.lon IS NOT NULL AND NOT isnan(location.lat)
          AND NOT isnan(location.lon) AND location.lat BETWEEN -90 AND 90 AND location.lon BETWEEN -180 AND 180""")
    got = sorted(spark_rows(jobs.location_clusters(spark, tables)))
    assert [c for c, *_ in got] == [0, 1, 2, 3, 4]
    centers = [(x, y) for _, x, y, _ in got]
    members = Counter()
    sums = {}
    for x, y in pts:
        d = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centers]
        i = d.index(min(d))
        members[i] += 1
        sx, sy = sums.get(i, (0.0, 0.0))
        sums[i] = (sx + x, sy + y)
    assert sum(members.values()) == len(pts)
    for cid, x, y, m in got:
        assert m == members[cid] > 0
        mx, my = sums[cid][0] / m, sums[cid][1] / m
        assert math.isclose(x, mx, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(y, my, rel_tol=1e-6, abs_tol=1e-9)


def test_heavy_hitters_with_one_product_holding_a_third(spark):
    from shelfwise.operators import sketches
    from shelfwise.sources.tables import PURCHASE_SCHEMA

    # made-up purchases: product 1 is a third of all rows, product 2 about 1.3%, product 3 about 0.4%
    ids = [1] * 1000 + [2] * 40 + [3] * 12 + list(range(100, 100 + 1948))
    rows = [(pid, "x", 1.0, 1, "card", (0.0, 0.0), None, None) for pid in ids]
    p = spark.createDataFrame(rows, PURCHASE_SCHEMA).repartition(7)
    n = len(ids)
    got = dict(spark_rows(sketches.approx_top_products(p)))
    assert 1 in got and 2 in got and 3 not in got
    assert abs(got[1] - 1000) <= 0.001 * n
    assert abs(got[2] - 40) <= 0.001 * n


def test_sample_does_not_depend_on_how_files_are_split(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    whole = sorted(map(repr, spark_rows(jobs.sample_purchases(spark, tables))))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split = sorted(map(repr, spark_rows(jobs.sample_purchases(spark, tables))))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split == whole
