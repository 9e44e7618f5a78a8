"""Approximate answers in bounded memory, samples and previews.

- Distinct counts use HyperLogLog sketches with 2^14 registers, exact for small
  groups and within about 1% for large ones. Tasks exchange sketches, not pairs
  of group and product.
- Quantiles use Spark's mergeable quantile summaries (``percentile_approx``);
  an accuracy of 10,000 bounds the rank error by 0.01% of the group.
- Heavy hitters use a frequent-items sketch of fixed size in every task. No
  product's rows ever meet in one place, so a product with a tenth of all sales
  costs the same as any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import unit_price
from shelfwise.operators.retail import with_area


def _units():
    return F.count(F.lit(1))


def _distinct_products():
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("product_id", 14)), F.lit(0))


def approx_distinct_products_per_area(p: DataFrame) -> DataFrame:
    """Per area: exact units and the number of distinct non-NULL products."""
    return with_area(p).groupBy("area").agg(
        _units().alias("units"),
        _distinct_products().cast("double").alias("distinct_products_estimate"),
    )


def approx_distinct_products_per_shop(p: DataFrame) -> DataFrame:
    """Per shop: exact units and the number of distinct non-NULL products sold."""
    return p.groupBy("shop_id").agg(
        _units().alias("units"),
        _distinct_products().cast("double").alias("distinct_products_estimate"),
    )


def approx_price_quantiles_by_item_type(p: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per exact item_type: priced units and approximate median and 90th percentile price."""
    price = unit_price().cast("double")
    g = p.select("item_type", price.alias("price")).filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return g.groupBy("item_type").agg(_units().alias("priced_units"), q.alias("_q")).select(
        "item_type", "priced_units", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_products(p: DataFrame, support: float = 0.01) -> DataFrame:
    """Products with at least ``support`` of all units, with estimated unit counts.

    Spark's heavy-hitter sketch tracks 100 items for each one that can reach the
    support, so estimates stray by about a hundredth of it; the limit lies at
    three quarters of the support, so every product due is reported.
    """
    due = math.ceil(1 / (0.75 * support))
    tracked = 100 * due
    found = p.agg(F.expr(f"approx_top_k(product_id, {due}, {tracked})").alias("top"), _units().alias("all_units"))
    found = found.select("all_units", F.inline("top"))
    return found.where(F.col("count") >= F.col("all_units") * F.lit(0.75 * support)).select(
        F.col("item").alias("product_id"), F.col("count").cast("double").alias("units_estimate")
    )


def sample_purchases(p: DataFrame, fraction: float = 0.01, seed: int = 20260301) -> DataFrame:
    """A Bernoulli sample: each row kept independently with probability ``fraction``.

    The choice hangs on the path of the row's file and its place there, so the
    same seed gives the same rows however Spark splits the files. ``p`` must come from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return p.where(F.pmod(place, F.lit(1 << 52)) < int(fraction * (1 << 52)))


def preview_purchases(p: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the table, unchanged: a first look before analysis."""
    return p.limit(n)
