"""The eleven retail analyses, DataFrame form.

``p`` is a purchases DataFrame (one row per unit bought; identical rows are
separate units) and ``s`` a stock DataFrame. Every function returns a lazy
DataFrame with a fixed schema; NULL keys form their own group, and every
ranking breaks ties on the group key so results are deterministic.

Scale notes. Counts and sums are hash aggregates with a partial step before the
shuffle, so a product holding a tenth of all rows costs one row per task, not a
hot partition. Whole-table figures (row count, price sum) are scalar
subqueries: one extra aggregate job, no window over all rows and no join.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import area_of, exact_ratio, money, percent, revenue, unit_price
from shelfwise.operators.ranking import (
    asc_then_key,
    desc_then_key,
    top_n,
    top_n_per_group,
)


def row_count(df: DataFrame):
    """The table's row count as a scalar-subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def top_products(p: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most units bought; ties to the smaller product_id."""
    counts = p.groupBy("product_id").agg(F.count(F.lit(1)).alias("total_purchases"))
    return top_n(counts, desc_then_key("total_purchases", ["product_id"]), n)


def item_type_share(p: DataFrame) -> DataFrame:
    """Each exact item_type value's percentage of all rows, half-up to 2 decimals."""
    counts = p.groupBy("item_type").agg(F.count(F.lit(1)).alias("_units"))
    out = counts.select(
        "item_type",
        percent(F.col("_units"), row_count(p)).alias("purchase_percentage"),
        "_units",
    )
    return out.orderBy(*desc_then_key("_units", ["item_type"])).drop("_units")


def top_products_per_item_type(p: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most bought products in each item type, numbered 1 to n."""
    counts = p.groupBy("item_type", "product_id").agg(F.count(F.lit(1)).alias("purchase_count"))
    ranked = top_n_per_group(
        counts, ["item_type"], desc_then_key("purchase_count", ["product_id"]), n
    )
    return ranked.select("product_id", "item_type", "purchase_count", "rank")


def _price_stats(p: DataFrame):
    """Exact sum and count of the rounded unit prices, as one scalar struct."""
    priced = unit_price("price")
    return p.select(
        F.struct(F.sum(priced).alias("total"), F.count(priced).alias("n")).alias("stats")
    ).scalar()


def products_above_average_price(p: DataFrame) -> DataFrame:
    """Distinct (product_id, item_type, price) sold above the mean unit price.

    The mean weighs every row once, so best sellers pull it their way. The
    strict test ``price > mean`` is done exactly as ``price * n > total``;
    ``average_price`` is the mean rounded half-up to 2 decimals.
    """
    stats = _price_stats(p)
    total, n = stats.getField("total"), stats.getField("n")
    priced = p.select("product_id", "item_type", unit_price("price").alias("_price"))
    above = priced.filter(F.col("_price") * n > total).distinct()
    return above.select(
        "product_id",
        "item_type",
        F.col("_price").cast("double").alias("price"),
        exact_ratio(total, n).alias("average_price"),
    ).orderBy("price", F.asc_nulls_last("product_id"), F.asc_nulls_last("item_type"))


def count_products_above_average_price(p: DataFrame) -> DataFrame:
    """One row: how many rows ``products_above_average_price`` returns."""
    return products_above_average_price(p).agg(F.count(F.lit(1)).alias("row_count"))


def top_shop_by_units(p: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` shops that sold most units, whatever the price."""
    counts = p.groupBy("shop_id").agg(F.count(F.lit(1)).alias("total_sales"))
    return top_n(counts, desc_then_key("total_sales", ["shop_id"]), n)


top_shop_by_sales = top_shop_by_units


def top_shop_by_revenue(p: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` shops with the highest revenue rounded to 2 decimals; NULL ranks last."""
    rev = p.groupBy("shop_id").agg(money(revenue("price")).alias("revenue"))
    return top_n(rev, desc_then_key("revenue", ["shop_id"]), n)


def with_area(p: DataFrame, lon: str = "location.lon") -> DataFrame:
    """Every purchase unchanged, plus ``area``: its longitude band, Area6 if unusable."""
    return p.withColumn("area", area_of(lon))


def with_area_udf(p: DataFrame, lon: str = "location.lon") -> DataFrame:
    """``with_area`` computed by a vectorized Python function.

    Kept for users who label rows in Python; it gives the same labels as
    ``with_area`` but leaves whole-stage code generation, so prefer that.
    """
    bands = [("Area1", -180.0, -108.0), ("Area2", -108.0, -36.0), ("Area3", -36.0, 36.0),
             ("Area4", 36.0, 108.0)]

    @F.pandas_udf(T.StringType())
    def label(lon_values: pd.Series) -> pd.Series:
        out = pd.Series("Area6", index=lon_values.index, dtype=object)
        x = lon_values.astype("float64")
        for name, low, high in bands:
            out[(x >= low) & (x < high)] = name
        out[(x >= 108.0) & (x <= 180.0)] = "Area5"
        return out

    return p.withColumn("area", label(F.col(lon)))


def top_area_for_payment(p: DataFrame, payment_type: str = "paypal", n: int = 1) -> DataFrame:
    """The ``n`` areas where ``payment_type`` (exact match) is used most.

    The column is named ``<payment_type>_count``. Areas without such rows never
    appear; ties go to the smaller area name.
    """
    name = f"{payment_type}_count"
    counts = (
        with_area(p.filter(F.col("payment_type") == payment_type))
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias(name))
    )
    return top_n(counts, desc_then_key(name, ["area"]), n)


def top_products_per_area(p: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most bought products in each area, numbered; sorted by area and rank."""
    counts = with_area(p).groupBy("area", "product_id").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_n_per_group(counts, ["area"], desc_then_key("count", ["product_id"]), n)
    return ranked.select("area", "product_id", "count", "rank").orderBy("area", "rank")


def lowest_revenue_area(p: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` areas with the lowest rounded revenue.

    Area6 (unusable longitudes) competes like any other area, so a few bad
    coordinates can win; an area whose prices are all missing ranks last.
    """
    rev = with_area(p).groupBy("area").agg(money(revenue("price")).alias("revenue"))
    return top_n(rev, asc_then_key("revenue", ["area"]), n)


def insufficient_stock(p: DataFrame, s: DataFrame) -> DataFrame:
    """Stock rows holding fewer units than were bought of their product.

    Purchases are counted per product before the join, so the join sees one
    row per product. Each stock row is tested on its own (a product with two
    rows may appear twice); missing stock, NULL quantities and exact matches
    give nothing.
    """
    bought = (
        p.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("purchases_made"))
    )
    held = s.select(
        F.col("product_id").cast("long").alias("product_id"),
        F.col("quantity").cast("int").alias("quantity_in_stock"),
    )
    joined = held.join(bought, "product_id", "inner")
    return joined.filter(F.col("quantity_in_stock") < F.col("purchases_made")).select(
        "product_id", "quantity_in_stock", "purchases_made"
    )
