"""Purchases with gaps filled from other sales of the same product or shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import area_of, unit_price
from shelfwise.operators.shops import location_is_valid, shop_positions


def _most_frequent(p: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """The most frequent non-NULL ``value`` per non-NULL ``key``, ties to the smallest: key, name."""
    counts = p.select(key, value.alias(name)).dropna().groupBy(key, name).count()
    usual = F.min(F.struct((-F.col("count")).alias("order"), name))
    return counts.groupBy(key).agg(usual.alias("usual")).select(key, f"usual.{name}")


def repair_purchases(p: DataFrame) -> DataFrame:
    """Every purchase with missing item type, price and location filled, its area, and what was filled.

    A missing cell takes the most frequent value among sales of the same product
    (item_type, price) or of the same physical shop (location); without one it
    stays. A price is missing if NULL or NaN, a location unless both degrees are
    in range. ``filled`` lists the filled columns.

    Only rows with a gap are joined; the others, most of a table, are passed on
    without a shuffle. The joined tables have one row per product or shop, so
    Spark can split a product that holds a large part of the gaps.
    """
    gaps = {
        "item_type": F.col("item_type").isNull(),
        "price": F.col("price").isNull() | F.isnan("price"),
        "location": ~location_is_valid(),
    }
    any_gap = gaps["item_type"] | gaps["price"] | gaps["location"]
    types = _most_frequent(p, "product_id", F.col("item_type"), "usual_item_type")
    prices = _most_frequent(p, "product_id", unit_price(), "usual_price")
    products = types.join(prices, "product_id", "full")
    places = shop_positions(p).withColumnRenamed("location", "usual_location")
    joined = p.where(any_gap).join(products, "product_id", "left").join(places, "shop_id", "left")

    filled = {name: gap & F.col(f"usual_{name}").isNotNull() for name, gap in gaps.items()}
    value = {name: F.when(fill, F.col(f"usual_{name}").cast(p.schema[name].dataType)).otherwise(F.col(name))
             for name, fill in filled.items()}
    names = F.array_compact(F.array(*(F.when(fill, F.lit(name)) for name, fill in filled.items())))
    repaired = joined.select(*(value.get(c, F.col(c)).alias(c) for c in p.columns), names.alias("filled"))
    whole = p.where(~any_gap).withColumn("filled", F.array().cast("array<string>"))
    return whole.unionByName(repaired).select(*p.columns, area_of().alias("area"), "filled")


def write_repaired(p: DataFrame, path: str) -> None:
    """Write the repaired purchases to the new table ``path``, partitioned by file_date."""
    repair_purchases(p).hint("rebalance", "file_date").write.partitionBy("file_date").parquet(path)
