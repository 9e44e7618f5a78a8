"""Stock against purchases: coverage, shortfalls, unsold and missing products, days of cover.

Purchases are always reduced to one row per product before meeting stock, so
every join here is between two per-product tables and a best-selling product
is a single row, never a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import exact_ratio, utc_date
from shelfwise.operators.retail import insufficient_stock

def _units():
    """Aggregate: rows in the group, each row one unit."""
    return F.count(F.lit(1))


def units_bought(p: DataFrame, name: str = "units_bought") -> DataFrame:
    """Purchase rows per non-NULL product_id."""
    return p.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(_units().alias(name))


def stock_held(s: DataFrame) -> DataFrame:
    """Stock rows and summed non-NULL quantity per product (NULL if none)."""
    return s.groupBy(F.col("product_id").cast("long").alias("product_id")).agg(
        _units().alias("stock_rows"), F.sum(F.col("quantity").cast("long")).alias("quantity_held")
    )


def stock_coverage(p: DataFrame, s: DataFrame) -> DataFrame:
    """Every stocked or bought product with units held, units bought and shortfall."""
    joined = stock_held(s).join(units_bought(p), "product_id", "full_outer")
    held = F.col("quantity_held")
    bought = F.coalesce("units_bought", F.lit(0))
    return joined.select(
        "product_id",
        F.coalesce("stock_rows", F.lit(0)).alias("stock_rows"),
        held.alias("quantity_held"),
        bought.alias("units_bought"),
        F.when(held.isNotNull(), F.greatest(bought - held, F.lit(0))).alias("shortfall"),
    )


def unsold_stocked_products(p: DataFrame, s: DataFrame) -> DataFrame:
    """Stocked products never bought, with their stock rows and units held."""
    bought = p.filter(F.col("product_id").isNotNull()).select("product_id").distinct()
    return stock_held(s).join(bought, "product_id", "left_anti").select(
        "product_id", "stock_rows", "quantity_held"
    )


def products_missing_from_stock(p: DataFrame, s: DataFrame) -> DataFrame:
    """Bought products with no stock row at all, with units bought."""
    stocked = s.select(F.col("product_id").cast("long").alias("product_id")).distinct()
    return units_bought(p).join(stocked, "product_id", "left_anti")


def stock_shortfall_summary(p: DataFrame, s: DataFrame) -> DataFrame:
    """One row: stock rows, stocked, bought, short and missing products, total shortfall."""
    short = insufficient_stock(p, s)
    stats = short.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.col("purchases_made") - F.col("quantity_in_stock")), F.lit(0)).alias("units"),
        )
    )
    short_stats = stats.scalar()
    return p.sparkSession.range(1).select(
        s.select(F.count(F.lit(1))).scalar().alias("stock_rows"),
        s.select(F.count_distinct("product_id")).scalar().alias("stocked_products"),
        p.select(F.count_distinct("product_id")).scalar().alias("bought_products"),
        short_stats.getField("rows").alias("short_rows"),
        short_stats.getField("units").cast("long").alias("total_shortfall"),
        products_missing_from_stock(p, s).select(F.count(F.lit(1))).scalar().alias("missing_products"),
    )


def days_of_cover(p: DataFrame, s: DataFrame) -> DataFrame:
    """Days each stocked product's units would last at its average daily sales.

    The average is over D, the number of distinct UTC purchase days in the
    whole table, so slow sellers are not flattered by selling on few days.
    """
    timed = p.filter(F.col("purchased_at").isNotNull())
    days = timed.select(F.count_distinct(utc_date())).scalar()
    held = (
        s.filter(F.col("quantity").isNotNull())
        .groupBy(F.col("product_id").cast("long").alias("product_id"))
        .agg(F.sum(F.col("quantity").cast("long")).alias("quantity_held"))
    )
    units = units_bought(timed, "units")
    joined = held.join(units, "product_id", "left")
    u = F.coalesce("units", F.lit(0))
    return joined.select(
        "product_id",
        "quantity_held",
        u.alias("units"),
        exact_ratio(u, days, 4).alias("daily_units"),
        exact_ratio(F.col("quantity_held") * days, u, 1).alias("days_of_cover"),
    )


def insufficient_current_stock(p: DataFrame, current: DataFrame) -> DataFrame:
    """Products whose current merged stock level is below the units bought.

    ``current`` has one row per product: product_id, quantity, as_of.
    """
    joined = current.join(units_bought(p), "product_id", "inner")
    return joined.filter(F.col("quantity") < F.col("units_bought")).select(
        "product_id", "quantity", "as_of", "units_bought"
    )


def stock_movement_reconciliation(p: DataFrame, levels: DataFrame) -> DataFrame:
    """Each reported level against the one before it and the units sold in between.

    ``levels`` is a stock level history (product_id, file_date, quantity). A
    level holds at the end of its day, so sales count from the day after the
    previous report up to the report's own day. ``unexplained_change`` is above
    0 for units received and below 0 for units lost.

    Sales are reduced to one row per product and day, set among the product's
    reports and summed up to each of them, so no sale is held against every
    interval.
    """
    sold = p.where("product_id IS NOT NULL AND purchased_at IS NOT NULL")
    sold = sold.groupBy("product_id", utc_date().alias("day")).agg(_units().alias("units"))
    reported = levels.select("product_id", F.col("file_date").alias("day"), "quantity")
    days = sold.unionByName(reported, allowMissingColumns=True).groupBy("product_id", "day").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.max("quantity").alias("quantity")
    )
    by_day = Window.partitionBy("product_id").orderBy("day")
    upto = F.sum("units").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    reports = days.withColumn("upto", upto).where("quantity IS NOT NULL")
    reports = reports.withColumn("previous", F.lag(F.struct("day", "quantity", "upto")).over(by_day))
    units_sold = F.col("upto") - F.col("previous.upto")
    return reports.where("previous IS NOT NULL").select(
        "product_id",
        F.col("day").alias("report_date"),
        "quantity",
        F.col("previous.day").alias("previous_date"),
        F.col("previous.quantity").alias("previous_quantity"),
        units_sold.alias("units_sold"),
        (F.col("quantity").cast("long") - F.col("previous.quantity") + units_sold).alias("unexplained_change"),
    )


def allocate_stock_to_shops(p: DataFrame, s: DataFrame) -> DataFrame:
    """Each product's stock shared out among the shops that sell it, in whole units.

    Columns: product_id, shop_id, units_sold and allocated_units. A shop first
    gets the whole part of its share by sales. The units left go one each to the
    largest remainders, ties to the lower shop_id, so that a product's units add
    up to its stock. Products without stock or sales have no rows.
    """
    sold = p.where("product_id IS NOT NULL AND shop_id IS NOT NULL")
    sold = sold.groupBy("product_id", "shop_id").agg(_units().alias("units_sold"))
    held = stock_held(s).where("quantity_held > 0").select("product_id", "quantity_held")
    # a product has one row per shop here, however many units it sells
    product = Window.partitionBy("product_id")
    shares = sold.join(held, "product_id").withColumn("total", F.sum("units_sold").over(product))
    shares = shares.withColumn("part", F.expr("CAST(quantity_held AS DECIMAL(19, 0)) * CAST(units_sold AS DECIMAL(19, 0))"))
    shares = shares.withColumn("whole", F.expr("part div total")).withColumn("remainder", F.expr("part % total"))
    left = F.col("quantity_held") - F.sum("whole").over(product)
    place = F.row_number().over(product.orderBy(F.desc("remainder"), "shop_id"))
    return shares.withColumn("left", left).withColumn("place", place).select(
        "product_id", "shop_id", "units_sold", (F.col("whole") + (F.col("place") <= F.col("left")).cast("long")).alias("allocated_units")
    )


def restock_order_plan(p: DataFrame, current: DataFrame, days: int = 28) -> DataFrame:
    """Units to order so that stock covers as many days as the latest ``days`` of sales.

    ``current`` has one row per product: product_id, quantity, as_of; a level
    holds at the end of its day. Columns: product_id, as_of, available_units (the
    level less what was sold since, below 0 if more was sold than held),
    expected_units and order_units, for products that need an order. Purchases
    without a time, or timed after their file's date, are left out.
    """
    sold = p.where("product_id IS NOT NULL AND purchased_at IS NOT NULL").withColumn("day", utc_date())
    sold = sold.where("NOT coalesce(day > file_date, false)").groupBy("product_id", "day").agg(_units().alias("units"))
    recent = F.col("day") > F.date_sub(sold.select(F.max("day")).scalar(), days)
    since = F.coalesce(F.sum(F.when(F.col("day") > F.col("as_of"), F.col("units"))), F.lit(0))
    expected = F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0))
    plan = current.join(sold, "product_id", "left").groupBy("product_id", "as_of", "quantity").agg(
        since.alias("since"), expected.alias("expected_units")
    )
    available = F.col("quantity").cast("long") - F.col("since")
    plan = plan.withColumn("available_units", available).withColumn("order_units", F.col("expected_units") - available)
    return plan.where("order_units > 0").select("product_id", "as_of", "available_units", "expected_units", "order_units")
