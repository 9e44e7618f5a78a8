"""Units and revenue over time: per day, per week, arrival delays and running totals.

Days and weeks come from the UTC date of ``purchased_at`` (the purchase), not
from ``file_date`` (the delivery), except in the arrival report, which
compares the two. Rows without a purchase time are left out of these views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import area_of, exact_ratio, money, percent, revenue, unit_price, utc_date, week_start
from shelfwise.operators.ranking import desc_then_key, top_n_per_group

def _units():
    """Aggregate: rows in the group, each row one unit."""
    return F.count(F.lit(1))


def _timed(p: DataFrame) -> DataFrame:
    return p.filter(F.col("purchased_at").isNotNull())


def daily_units_by_item_type(p: DataFrame) -> DataFrame:
    """Units and revenue per UTC purchase day and exact item_type."""
    g = _timed(p).groupBy(utc_date().alias("day"), "item_type").agg(
        _units().alias("units"), revenue().alias("_rev")
    )
    return g.select("day", "item_type", "units", money("_rev").alias("revenue"))


def daily_revenue_by_area(p: DataFrame) -> DataFrame:
    """Units and revenue per UTC purchase day and longitude area."""
    g = _timed(p).groupBy(utc_date().alias("day"), area_of().alias("area")).agg(
        _units().alias("units"), revenue().alias("_rev")
    )
    return g.select("day", "area", "units", money("_rev").alias("revenue"))


def late_arrival_report(p: DataFrame) -> DataFrame:
    """Rows per file date and delay in days (file date minus UTC purchase date)."""
    delay = F.datediff(F.col("file_date"), utc_date()).alias("delay_days")
    g = _timed(p).groupBy("file_date", delay).agg(_units().alias("row_count"))
    return g.select("file_date", "delay_days", "row_count", (F.col("delay_days") > 1).alias("late"))


def cumulative_revenue_by_shop(p: DataFrame) -> DataFrame:
    """Each shop's revenue per UTC day and its exact running total, both rounded to cents.

    The running total is summed from exact daily sums and rounded once, so it is
    not a sum of rounded values. The window runs over one row per shop and day,
    and the number of days in the period is fixed.
    """
    g = (
        _timed(p)
        .filter(F.col("shop_id").isNotNull())
        .groupBy("shop_id", utc_date().alias("day"))
        .agg(F.coalesce(revenue(), F.lit(0).cast("decimal(38,6)")).alias("_rev"))
    )
    w = Window.partitionBy("shop_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        "shop_id",
        "day",
        money("_rev").alias("day_revenue"),
        money(F.sum("_rev").over(w)).alias("running_revenue"),
    )


def weekly_top_products(p: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most bought products in each week starting Monday (UTC)."""
    g = _timed(p).groupBy(week_start().alias("week_start"), "product_id").agg(_units().alias("units"))
    ranked = top_n_per_group(g, ["week_start"], desc_then_key("units", ["product_id"]), n)
    return ranked.select("week_start", "product_id", "units", "rank")


def weekly_revenue_growth_by_item_type(p: DataFrame) -> DataFrame:
    """Each item type's weekly revenue against the week before, as a percentage change.

    The week before in the data counts only when it starts seven days earlier,
    so a week without sales breaks the chain instead of comparing non-adjacent
    weeks.
    """
    g = _timed(p).groupBy("item_type", week_start().alias("week_start")).agg(
        money(revenue()).alias("revenue")
    )
    last = F.lag(F.struct("week_start", "revenue")).over(Window.partitionBy("item_type").orderBy("week_start"))
    joined = g.withColumn("_last", last).withColumn(
        "previous_revenue",
        F.when(F.col("_last.week_start") == F.date_sub("week_start", 7), F.col("_last.revenue")),
    )
    change = (F.col("revenue") - F.col("previous_revenue")).cast("decimal(38,2)")
    growth = percent(change, F.col("previous_revenue").cast("decimal(38,2)"))
    return joined.select("item_type", "week_start", "revenue", "previous_revenue", growth.alias("growth_pct"))


def product_price_history(p: DataFrame) -> DataFrame:
    """Each product's modal unit price per UTC purchase day, against its previous selling day.

    Per (product, day) with priced rows: units (priced rows), the price with
    the most rows (ties to the lower price), the previous selling day's modal
    price and whether it changed, to spot repricing and price errors. Rows are
    first counted per (product, day, price); the window then runs per product
    over its selling days, a number bounded by the length of the period.
    """
    priced = _timed(p).select("product_id", utc_date().alias("day"), unit_price().alias("price"))
    priced = priced.filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    counted = priced.groupBy("product_id", "day", "price").agg(_units().alias("_c"))
    daily = counted.groupBy("product_id", "day").agg(
        F.sum("_c").alias("units"),
        F.min(F.struct(-F.col("_c"), F.col("price"))).getField("price").alias("_modal"),
    )
    prev = F.lag("_modal").over(Window.partitionBy("product_id").orderBy("day"))
    return daily.select(
        "product_id",
        "day",
        "units",
        F.col("_modal").cast("double").alias("modal_price"),
        prev.cast("double").alias("previous_modal_price"),
        F.coalesce(F.col("_modal") != prev, F.lit(False)).alias("price_changed"),
    )


def shop_outages(p: DataFrame, least_expected: int = 5) -> DataFrame:
    """Runs of days without a sale in a shop that would usually have sold ``least_expected`` units or more.

    Columns: shop_id, first_day, last_day and expected_units: the shop's share of
    all units times the units that all shops sold on those days. A run may begin
    or end the period. Purchases timed after their file's date are left out.

    Sales are reduced to one row per shop and day; what all shops sold in a run
    is the difference of two running totals, so days without sales need no rows.
    """
    timed = _timed(p).where("shop_id IS NOT NULL").select("shop_id", utc_date().alias("day"), "file_date")
    sold = timed.where("NOT coalesce(day > file_date, false)").groupBy("shop_id", "day").agg(_units().alias("units"))
    # one row per day of the period, so one task can add them up
    days = sold.groupBy("day").agg(F.sum("units").alias("all_units"))
    days = days.withColumn("upto", F.sum("all_units").over(Window.orderBy("day")))
    days = days.select("day", "upto", (F.col("upto") - F.col("all_units")).alias("before"))
    first, last, everything = (days.select(F.max(c) if c != "first" else F.min("day")).scalar() for c in ("first", "day", "upto"))

    shops = sold.groupBy("shop_id").agg(F.sum("units").alias("units"))
    none = F.lit(0).cast("long")
    opening = shops.select("shop_id", none.alias("units"), F.date_sub(first, 1).alias("day"), none.alias("upto"), none.alias("before"))
    marks = sold.join(days, "day").unionByName(opening)
    shop = Window.partitionBy("shop_id")
    following = shop.orderBy("day")
    runs = marks.select(
        "shop_id",
        F.date_add("day", 1).alias("first_day"),
        F.date_sub(F.coalesce(F.lead("day").over(following), F.date_add(last, 1)), 1).alias("last_day"),
        (F.coalesce(F.lead("before").over(following), everything) - F.col("upto")).cast("decimal(18,0)").alias("missed"),
        F.sum("units").over(shop).cast("decimal(18,0)").alias("shop_units"),
        everything.alias("everything"),
    )
    usual = F.col("missed") * F.col("shop_units")
    return runs.where("first_day <= last_day").where(usual >= F.col("everything") * least_expected).select(
        "shop_id", "first_day", "last_day", exact_ratio(usual, "everything", 1).alias("expected_units")
    )
