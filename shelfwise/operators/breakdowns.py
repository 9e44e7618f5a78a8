"""Breakdowns of units and revenue by payment type, hour, channel, shop, area and item type.

Conventions shared with the core analyses: one purchase row is one unit;
revenue is the exact sum of unit prices rounded to 2 decimals at the end
(NULL when a group has no price); percentages are exact and rounded half-up;
NULL keys form their own group; rankings break ties on the key, NULL last.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import area_of, exact_ratio, money, percent, revenue, unit_price, utc_date, utc_hour
from shelfwise.functions.text import standardize_code
from shelfwise.operators.ordering import global_row_number, running_sum
from shelfwise.operators.ranking import competition_rank, desc_then_key, top_n, top_n_per_group
from shelfwise.operators.retail import row_count, with_area

def _units():
    """Aggregate: rows in the group, each row one unit."""
    return F.count(F.lit(1))

# Online stores (web, app, marketplace); every other shop is a physical shop.
ONLINE_SHOP_IDS = [1, 2, 3]


def payment_type_share(p: DataFrame) -> DataFrame:
    """Units, share of all units and revenue per exact payment_type value."""
    g = p.groupBy("payment_type").agg(_units().alias("units"), revenue().alias("_rev"))
    return g.select(
        "payment_type",
        "units",
        percent(F.col("units"), row_count(p)).alias("unit_pct"),
        money("_rev").alias("revenue"),
    )


def hourly_sales_profile(p: DataFrame) -> DataFrame:
    """Units and revenue for each UTC hour 0 to 23, every hour present."""
    g = (
        p.filter(F.col("purchased_at").isNotNull())
        .groupBy(utc_hour("purchased_at").alias("hour_of_day"))
        .agg(_units().alias("units"), revenue().alias("_rev"))
    )
    hours = p.sparkSession.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    # g has at most one row per hour of the day, 24 rows, so broadcasting it is bounded
    return (
        hours.join(F.broadcast(g), "hour_of_day", "left")
        .select(
            "hour_of_day",
            F.coalesce("units", F.lit(0)).cast("long").alias("units"),
            F.coalesce(money("_rev"), F.lit(0.0)).alias("revenue"),
        )
        .orderBy("hour_of_day")
    )


def channel_of(shop_id: str = "shop_id"):
    """'online' for the online stores, 'store' for physical shops, NULL for no shop."""
    s = F.col(shop_id)
    return F.when(s.isin(ONLINE_SHOP_IDS), "online").when(s.isNotNull(), "store")


def channel_mix_by_area(p: DataFrame) -> DataFrame:
    """Online against physical-shop units and revenue in each area."""
    g = (
        with_area(p)
        .groupBy("area", channel_of().alias("channel"))
        .agg(_units().alias("units"), revenue().alias("_rev"))
    )
    area_units = F.sum("units").over(Window.partitionBy("area"))
    return g.select(
        "area",
        "channel",
        "units",
        money("_rev").alias("revenue"),
        percent(F.col("units"), area_units).alias("area_unit_pct"),
    )


def product_sales_ranking(p: DataFrame) -> DataFrame:
    """Every product's units, revenue, unit rank (never shared) and share of units.

    The ranking covers every product, so it is numbered with a range-partitioned
    running count rather than one window over all products.
    """
    g = p.groupBy("product_id").agg(_units().alias("units"), revenue().alias("_rev"))
    ranked = global_row_number(g, desc_then_key("units", ["product_id"]), "unit_rank")
    return ranked.select(
        "product_id",
        "units",
        money("_rev").alias("revenue"),
        "unit_rank",
        percent(F.col("units"), row_count(p)).alias("share_pct"),
    )


def top_products_by_revenue(p: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest rounded revenue, with their units."""
    g = p.groupBy("product_id").agg(money(revenue()).alias("revenue"), _units().alias("units"))
    return top_n(g, desc_then_key("revenue", ["product_id"]), n)


def item_type_revenue_share(p: DataFrame) -> DataFrame:
    """Each exact item_type's revenue and its exact share of all revenue."""
    g = p.groupBy("item_type").agg(revenue().alias("_rev"))
    total = g.agg(F.sum("_rev")).scalar()
    return g.select(
        "item_type",
        money("_rev").alias("revenue"),
        percent(F.col("_rev"), total).alias("revenue_percentage"),
    )


def shop_leaderboard(p: DataFrame) -> DataFrame:
    """Every shop's units and revenue with competition ranks (ties share a rank).

    Shops are a fixed set that does not grow with the data, so ranking the
    per-shop rows in one window is bounded.
    """
    g = p.groupBy("shop_id").agg(_units().alias("units"), money(revenue()).alias("revenue"))
    g = competition_rank(g, [F.desc("units")], "units_rank")
    g = competition_rank(g, [F.desc_nulls_last("revenue")], "revenue_rank")
    return g.select("shop_id", "units", "revenue", "units_rank", "revenue_rank")


def area_summary(p: DataFrame) -> DataFrame:
    """Units, revenue, distinct products and exact-'paypal' use per area."""
    g = with_area(p).groupBy("area").agg(
        _units().alias("units"),
        revenue().alias("_rev"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count(F.when(F.col("payment_type") == "paypal", 1)).alias("paypal_units"),
    )
    return g.select(
        "area",
        "units",
        money("_rev").alias("revenue"),
        "distinct_products",
        "paypal_units",
        percent(F.col("paypal_units"), F.col("units")).alias("paypal_pct"),
    )


def payment_mix_by_area(p: DataFrame) -> DataFrame:
    """Units per exact payment_type in each area, with its share of the area."""
    g = with_area(p).groupBy("area", "payment_type").agg(_units().alias("units"))
    area_units = F.sum("units").over(Window.partitionBy("area"))
    return g.select("area", "payment_type", "units", percent(F.col("units"), area_units).alias("area_pct"))


def top_area_per_payment_type(p: DataFrame) -> DataFrame:
    """For each non-NULL payment_type, the area where it is used most."""
    g = (
        with_area(p.filter(F.col("payment_type").isNotNull()))
        .groupBy("payment_type", "area")
        .agg(_units().alias("units"))
    )
    best = top_n_per_group(g, ["payment_type"], desc_then_key("units", ["area"]), 1)
    return best.select("payment_type", "area", "units")


def top_products_per_shop(p: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most bought products in each shop, numbered."""
    g = p.groupBy("shop_id", "product_id").agg(_units().alias("units"))
    ranked = top_n_per_group(g, ["shop_id"], desc_then_key("units", ["product_id"]), n)
    return ranked.select("shop_id", "product_id", "units", "rank")


def top_shops_per_area(p: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` shops with the highest rounded revenue in each area."""
    g = with_area(p).groupBy("area", "shop_id").agg(money(revenue()).alias("revenue"))
    ranked = top_n_per_group(g, ["area"], desc_then_key("revenue", ["shop_id"]), n)
    return ranked.select("area", "shop_id", "revenue", "rank")


def item_type_price_stats(p: DataFrame) -> DataFrame:
    """Units, priced units, price range and exact mean price per exact item_type."""
    price = unit_price()
    g = p.groupBy("item_type").agg(
        _units().alias("units"),
        F.count(price).alias("priced_units"),
        F.min(price).alias("_min"),
        F.max(price).alias("_max"),
        F.sum(price).alias("_sum"),
    )
    return g.select(
        "item_type",
        "units",
        "priced_units",
        F.col("_min").cast("double").alias("min_price"),
        F.col("_max").cast("double").alias("max_price"),
        exact_ratio(F.col("_sum"), F.col("priced_units")).alias("avg_price"),
    )


def products_above_item_type_average(p: DataFrame) -> DataFrame:
    """Distinct (item_type, product_id, price) sold above their item type's mean price.

    Rows are first reduced to distinct (item_type, product_id, price) with
    their row counts, which also give each type's exact sum and count; only
    those distinct combinations meet the per-type means in the join, so an
    item type holding a third of all rows is not a hot join key. The strict
    test is exact: price * n > sum.
    """
    combos = (
        p.select("item_type", "product_id", unit_price().alias("price"))
        .filter(F.col("price").isNotNull())
        .groupBy("item_type", "product_id", "price")
        .agg(_units().alias("_c"))
    )
    means = combos.groupBy(F.col("item_type").alias("_type")).agg(
        F.sum(F.col("price") * F.col("_c")).alias("_sum"),
        F.sum("_c").alias("_n"),
    )
    joined = combos.join(means, combos["item_type"].eqNullSafe(means["_type"]), "inner")
    above = joined.filter(F.col("price") * F.col("_n") > F.col("_sum"))
    return above.select(
        "item_type",
        "product_id",
        F.col("price").cast("double").alias("price"),
        exact_ratio(F.col("_sum"), F.col("_n")).alias("type_average_price"),
    )


def item_type_share_standardized(p: DataFrame) -> DataFrame:
    """Each standardized item type's units and percentage of all units.

    Case, surrounding spaces and composed or decomposed accents are merged;
    plurals, inner spaces and misspellings stay separate values. Rows are
    counted per raw value first, so the Python normalization runs once per
    distinct spelling, not once per row.
    """
    raw = p.groupBy("item_type").agg(_units().alias("_u"))
    g = raw.groupBy(standardize_code("item_type").alias("item_type")).agg(F.sum("_u").alias("units"))
    return g.select("item_type", "units", percent(F.col("units"), row_count(p)).alias("purchase_percentage"))


def shop_home_area(p: DataFrame) -> DataFrame:
    """For each shop: units, the area with most of its units, that count, and areas sold in."""
    g = (
        with_area(p.filter(F.col("shop_id").isNotNull()))
        .groupBy("shop_id", "area")
        .agg(_units().alias("_u"))
    )
    w = Window.partitionBy("shop_id")
    best = F.row_number().over(w.orderBy(*desc_then_key("_u", ["area"])))
    return (
        g.select(
            "shop_id",
            "area",
            "_u",
            F.sum("_u").over(w).alias("units"),
            F.count(F.lit(1)).over(w).alias("areas"),
            best.alias("_best"),
        )
        .filter(F.col("_best") == 1)
        .select("shop_id", "units", F.col("area").alias("home_area"), F.col("_u").alias("home_units"), "areas")
    )


def price_quantiles_by_item_type(p: DataFrame) -> DataFrame:
    """Exact min, median, 90th percentile and max price per exact item_type.

    With n prices sorted, the q-quantile is the ceil(q*n)-th, no interpolation.
    Prices are first counted per (item_type, price), then a range-partitioned
    running count finds the positions, so a large item type is spread over
    many tasks instead of sorted in one.
    """
    counted = (
        p.select("item_type", unit_price().alias("price"))
        .filter(F.col("price").isNotNull())
        .groupBy("item_type", "price")
        .agg(_units().alias("_c"))
    )
    cum = running_sum(counted, [F.asc("price")], "_c", "_cum", groups=["item_type"])
    sizes = counted.groupBy(F.col("item_type").alias("_type")).agg(F.sum("_c").alias("_n"))
    rows = cum.join(sizes, cum["item_type"].eqNullSafe(sizes["_type"]), "inner")

    def first_price_reaching(q: float):
        # ceil(q * n) in integers, so 0.9 * 10 cannot come out as 9.000000000000002
        frac = Fraction(q).limit_denominator(10_000)
        target = F.call_function(
            "div", F.col("_n") * frac.numerator + (frac.denominator - 1), F.lit(frac.denominator)
        )
        return F.min(F.when(F.col("_cum") >= target, F.col("price")))

    out = rows.groupBy("item_type").agg(
        F.first("_n").alias("priced_units"),
        F.min("price").alias("min_price"),
        first_price_reaching(0.5).alias("median_price"),
        first_price_reaching(0.9).alias("p90_price"),
        F.max("price").alias("max_price"),
    )
    return out.select(
        "item_type",
        F.col("priced_units").cast("long"),
        *[F.col(c).cast("double").alias(c) for c in ["min_price", "median_price", "p90_price", "max_price"]],
    )


SUBTOTAL_COLUMNS = ("month", "area", "item_type", "payment_type")


def sales_subtotals(p: DataFrame) -> DataFrame:
    """Units and revenue by month, area, item type and payment type, with every level of subtotal.

    ``grouped_by`` names the columns that a row is broken down by, comma-joined;
    it is empty for the grand total. The other columns are NULL, while a NULL in
    a named column is a value of its own. Codes are standardized.

    Purchases are added up by their codes as sent first. Only those sums, few
    next to the purchases, are standardized and spread over the sixteen levels.
    """
    month = F.trunc(utc_date(), "month").alias("month")
    sums = F.sum("units").alias("units"), F.sum("exact").alias("exact")
    finest = (
        p.groupBy(month, area_of().alias("area"), "item_type", "payment_type")
        .agg(_units().alias("units"), revenue().alias("exact"))
        .withColumns({c: standardize_code(c) for c in ("item_type", "payment_type")})
        .groupBy(*SUBTOTAL_COLUMNS)
        .agg(*sums)
    )
    named = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in SUBTOTAL_COLUMNS))
    levels = finest.cube(*SUBTOTAL_COLUMNS).agg(named.alias("grouped_by"), *sums)
    return levels.select("grouped_by", *SUBTOTAL_COLUMNS, "units", money("exact").alias("revenue"))
