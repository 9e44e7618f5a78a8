"""Products by what they earn and how steadily they sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import money, revenue, utc_date
from shelfwise.operators.ordering import running_sum

#: Percent of revenue that the products before one may hold for class A and for class B.
VALUE_LIMITS = (80, 95)


def product_abc_xyz_classes(p: DataFrame) -> DataFrame:
    """One row per product: product_id, revenue, value_class (A to C), demand_class (X to Z).

    Products are ranked by revenue; A are those before which less than 80% of
    all revenue lies, B less than 95%, C the rest and those that earned nothing.
    Over whole weeks up to the last purchase day, weeks without sales included,
    demand is X if its standard deviation is at most half the mean, Y if at most
    the mean, else Z.
    """
    sold = p.where("product_id IS NOT NULL")
    earned = sold.groupBy("product_id").agg(revenue().alias("exact"))
    ranked = running_sum(earned.where("exact > 0"), [F.desc("exact"), F.asc("product_id")], "exact", "upto")
    total = earned.where("exact > 0").select(F.sum("exact")).scalar()
    before = (F.col("upto") - F.col("exact")) * 100
    limit_a, limit_b = (total * limit for limit in VALUE_LIMITS)
    value = ranked.select("product_id", F.when(before < limit_a, "A").when(before < limit_b, "B").alias("value_class"))
    return (
        earned.join(value, "product_id", "left")
        .join(_demand_classes(sold), "product_id", "left")
        .select(
            "product_id",
            money("exact").alias("revenue"),
            F.coalesce("value_class", F.lit("C")).alias("value_class"),
            F.coalesce("demand_class", F.lit("Z")).alias("demand_class"),
        )
    )


def _demand_classes(sold: DataFrame) -> DataFrame:
    """Steadiness of each product with sales in whole weeks: product_id, demand_class.

    With n weeks, deviation and mean compare as n times the sum of squares and
    the square of the sum do, which whole numbers decide exactly.
    """
    days = sold.select("product_id", utc_date().alias("day"), "file_date").where("day <= file_date")
    first, last = (days.select(f("day")).scalar() for f in (F.min, F.max))
    n_weeks = F.floor((F.datediff(last, first) + 1) / 7)
    week = F.floor(F.datediff(last, F.col("day")) / 7)
    weekly = days.where(week < n_weeks).groupBy("product_id", week.alias("week")).agg(F.count(F.lit(1)).alias("units"))
    whole: Column = F.col("units").cast("decimal(18,0)")
    sums = weekly.groupBy("product_id").agg(F.sum("units").cast("decimal(18,0)").alias("sum"), F.sum(whole * whole).alias("squares"))
    spread = F.col("squares").cast("decimal(30,0)") * n_weeks.cast("decimal(6,0)")
    square = F.col("sum") * F.col("sum")
    return sums.select(
        "product_id", F.when(spread * 4 <= square * 5, "X").when(spread <= square * 2, "Y").otherwise("Z").alias("demand_class")
    )
