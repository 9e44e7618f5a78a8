"""Next-week demand per product, to restock before stock runs out.

The forecast is the product's average daily units over the last four weeks
of purchase days in the data (UTC), times seven: simple, explainable and
robust to the long tail of products that sell a few units a month. It is set
against the units held, so planners see which products will not last the
week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import exact_ratio, utc_date

# Days of history averaged, and days ahead forecast.
WINDOW_DAYS = 28
HORIZON_DAYS = 7


def demand_forecast_per_product(p: DataFrame, s: DataFrame) -> DataFrame:
    """Per product bought or stocked: recent units, daily rate, next-week forecast, stock held.

    Columns: product_id, units_last_28d, daily_rate, forecast_next_7d,
    quantity_held (sum of non-NULL stock quantities), restock_needed (held
    is below the forecast, or no stock row at all for a selling product).
    """
    timed = p.filter(F.col("purchased_at").isNotNull() & F.col("product_id").isNotNull())
    timed = timed.select("product_id", utc_date().alias("day"))
    last_day = timed.select(F.max("day")).scalar()
    recent = F.col("day") > F.date_sub(last_day, WINDOW_DAYS)
    units = timed.groupBy("product_id").agg(F.count_if(recent).alias("units_last_28d"))
    held = s.groupBy(F.col("product_id").cast("long").alias("product_id")).agg(
        F.sum(F.col("quantity").cast("long")).alias("quantity_held")
    )
    joined = units.join(held, "product_id", "full_outer")
    u = F.coalesce("units_last_28d", F.lit(0))
    forecast = exact_ratio(u * HORIZON_DAYS, F.lit(WINDOW_DAYS), 2)
    return joined.select(
        "product_id",
        u.alias("units_last_28d"),
        exact_ratio(u, F.lit(WINDOW_DAYS), 4).alias("daily_rate"),
        forecast.alias("forecast_next_7d"),
        "quantity_held",
        (F.coalesce(F.col("quantity_held"), F.lit(0)) < forecast).alias("restock_needed"),
    )


def demand_forecast_backtest(p: DataFrame) -> DataFrame:
    """The weekly forecast held against every past week with four full weeks before it.

    Weeks end on the last purchase day and every seventh day before. Columns:
    week_start, products (with sales in the week or the four weeks before),
    actual_units, forecast_units (a quarter of those four weeks), absolute_error
    (summed over products) and error_pct of the actual units.

    Each product's sales of a week count once as that week's actual units and
    once towards the forecast of each of the next four, so products without
    sales need no rows.
    """
    days = p.where("purchased_at IS NOT NULL").select("product_id", utc_date().alias("day"))
    first, last = (days.select(f("day")).scalar() for f in (F.min, F.max))
    weeks_ago = F.floor(F.datediff(last, F.col("day")) / HORIZON_DAYS).cast("int")
    weekly = days.where("product_id IS NOT NULL").groupBy("product_id", weeks_ago.alias("week")).agg(
        F.count(F.lit(1)).alias("units")
    )
    averaged = WINDOW_DAYS // HORIZON_DAYS
    each = weekly.select("product_id", "units", "week", F.explode(F.sequence(F.lit(0), F.lit(averaged))).alias("later"))
    held = each.groupBy("product_id", (F.col("week") - F.col("later")).alias("week")).agg(
        F.sum(F.when(F.col("later") == 0, F.col("units")).otherwise(0)).alias("actual"),
        F.sum(F.when(F.col("later") > 0, F.col("units")).otherwise(0)).alias("before"),
    )
    start = F.date_sub(last, (F.col("week") + 1) * HORIZON_DAYS - 1)
    held = held.where(F.col("week") >= 0).withColumn("week_start", start)
    error = F.sum(F.abs(F.col("actual") * averaged - F.col("before")))  # in parts of a unit
    return (
        held.where(F.datediff("week_start", first) >= WINDOW_DAYS)
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("products"), F.sum("actual").alias("actual_units"), F.sum("before").alias("before"), error.alias("error"))
        .select(
            "week_start",
            "products",
            "actual_units",
            (F.col("before") / averaged).alias("forecast_units"),
            (F.col("error") / averaged).alias("absolute_error"),
            exact_ratio(F.col("error") * 100, F.col("actual_units") * averaged).alias("error_pct"),
        )
    )
