"""Revenue booked by month, where a closed month never changes.

A month stays open for files dated up to the fifth day of the next month. What
arrives later is booked in the earliest month still open and shown apart. Every
load appends the sums of its new file dates to the bookings and commits the
dates in a ledger; since no row is ever booked in a closed month, the bookings of
closed months stay as written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import money, revenue, unit_price, utc_date
from shelfwise.plans.tables import commit, new_batch_id, next_seq, read_or_empty

#: The last day of the next month whose files still count for a month.
CLOSING_DAY = 5

LEDGER_SCHEMA = "file_date date, batch_id string, seq long"
BOOKED_SCHEMA = (
    "shop_id long, units long, revenue decimal(38,6), late_units long, late_revenue decimal(38,6), batch_id string, month date"
)


def book_new_files(p: DataFrame, target: str, closing_day: int = CLOSING_DAY) -> None:
    """Book the purchases of file dates that ``target`` has not seen; a date booked before changes nothing."""
    spark = p.sparkSession
    ledger = read_or_empty(spark, _ledger(target), LEDGER_SCHEMA)
    pending = p.select("file_date").distinct().join(ledger, "file_date", "left_anti")
    if pending.isEmpty():
        return
    own = F.trunc(F.coalesce(utc_date(), F.col("file_date")), "month")
    # the month before a file's own is open until the closing day
    earliest = F.trunc(F.add_months("file_date", F.when(F.dayofmonth("file_date") <= closing_day, -1).otherwise(0)), "month")
    late = own < earliest
    batch = new_batch_id()
    # pending holds one row per day of the period at most: a bounded broadcast
    booked = (
        p.join(F.broadcast(pending), "file_date", "left_semi")
        .select("shop_id", "price", F.greatest(own, earliest).alias("month"), late.alias("late"))
        .groupBy("month", "shop_id")
        .agg(
            F.count(F.lit(1)).alias("units"),
            revenue().cast("decimal(38,6)").alias("revenue"),
            F.count_if("late").alias("late_units"),
            F.sum(F.when(F.col("late"), unit_price())).cast("decimal(38,6)").alias("late_revenue"),
        )
    )
    booked = booked.withColumn("batch_id", F.lit(batch)).hint("rebalance", "month")
    booked.write.mode("append").partitionBy("month").parquet(os.path.join(target, "bookings"))
    commit(spark, _ledger(target), pending, batch, next_seq(ledger))


def monthly_revenue(spark: SparkSession, target: str) -> DataFrame:
    """The committed bookings: month, shop_id, units, revenue, late_units and late_revenue."""
    committed = read_or_empty(spark, _ledger(target), LEDGER_SCHEMA).select("batch_id").distinct()
    booked = read_or_empty(spark, os.path.join(target, "bookings"), BOOKED_SCHEMA).join(committed, "batch_id", "left_semi")
    return booked.groupBy("month", "shop_id").agg(
        F.sum("units").alias("units"),
        money(F.sum("revenue")).alias("revenue"),
        F.sum("late_units").alias("late_units"),
        money(F.sum("late_revenue")).alias("late_revenue"),
    )


def _ledger(target: str) -> str:
    return os.path.join(target, "_booked_dates")
