"""Keep per-product totals current by merging each file date into a totals table.

Each run reads only the purchases of file dates not merged before (a
partition-pruned read when purchases are partitioned by file_date), reduces
them to one row per product, and merges that with the current totals: units
and the exact revenue add up, first and last file dates take the min and
max. The file dates handled are committed in a ledger with the new version,
so merging a date again changes nothing and a stopped run resumes from the
last committed date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import money, revenue
from shelfwise.plans.tables import commit, new_batch_id, read_or_empty

LEDGER_SCHEMA = "file_date date, batch_id string, seq long"
STATE_SCHEMA = (
    "product_id long, units long, revenue decimal(38,6), first_file_date date, last_file_date date"
)


def _paths(target: str) -> dict[str, str]:
    return {"versions": os.path.join(target, "totals"), "ledger": os.path.join(target, "_merged_dates")}


def _newest(spark, target: str) -> tuple[str | None, int]:
    """The batch and sequence number of the last commit (None and 0 before the first)."""
    ledger = read_or_empty(spark, _paths(target)["ledger"], LEDGER_SCHEMA)
    top = ledger.orderBy(F.desc("seq")).select("batch_id", "seq").first()
    return (None, 0) if top is None else (top["batch_id"], top["seq"])


def _version(spark, target: str, batch: str | None) -> DataFrame:
    if batch is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(os.path.join(_paths(target)["versions"], batch))


def _pending(p: DataFrame, target: str) -> DataFrame:
    ledger = read_or_empty(p.sparkSession, _paths(target)["ledger"], LEDGER_SCHEMA)
    return p.select("file_date").distinct().join(ledger.select("file_date"), "file_date", "left_anti")


def _reduced(p: DataFrame, dates: DataFrame, *keys: str) -> DataFrame:
    """The totals per product (and ``keys``) of the purchases of ``dates``."""
    # distinct file dates, at most one per day of the period: a bounded broadcast
    return p.join(F.broadcast(dates), "file_date", "left_semi").groupBy("product_id", *keys).agg(
        F.count(F.lit(1)).alias("units"),
        revenue().cast("decimal(38,6)").alias("revenue"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
    )


def _merge(reduced: DataFrame, dates: DataFrame, target: str, before: str | None, seq: int) -> str:
    """Add ``reduced``, the totals of ``dates``, to version ``before``; return the new version."""
    spark = reduced.sparkSession
    batch = new_batch_id()
    merged = _version(spark, target, before).unionByName(reduced).groupBy("product_id").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
        F.min("first_file_date").alias("first_file_date"),
        F.max("last_file_date").alias("last_file_date"),
    )
    merged.write.parquet(os.path.join(_paths(target)["versions"], batch))
    commit(spark, _paths(target)["ledger"], dates, batch, seq)
    return batch


def merge_file_dates(p: DataFrame, target: str, dates: list | None = None) -> None:
    """Merge the purchases of pending file dates (or only ``dates``) into the totals in one step."""
    pending = _pending(p, target)
    if dates is not None:
        pending = pending.filter(F.col("file_date").isin(dates))
    if pending.isEmpty():
        return
    before, seq = _newest(p.sparkSession, target)
    _merge(_reduced(p, pending), pending, target, before, seq + 1)


def merge_one_date_at_a_time(p: DataFrame, target: str) -> None:
    """Merge pending file dates one by one, in ascending order (one commit each).

    One pass over the purchases writes each date's totals; every step reads its
    own date's. The list of dates has at most one entry per day.
    """
    spark = p.sparkSession
    batch, seq = _newest(spark, target)
    pending = _pending(p, target)
    dates = [row["file_date"] for row in pending.orderBy("file_date").collect()]
    if not dates:
        return
    daily = os.path.join(target, "daily", new_batch_id())
    _reduced(p, pending, "file_date").hint("rebalance", "file_date").write.partitionBy("file_date").parquet(daily)
    totals = spark.read.schema(STATE_SCHEMA + ", file_date date").parquet(daily)
    for date in dates:
        seq += 1
        day = F.lit(date)
        of_day = totals.filter(F.col("file_date") == day).drop("file_date")
        batch = _merge(of_day, spark.range(1).select(day.alias("file_date")), target, batch, seq)


def product_totals(spark, target: str) -> DataFrame:
    """The current totals: product_id, units, revenue (rounded), first and last file date."""
    return _version(spark, target, _newest(spark, target)[0]).select(
        "product_id", "units", money("revenue").alias("revenue"), "first_file_date", "last_file_date"
    )
