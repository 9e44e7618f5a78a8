"""Streams that hold purchases against stock and stay right however late or mixed rows arrive.

Both keep units per product and purchase day, which late rows only add to, and
derive what they publish anew for the parts of the table that a batch touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import utc_date
from shelfwise.sources.stock_files import valid_stock_lines
from shelfwise.streaming import epoch_table
from shelfwise.streaming.files import read_line_landing
from shelfwise.streaming.parted_table import PartedTable
from shelfwise.streaming.purchases import ALERT_SCHEMA, read_landing, run_stream

DAILY_UNITS_SCHEMA = "product_id long, day date, units long"


def _daily_units(purchases: DataFrame) -> DataFrame:
    """Units per product and UTC purchase day; rows without either are left out."""
    timed = purchases.where("product_id IS NOT NULL AND purchased_at IS NOT NULL")
    return timed.groupBy("product_id", utc_date().alias("day")).agg(F.count(F.lit(1)).alias("units"))


def stock_alerts(daily_units: DataFrame, stock: DataFrame) -> DataFrame:
    """The day on which each stock row's product had first sold more than its quantity, one row per alert.

    ``stock`` needs product_id and quantity; a row without a quantity never
    alerts, and a negative one alerts on the product's first purchase day.
    """
    held = stock.where("quantity IS NOT NULL").select(
        F.col("product_id").cast("long").alias("product_id"), F.col("quantity").cast("int").alias("quantity_in_stock")
    )
    # Merge joins: a stream derives alerts with every batch, and a broadcast would send the stock through the driver each time.
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    sold = daily_units.select("product_id", "day", F.sum("units").over(so_far).alias("sold"))
    first = F.min(F.when(F.col("sold") > F.col("quantity_in_stock"), F.struct("day", "sold")))
    alerts = sold.join(held.distinct().hint("merge"), "product_id").groupBy("product_id", "quantity_in_stock").agg(first.alias("first"))
    return alerts.where("first IS NOT NULL").join(held.hint("merge"), ["product_id", "quantity_in_stock"]).select(
        "product_id", "quantity_in_stock", F.col("first.day").alias("alert_date"), F.col("first.sold").alias("units_at_alert")
    )


def stream_stock_alerts_late_rows(
    spark: SparkSession,
    landing: str,
    stock: DataFrame,
    checkpoint: str,
    output: str,
    trigger_once: bool = True,
    files_per_batch: int = 1,
) -> DataFrame:
    """Alerts on the purchase day when a product's units first exceed its stock, corrected as late rows arrive.

    ``output/alerts`` holds the alerts as known after the last batch, and
    ``output/changes/epoch=N`` those that batch N raised or corrected, for
    whoever acts on them. Rows count on their purchase day however late they
    come, so the result does not depend on the order of arrival.
    """
    units = PartedTable(spark, os.path.join(output, "units"), DAILY_UNITS_SCHEMA)
    alerts = PartedTable(spark, os.path.join(output, "alerts"), ALERT_SCHEMA)
    changes = os.path.join(output, "changes")

    def sink(batch: DataFrame, epoch: int) -> None:
        new = _daily_units(batch).persist()
        parts = units.touched(new)
        both = units.read(parts, before=epoch).unionByName(new)
        units.write(both.groupBy("product_id", "day").agg(F.sum("units").alias("units")), epoch)
        new.unpersist()
        alerts.write(stock_alerts(units.read(parts, before=epoch + 1), stock), epoch)
        before, after = alerts.read(parts, before=epoch), alerts.read(parts, before=epoch + 1)
        epoch_table.write(after.distinct().join(before.hint("merge"), after.columns, "left_anti"), changes, epoch)

    run_stream(read_landing(spark, landing, files_per_batch).writeStream.foreachBatch(sink), checkpoint, trigger_once)
    return alerts.read()


#: A product's sales by day, and in one row without a day its last reported level.
_LEVEL = "struct<file_date:date,file_name:string,line_no:bigint,quantity:int>"
_STOCK_STATE_SCHEMA = f"product_id long, day date, units long, level {_LEVEL}"
AVAILABLE_SCHEMA = "product_id long, reported_quantity int, as_of date, units_since long, available long"


def available_stock(state: DataFrame) -> DataFrame:
    """Last reported level less the units sold since, for every product with a level."""
    levels = state.where("day IS NULL").select("product_id", "level")
    since = F.coalesce(F.sum("units"), F.lit(0)).alias("units_since")
    sold = levels.join(state.where("day IS NOT NULL").select("product_id", "day", "units"), "product_id", "left").where(
        F.col("day").isNull() | (F.col("day") > F.col("level.file_date"))
    )
    sold = sold.groupBy("product_id").agg(since)
    return levels.join(sold, "product_id", "left").select(
        "product_id",
        F.col("level.quantity").alias("reported_quantity"),
        F.col("level.file_date").alias("as_of"),
        F.coalesce("units_since", F.lit(0)).alias("units_since"),
        (F.col("level.quantity") - F.coalesce("units_since", F.lit(0))).alias("available"),
    )


def stream_available_stock(
    spark: SparkSession,
    purchase_landing: str,
    stock_landing: str,
    checkpoint: str,
    output: str,
    trigger_once: bool = True,
    files_per_batch: int = 1,
) -> DataFrame:
    """Available stock per reported product, kept current from a stream of purchases and one of stock file lines.

    A level holds at the end of its file's date, and only a later report
    replaces it. Sales up to that day are then dropped from the state, late ones
    too, so the state holds the days since the last report and the result does
    not depend on how the two streams mix. ``output/available`` is rewritten
    with every batch for the parts that it touches.
    """
    state = PartedTable(spark, os.path.join(output, "state"), _STOCK_STATE_SCHEMA)
    published = PartedTable(spark, os.path.join(output, "available"), AVAILABLE_SCHEMA)

    def sink(batch: DataFrame, epoch: int) -> None:
        lines = valid_stock_lines(batch.where("file_name IS NOT NULL").select("file_name", "line_no", "line"))
        level = F.max(F.struct("file_date", "file_name", "line_no", "quantity")).cast(_LEVEL).alias("level")
        new = (
            _daily_units(batch.where("file_name IS NULL"))
            .unionByName(lines.groupBy("product_id").agg(level), allowMissingColumns=True)
            .persist()
        )
        parts = state.touched(new)
        both = state.read(parts, before=epoch).unionByName(new)
        merged = both.groupBy("product_id", "day").agg(F.sum("units").alias("units"), F.max("level").alias("level"))
        as_of = F.max("level.file_date").over(Window.partitionBy("product_id"))
        open_days = F.col("day").isNull() | F.col("as_of").isNull() | (F.col("day") > F.col("as_of"))
        state.write(merged.withColumn("as_of", as_of).where(open_days).drop("as_of"), epoch)
        new.unpersist()
        published.write(available_stock(state.read(parts, before=epoch + 1)), epoch)

    purchases = read_landing(spark, purchase_landing, files_per_batch).select("product_id", "purchased_at")
    lines = read_line_landing(spark, stock_landing, files_per_batch)
    both = purchases.unionByName(lines, allowMissingColumns=True)
    run_stream(both.writeStream.foreachBatch(sink), checkpoint, trigger_once)
    return published.read()
