"""Apply daily stock files to the current stock table as upserts keyed by product_id.

Valid lines are merged with the current table by taking, per product, the line
with the latest (file date, file name, line number). That order is total, so a
run applying several days at once gives the same table as applying them day by
day, a line applied twice changes nothing, and a file may arrive in parts. Every run writes a new version of the
table and commits it in a ledger; readers take the newest committed version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.tables import commit, new_batch_id, next_seq, read_or_empty
from shelfwise.sources.stock_files import classify_lines

LEDGER_SCHEMA = "file_name string, batch_id string, seq long"
QUARANTINE_SCHEMA = "file_name string, line_no long, line string, batch_id string"
CURRENT_SCHEMA = "product_id long, quantity int, file_date date, file_name string, line_no long"


def _paths(target: str) -> dict[str, str]:
    return {
        "versions": os.path.join(target, "current"),
        "quarantine": os.path.join(target, "quarantine"),
        "ledger": os.path.join(target, "_applied_files"),
    }


def _latest_version(spark, target: str) -> DataFrame:
    paths = _paths(target)
    ledger = read_or_empty(spark, paths["ledger"], LEDGER_SCHEMA)
    top = ledger.orderBy(F.desc("seq")).select("batch_id").first()
    if top is None:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return spark.read.schema(CURRENT_SCHEMA).parquet(os.path.join(paths["versions"], top["batch_id"]))


def apply_stock_files(files: DataFrame, target: str) -> DataFrame:
    """Apply the lines of ``files`` to the table in ``target``; return product_id, quantity, as_of.

    Rejected lines go to the quarantine, each once however often it is delivered.
    """
    spark = files.sparkSession
    paths = _paths(target)
    ledger = read_or_empty(spark, paths["ledger"], LEDGER_SCHEMA)
    if not files.isEmpty():
        batch = new_batch_id()
        lines = classify_lines(files)
        known = quarantine(spark, target).select("file_name", "line_no")
        lines.filter(~F.col("blank") & ~F.col("valid")).join(known, ["file_name", "line_no"], "left_anti").select(
            "file_name", "line_no", "line", F.lit(batch).alias("batch_id")
        ).write.mode("append").parquet(paths["quarantine"])
        fresh = lines.filter("valid").select("product_id", "quantity", "file_date", "file_name", "line_no")
        both = _latest_version(spark, target).unionByName(fresh)
        merged = both.groupBy("product_id").agg(
            F.max_by(F.struct("quantity", "file_date", "file_name", "line_no"),
                     F.struct("file_date", "file_name", "line_no")).alias("w")
        ).select("product_id", "w.quantity", "w.file_date", "w.file_name", "w.line_no")
        merged.write.parquet(os.path.join(paths["versions"], batch))
        commit(spark, paths["ledger"], files.select("file_name").distinct(), batch, next_seq(ledger))
    return current_stock_table(spark, target)


def quarantine(spark, target: str) -> DataFrame:
    """The committed rejected lines in ``target``: file_name, line_no, line."""
    table = read_or_empty(spark, _paths(target)["quarantine"], QUARANTINE_SCHEMA)
    committed = read_or_empty(spark, _paths(target)["ledger"], LEDGER_SCHEMA).select("batch_id").distinct()
    return table.join(committed, "batch_id", "left_semi").drop("batch_id")


def current_stock_table(spark, target: str) -> DataFrame:
    """The newest committed stock levels: product_id, quantity, as_of."""
    return _latest_version(spark, target).select(
        "product_id", "quantity", F.col("file_date").alias("as_of")
    )
