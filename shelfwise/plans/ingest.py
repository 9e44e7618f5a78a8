"""Load raw purchase files into the purchases table, each line exactly once.

The table is Parquet partitioned by file_date, so later jobs that read a
date range prune whole folders. Corrupt lines are still loaded (each is a
unit sold) and are also written to a quarantine table with file name, line
number, original text and reason, for correction and resending.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.tables import commit, new_batch_id, next_seq, read_or_empty
from shelfwise.sources.lines import file_date_of
from shelfwise.sources.purchase_files import PARSED_COLUMNS, parse_lines

LEDGER_SCHEMA = "file_name string, batch_id string, seq long"


def _paths(target: str) -> dict[str, str]:
    return {
        "purchases": os.path.join(target, "purchases"),
        "quarantine": os.path.join(target, "quarantine"),
        "ledger": os.path.join(target, "_loaded_files"),
    }


def load_purchase_files(files: DataFrame, target: str) -> DataFrame:
    """Load every line of ``files`` not loaded into ``target`` before; return the whole table.

    A line is identified by its file's name and its number: a re-delivered file,
    in this batch or a later one, adds nothing, and a file that arrives in parts
    is loaded part by part. Lines are parsed with a declared set of fields,
    never by inferring a schema.
    """
    spark = files.sparkSession
    paths = _paths(target)
    ledger = read_or_empty(spark, paths["ledger"], LEDGER_SCHEMA)
    # Only the dates that arrive are looked up, one value for each day in the batch.
    dates = [row[0] for row in files.select(file_date_of("file_name")).distinct().collect()]
    arriving = F.col("file_date").isin(dates) | F.col("file_date").isNull()
    known = loaded_purchases(spark, target).where(arriving).select("file_name", "line_no")
    new = files.join(known, ["file_name", "line_no"], "left_anti")
    batch = new_batch_id()
    corrupt_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    rows = parse_lines(new).select(*PARSED_COLUMNS, "reason", corrupt_line, F.lit(batch).alias("batch_id"))
    # Rebalancing gathers a date's rows in few files and still splits a large date.
    rows.hint("rebalance", "file_date").write.mode("append").partitionBy("file_date").parquet(paths["purchases"])
    # The lines are parsed once; what follows reads the rows just written.
    written = _purchases(spark, target).where(arriving).filter(F.col("batch_id") == batch)
    if not written.isEmpty():
        written.filter(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "line", "reason", "batch_id"
        ).write.mode("append").parquet(paths["quarantine"])
        commit(spark, paths["ledger"], written.select("file_name").distinct(), batch, next_seq(ledger))
    return loaded_purchases(spark, target)


def _committed(spark, target: str) -> DataFrame:
    ledger = read_or_empty(spark, _paths(target)["ledger"], LEDGER_SCHEMA)
    return ledger.select("batch_id").distinct()


def _purchases(spark, target: str) -> DataFrame:
    return read_or_empty(
        spark,
        _paths(target)["purchases"],
        "file_name string, line_no long, product_id long, item_type string, price double, shop_id long, "
        "payment_type string, location struct<lat: double, lon: double>, purchased_at timestamp, "
        "corrupt boolean, reason string, line string, batch_id string, file_date date",
    )


def loaded_purchases(spark, target: str) -> DataFrame:
    """The committed rows of the purchases table in ``target``."""
    return _purchases(spark, target).join(_committed(spark, target), "batch_id", "left_semi").select(*PARSED_COLUMNS)


def quarantine(spark, target: str) -> DataFrame:
    """The committed quarantine rows in ``target``."""
    table = read_or_empty(
        spark, _paths(target)["quarantine"], "file_name string, line_no long, line string, reason string, batch_id string"
    )
    return table.join(_committed(spark, target), "batch_id", "left_semi").drop("batch_id")
