"""Continuous load of raw purchase files as they land.

The stream reads line tables (file_name, line_no, line) from a landing
folder and hands every micro-batch to the same exactly-once load as the
batch job, so the final table equals a batch load of all files: a file seen
before (a re-delivery) adds nothing, corrupt lines are quarantined, and the
table stays partitioned by file_date. The stream's checkpoint records which
landing files were processed; the load's ledger records which purchase
files were committed, so a restart neither skips nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import ingest

LINE_SCHEMA = "file_name string, line_no long, line string"


def read_line_landing(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The line tables landing in ``landing`` (subfolders included) as a stream."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(landing)
    )


def stream_purchase_files_to_table(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    target: str,
    files_per_batch: int = 1,
    trigger_once: bool = True,
) -> DataFrame:
    """Load landing line files into the purchases table under ``target``; return the table."""
    stream = read_line_landing(spark, landing, files_per_batch)

    def sink(batch: DataFrame, epoch: int) -> None:
        ingest.load_purchase_files(batch, target)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return ingest.loaded_purchases(spark, target)
