"""Command-line entry points for scheduled runs.

    python -m shelfwise report --tables DIR --output DIR [--form sql]
    python -m shelfwise daily --tables DIR --state DIR --output DIR

``report`` runs the eleven retail analyses over ``DIR/purchases.parquet`` and
``DIR/stock.parquet`` and writes each result to ``OUTPUT/<analysis>``.
``daily`` loads ``DIR/purchase_files.parquet`` and merges
``DIR/stock_files.parquet`` into the state folder (each file once, however
often it is run), then writes the report. Both print the row counts.
The session comes from ``spark-submit`` or a local default.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfwise.plans import report
from shelfwise.sources.tables import load_table, read_purchases, read_stock


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwise")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run the eleven analyses over purchase and stock tables")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--output", required=True)
    rep.add_argument("--form", choices=["dataframe", "sql"], default="dataframe")
    daily = sub.add_parser("daily", help="load raw files, merge stock, then report")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--state", required=True)
    daily.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelfwise-{args.command}").getOrCreate()
    if args.command == "report":
        counts = report.run_retail_report(
            read_purchases(spark, args.tables), read_stock(spark, args.tables), args.output, args.form
        )
    else:
        counts = report.run_retail_report_from_files(
            load_table(spark, args.tables, "purchase_files"),
            load_table(spark, args.tables, "stock_files"),
            args.state,
            args.output,
        )
    for row in counts.collect():
        print(f"{row['analysis']}\t{row['row_count']}")


if __name__ == "__main__":
    main()
