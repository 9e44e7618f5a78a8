"""Purchase and stock readers.

The analyses take any DataFrame with the purchase columns. These readers load
them from a table folder of Parquet files (the normal case), from JSON Lines
purchase files or from stock CSV files. File readers use a declared schema by
default, which saves Spark a full pass over the data to infer one; inference
stays available for exploring new deliveries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("shop_id", T.LongType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField(
            "location",
            T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]),
        ),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField("file_date", T.DateType()),
    ]
)
PURCHASE_COLUMNS = [f.name for f in PURCHASE_SCHEMA.fields]

STOCK_SCHEMA = T.StructType(
    [T.StructField("product_id", T.LongType()), T.StructField("quantity", T.IntegerType())]
)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` (a file or a directory)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchases table, one row per unit bought."""
    return load_table(spark, tables_dir, "purchases")


def read_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock snapshot table, one row per product as exported."""
    return load_table(spark, tables_dir, "stock")


def read_purchases_json(
    spark: SparkSession, path: str, infer: bool = False, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read JSON Lines purchase files (a file, a folder or a glob).

    With ``infer=False`` the declared purchase schema is used and unknown fields
    are dropped; with ``infer=True`` Spark infers a schema from every line and
    keeps every field. A malformed line still becomes a row (all NULL) in the
    default PERMISSIVE mode, because every line is one unit sold.
    """
    reader = spark.read.option("mode", mode)
    if not infer:
        reader = reader.schema(PURCHASE_SCHEMA)
    return reader.json(path)


def read_stock_csv(
    spark: SparkSession, path: str, infer: bool = False, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read stock CSV files with a ``product_id,quantity`` header."""
    reader = spark.read.option("header", True).option("mode", mode)
    reader = reader.option("inferSchema", True) if infer else reader.schema(STOCK_SCHEMA)
    return reader.csv(path)
