"""The daily retail report: the eleven analyses over one input, each written as a table.

``run_retail_report`` takes input DataFrames and an output folder, writes
every analysis result to ``<output>/<analysis>`` (replacing an earlier run's)
and returns one row per analysis with its row count, read back from what was
written. ``run_retail_report_from_files`` first loads the raw purchase files
and merges the stock files, so a daily run goes from delivered files to
report tables in one call.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import retail, retail_sql
from shelfwise.plans.ingest import load_purchase_files
from shelfwise.plans.stock_merge import apply_stock_files
from shelfwise.sources.tables import PURCHASE_COLUMNS

ANALYSES = [
    "top_products",
    "item_type_share",
    "top_products_per_item_type",
    "products_above_average_price",
    "top_shop_by_units",
    "top_shop_by_revenue",
    "purchases_with_area",
    "top_area_for_paypal",
    "top_products_per_area",
    "lowest_revenue_area",
    "insufficient_stock",
]


def analyses(p: DataFrame, s: DataFrame, form: str = "dataframe") -> dict[str, DataFrame]:
    """The eleven analyses over ``p`` and ``s``, in DataFrame or SQL form."""
    if form == "sql":
        m = retail_sql
        return {
            "top_products": m.top_products_sql(p),
            "item_type_share": m.item_type_share_sql(p),
            "top_products_per_item_type": m.top_products_per_item_type_sql(p),
            "products_above_average_price": m.products_above_average_price_sql(p),
            "top_shop_by_units": m.top_shop_by_units_sql(p),
            "top_shop_by_revenue": m.top_shop_by_revenue_sql(p),
            "purchases_with_area": m.with_area_sql(p),
            "top_area_for_paypal": m.top_area_for_payment_sql(p, "paypal"),
            "top_products_per_area": m.top_products_per_area_sql(p),
            "lowest_revenue_area": m.lowest_revenue_area_sql(p),
            "insufficient_stock": m.insufficient_stock_sql(p, s),
        }
    return {
        "top_products": retail.top_products(p),
        "item_type_share": retail.item_type_share(p),
        "top_products_per_item_type": retail.top_products_per_item_type(p),
        "products_above_average_price": retail.products_above_average_price(p),
        "top_shop_by_units": retail.top_shop_by_units(p),
        "top_shop_by_revenue": retail.top_shop_by_revenue(p),
        "purchases_with_area": retail.with_area(p),
        "top_area_for_paypal": retail.top_area_for_payment(p, "paypal"),
        "top_products_per_area": retail.top_products_per_area(p),
        "lowest_revenue_area": retail.lowest_revenue_area(p),
        "insufficient_stock": retail.insufficient_stock(p, s),
    }


def run_retail_report(p: DataFrame, s: DataFrame, output: str, form: str = "dataframe") -> DataFrame:
    """Write each analysis to ``output/<name>`` and return (analysis, row_count) per analysis."""
    spark = p.sparkSession
    counts = []
    for name, df in analyses(p, s, form).items():
        path = os.path.join(output, name)
        df.write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("analysis"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)


def run_retail_report_from_files(
    purchase_files: DataFrame, stock_files: DataFrame, state: str, output: str
) -> DataFrame:
    """Load purchase files, merge stock files (both exactly once, under ``state``), then report."""
    purchases = load_purchase_files(purchase_files, os.path.join(state, "purchases")).select(
        *PURCHASE_COLUMNS
    )
    current = apply_stock_files(stock_files, os.path.join(state, "stock")).select("product_id", "quantity")
    return run_retail_report(purchases, current, output)
