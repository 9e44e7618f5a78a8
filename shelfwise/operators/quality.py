"""Data quality: conflicting codes, multiple prices, check counts, exact duplicates, standardization.

Purchases arrive dirty: codes in several spellings, NaN or negative prices,
impossible longitudes, repeated rows and late files. These jobs measure that
and produce a standardized copy; none of them drops or repairs rows silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import area_of, lon_is_valid, percent, unit_price, utc_date
from shelfwise.functions.text import standardize_code
from shelfwise.sources.tables import PURCHASE_COLUMNS

def _units():
    """Aggregate: rows in the group, each row one unit."""
    return F.count(F.lit(1))

# Payment codes as the shops are asked to send them.
CANONICAL_PAYMENT_TYPES = ["card", "cash", "paypal", "wallet", "transfer", "gift_card"]


def product_item_type_conflicts(p: DataFrame) -> DataFrame:
    """Products recorded under two or more exact item_type values.

    ``item_types`` is sorted by code point (Spark compares strings by UTF-8
    bytes, which is the same order); ``top_item_type`` has the most rows, ties
    to the first in that order. Per-product lists hold distinct variants only.
    """
    g = (
        p.filter(F.col("product_id").isNotNull() & F.col("item_type").isNotNull())
        .groupBy("product_id", "item_type")
        .agg(_units().alias("_c"))
    )
    per_product = g.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.sort_array(F.collect_list("item_type")).alias("item_types"),
        F.min(F.struct(-F.col("_c"), F.col("item_type"))).getField("item_type").alias("top_item_type"),
    )
    return per_product.filter(F.col("variant_count") >= 2)


def multi_price_products(p: DataFrame) -> DataFrame:
    """Products sold at two or more distinct prices, with range and modal price."""
    g = (
        p.select("product_id", unit_price().alias("price"))
        .filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_id", "price")
        .agg(_units().alias("_c"))
    )
    per_product = g.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("price_count"),
        F.min("price").cast("double").alias("min_price"),
        F.max("price").cast("double").alias("max_price"),
        F.min(F.struct(-F.col("_c"), F.col("price"))).getField("price").cast("double").alias("modal_price"),
    )
    return per_product.filter(F.col("price_count") >= 2)


def _equal_rows(p: DataFrame, cols: list[str], copies: str) -> DataFrame:
    """Groups of equal rows with their number as ``copies``.

    Hardly any row repeats, so a task that counts what it reads holds nearly all
    of it. Dealing the rows into parts of even size first keeps that small,
    however large the files are and however often one row occurs.
    """
    dealt = p.select(*cols, F.xxhash64(*cols).alias("_dealt_by")).hint("rebalance", "_dealt_by")
    return dealt.groupBy(*cols).agg(_units().alias(copies))


def _quality_checks() -> list[tuple[str, F.Column]]:
    lon = F.col("location.lon")
    price = F.col("price")
    return [
        ("product_id_null", F.col("product_id").isNull()),
        ("item_type_null", F.col("item_type").isNull()),
        ("price_null", price.isNull()),
        ("price_nan", F.isnan(price)),
        ("price_not_positive", price <= 0),
        ("shop_id_null", F.col("shop_id").isNull()),
        ("payment_type_null", F.col("payment_type").isNull()),
        (
            "payment_type_not_canonical",
            F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(CANONICAL_PAYMENT_TYPES),
        ),
        ("location_null", F.col("location").isNull()),
        ("lon_invalid", F.col("location").isNotNull() & ~lon_is_valid(lon)),
        ("purchased_at_null", F.col("purchased_at").isNull()),
        ("late_arrival", F.datediff(F.col("file_date"), utc_date()) > 1),
    ]


def purchase_quality_report(p: DataFrame) -> DataFrame:
    """One row per check: failing rows and their share of all rows.

    Equal rows are grouped once; each check then counts a group as often as its
    row occurs, so one pass over the table serves all checks.
    """
    checks = _quality_checks()
    groups = _equal_rows(p, p.columns, "_copies")
    copies = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("_copies"))), F.lit(0))
    counts = groups.agg(
        copies(F.lit(True)).alias("_rows"),
        (copies(F.lit(True)) - _units()).alias("repeated_row"),
        *[copies(cond).alias(name) for name, cond in checks],
    )
    names = [name for name, _ in checks] + ["repeated_row"]
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("bad_rows")) for n in names])
        ).alias("_c"),
    )
    return stacked.select(
        F.col("_c.check_name").alias("check_name"),
        F.col("_c.bad_rows").cast("long").alias("bad_rows"),
        F.coalesce(percent(F.col("_c.bad_rows"), F.col("_rows")), F.lit(0.0)).alias("bad_pct"),
    )


def duplicate_purchase_rows(p: DataFrame) -> DataFrame:
    """Groups of exactly equal rows that occur more than once, with their copy count.

    NULL equals NULL and NaN equals NaN, as in Spark's grouping.
    """
    cols = [c for c in PURCHASE_COLUMNS if c in p.columns]
    return _equal_rows(p, cols, "copies").filter(F.col("copies") > 1)


def standardize_purchases(p: DataFrame) -> DataFrame:
    """Purchases with codes standardized, NaN prices as NULL, lon_valid and area added.

    item_type and payment_type are NFC-normalized, trimmed and lower-cased, an
    empty result becoming NULL; inner spaces and spellings are kept.
    """
    price = F.col("price")
    return p.select(
        "product_id",
        standardize_code("item_type").alias("item_type"),
        F.when(~F.isnan(price), price).alias("price"),
        "shop_id",
        standardize_code("payment_type").alias("payment_type"),
        "location",
        "purchased_at",
        "file_date",
        lon_is_valid().alias("lon_valid"),
        area_of().alias("area"),
    )


def write_standardized(p: DataFrame, path: str) -> None:
    """Write the standardized purchases as Parquet partitioned by file_date, replacing ``path``."""
    standardize_purchases(p).hint("rebalance", "file_date").write.mode("overwrite").partitionBy("file_date").parquet(path)
