"""Ready-to-run jobs: each takes a SparkSession and a folder of tables.

A table folder holds ``purchases.parquet``, ``stock.parquet``,
``purchase_files.parquet`` and ``stock_files.parquet``. Every job reads what it
needs from there and returns a DataFrame. Most jobs are lazy; jobs that write
tables (loads, merges, reports) or iterate run Spark jobs at once and write under the session's
``spark.checkpoint.dir``, the folder a cluster shares between executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import (
    assortment,
    breakdowns,
    forecast,
    locations,
    quality,
    repair,
    retail,
    retail_sql,
    sharing,
    shops,
    sketches,
    stock,
    timeline,
)
from shelfwise.plans import ingest, monthly_close, report, stock_merge, upsert
from shelfwise.plans.lineage import fresh_location
from shelfwise.sources import purchase_files, stock_files
from shelfwise.sources.tables import load_table, read_purchases, read_stock


def _p(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_purchases(spark, tables_dir)


def _s(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stock(spark, tables_dir)


def _written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table just written to ``path``, with the columns of ``like`` in order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


# The eleven retail analyses, DataFrame form.


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` products with most units bought; ties to the smaller product_id."""
    return retail.top_products(_p(spark, tables_dir))


def item_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exact item_type value's percentage of all rows, half-up to 2 decimals."""
    return retail.item_type_share(_p(spark, tables_dir))


def top_products_per_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` most bought products in each item type, numbered 1 to n."""
    return retail.top_products_per_item_type(_p(spark, tables_dir))


def products_above_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (product_id, item_type, price) sold above the mean unit price."""
    return retail.products_above_average_price(_p(spark, tables_dir))


def count_products_above_average_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how many rows ``products_above_average_price`` returns."""
    return retail.count_products_above_average_price(_p(spark, tables_dir))


def top_shop_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` shops that sold most units, whatever the price."""
    return retail.top_shop_by_units(_p(spark, tables_dir))


def top_shop_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` shops with the highest revenue rounded to 2 decimals; NULL ranks last."""
    return retail.top_shop_by_revenue(_p(spark, tables_dir))


def purchases_with_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase unchanged, plus ``area``: its longitude band, Area6 if unusable."""
    return retail.with_area(_p(spark, tables_dir))


def purchases_with_area_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``with_area`` computed by a vectorized Python function."""
    return retail.with_area_udf(_p(spark, tables_dir))


def top_area_for_paypal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` areas where ``payment_type`` (exact match) is used most."""
    return retail.top_area_for_payment(_p(spark, tables_dir), "paypal")


def top_products_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` most bought products in each area, numbered; sorted by area and rank."""
    return retail.top_products_per_area(_p(spark, tables_dir))


def lowest_revenue_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` areas with the lowest rounded revenue."""
    return retail.lowest_revenue_area(_p(spark, tables_dir))


def insufficient_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows holding fewer units than were bought of their product."""
    return retail.insufficient_stock(_p(spark, tables_dir), _s(spark, tables_dir))


# The same analyses, SQL form.


def top_products_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``top_products``: the same rows from one Spark SQL statement."""
    return retail_sql.top_products_sql(_p(spark, tables_dir))


def item_type_share_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``item_type_share``: the same rows from one Spark SQL statement."""
    return retail_sql.item_type_share_sql(_p(spark, tables_dir))


def top_products_per_item_type_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``top_products_per_item_type``: the same rows from one Spark SQL statement."""
    return retail_sql.top_products_per_item_type_sql(_p(spark, tables_dir))


def products_above_average_price_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``products_above_average_price``: the same rows from one Spark SQL statement."""
    return retail_sql.products_above_average_price_sql(_p(spark, tables_dir))


def count_products_above_average_price_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``count_products_above_average_price``: the same row from one statement."""
    return retail_sql.count_products_above_average_price_sql(_p(spark, tables_dir))


def top_shop_by_units_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``top_shop_by_units``: the same rows from one Spark SQL statement."""
    return retail_sql.top_shop_by_units_sql(_p(spark, tables_dir))


def top_shop_by_revenue_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``top_shop_by_revenue``: the same rows from one Spark SQL statement."""
    return retail_sql.top_shop_by_revenue_sql(_p(spark, tables_dir))


def purchases_with_area_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``purchases_with_area``: the same rows from one Spark SQL statement."""
    return retail_sql.with_area_sql(_p(spark, tables_dir))


def top_area_for_paypal_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``top_area_for_paypal``: the same rows from one Spark SQL statement."""
    return retail_sql.top_area_for_payment_sql(_p(spark, tables_dir), "paypal")


def top_products_per_area_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``top_products_per_area``: the same rows from one Spark SQL statement."""
    return retail_sql.top_products_per_area_sql(_p(spark, tables_dir))


def lowest_revenue_area_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``lowest_revenue_area``: the same rows from one Spark SQL statement."""
    return retail_sql.lowest_revenue_area_sql(_p(spark, tables_dir))


def insufficient_stock_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL form of ``insufficient_stock``: the same rows from one Spark SQL statement."""
    return retail_sql.insufficient_stock_sql(_p(spark, tables_dir), _s(spark, tables_dir))


# Breakdowns, timelines, quality and stock views.


def payment_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, share of all units and revenue per exact payment_type value."""
    return breakdowns.payment_type_share(_p(spark, tables_dir))


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue for each UTC hour 0 to 23, every hour present."""
    return breakdowns.hourly_sales_profile(_p(spark, tables_dir))


def channel_mix_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online against physical-shop units and revenue in each area."""
    return breakdowns.channel_mix_by_area(_p(spark, tables_dir))


def product_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's units, revenue, unit rank (never shared) and share of units."""
    return breakdowns.product_sales_ranking(_p(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` products with the highest rounded revenue, with their units."""
    return breakdowns.top_products_by_revenue(_p(spark, tables_dir))


def item_type_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exact item_type's revenue and its exact share of all revenue."""
    return breakdowns.item_type_revenue_share(_p(spark, tables_dir))


def shop_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shop's units and revenue with competition ranks (ties share a rank)."""
    return breakdowns.shop_leaderboard(_p(spark, tables_dir))


def area_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue, distinct products and exact-'paypal' use per area."""
    return breakdowns.area_summary(_p(spark, tables_dir))


def payment_mix_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per exact payment_type in each area, with its share of the area."""
    return breakdowns.payment_mix_by_area(_p(spark, tables_dir))


def top_area_per_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each non-NULL payment_type, the area where it is used most."""
    return breakdowns.top_area_per_payment_type(_p(spark, tables_dir))


def top_products_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` most bought products in each shop, numbered."""
    return breakdowns.top_products_per_shop(_p(spark, tables_dir))


def top_shops_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` shops with the highest rounded revenue in each area."""
    return breakdowns.top_shops_per_area(_p(spark, tables_dir))


def item_type_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, priced units, price range and exact mean price per exact item_type."""
    return breakdowns.item_type_price_stats(_p(spark, tables_dir))


def products_above_item_type_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (item_type, product_id, price) sold above their item type's mean price."""
    return breakdowns.products_above_item_type_average(_p(spark, tables_dir))


def item_type_share_standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each standardized item type's units and percentage of all units."""
    return breakdowns.item_type_share_standardized(_p(spark, tables_dir))


def shop_home_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each shop: units, the area with most of its units, that count, and areas sold in."""
    return breakdowns.shop_home_area(_p(spark, tables_dir))


def price_quantiles_by_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact min, median, 90th percentile and max price per exact item_type."""
    return breakdowns.price_quantiles_by_item_type(_p(spark, tables_dir))


def daily_units_by_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per UTC purchase day and exact item_type."""
    return timeline.daily_units_by_item_type(_p(spark, tables_dir))


def daily_revenue_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per UTC purchase day and longitude area."""
    return timeline.daily_revenue_by_area(_p(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per file date and delay in days (file date minus UTC purchase date)."""
    return timeline.late_arrival_report(_p(spark, tables_dir))


def cumulative_revenue_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's revenue per UTC day and its exact running total, both rounded to cents."""
    return timeline.cumulative_revenue_by_shop(_p(spark, tables_dir))


def weekly_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` most bought products in each week starting Monday (UTC)."""
    return timeline.weekly_top_products(_p(spark, tables_dir))


def weekly_revenue_growth_by_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item type's weekly revenue against the week before, as a percentage change."""
    return timeline.weekly_revenue_growth_by_item_type(_p(spark, tables_dir))


def product_item_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products recorded under two or more exact item_type values."""
    return quality.product_item_type_conflicts(_p(spark, tables_dir))


def multi_price_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold at two or more distinct prices, with range and modal price."""
    return quality.multi_price_products(_p(spark, tables_dir))


def purchase_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per check: failing rows and their share of all rows."""
    return quality.purchase_quality_report(_p(spark, tables_dir))


def duplicate_purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of exactly equal rows that occur more than once, with their copy count."""
    return quality.duplicate_purchase_rows(_p(spark, tables_dir))


def standardize_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write purchases with codes standardized, lon_valid and area added, by file date; return what was written."""
    path = fresh_location(spark, "standardized_purchases")
    quality.write_standardized(_p(spark, tables_dir), path)
    return _written(spark, path, quality.standardize_purchases(_p(spark, tables_dir)))


def stock_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stocked or bought product with units held, units bought and shortfall."""
    return stock.stock_coverage(_p(spark, tables_dir), _s(spark, tables_dir))


def unsold_stocked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocked products never bought, with their stock rows and units held."""
    return stock.unsold_stocked_products(_p(spark, tables_dir), _s(spark, tables_dir))


def products_missing_from_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bought products with no stock row at all, with units bought."""
    return stock.products_missing_from_stock(_p(spark, tables_dir), _s(spark, tables_dir))


def stock_shortfall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: stock rows, stocked, bought, short and missing products, total shortfall."""
    return stock.stock_shortfall_summary(_p(spark, tables_dir), _s(spark, tables_dir))


def days_of_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days each stocked product's units would last at its average daily sales."""
    return stock.days_of_cover(_p(spark, tables_dir), _s(spark, tables_dir))


# Raw purchase and stock files.


def _pf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "purchase_files")


def _sf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "stock_files")


def quarantine_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing validation, with file, line number, original text and reason."""
    return purchase_files.quarantined_lines(_pf(spark, tables_dir))


def purchase_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: deliveries, distinct lines, blank, loaded and corrupt lines."""
    return purchase_files.purchase_file_reconciliation(_pf(spark, tables_dir))


def purchase_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schema a reader with inference would find: one row per field path and type."""
    return purchase_files.purchase_schema_inference(_pf(spark, tables_dir))


def merge_stock_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per validly reported product: its latest quantity and that file's date (as_of)."""
    return stock_merge.apply_stock_files(_sf(spark, tables_dir), fresh_location(spark, "current_stock"))


def quarantine_stock_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines (not header, not blank, not valid) with their original text."""
    return stock_files.quarantined_stock_lines(_sf(spark, tables_dir))


def stock_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and file date: the reported level, the previous reported level and the change."""
    path = fresh_location(spark, "stock_level_history")
    stock_files.write_stock_level_history(_sf(spark, tables_dir), path)
    return _written(spark, path, stock_files.stock_level_history(_sf(spark, tables_dir)))


def stock_file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: data lines, blank, valid and rejected lines, and distinct products reported."""
    return stock_files.stock_file_reconciliation(_sf(spark, tables_dir))


def stock_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names from the header and the narrowest type holding every non-empty value."""
    return stock_files.stock_schema_inference(_sf(spark, tables_dir))


def insufficient_current_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose current merged stock level is below the units bought."""
    current = stock_files.current_stock(_sf(spark, tables_dir))
    return stock.insufficient_current_stock(_p(spark, tables_dir), current)


# Sketches, samples, location models and forecasts.


def approx_distinct_products_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: exact units and the number of distinct non-NULL products."""
    return sketches.approx_distinct_products_per_area(_p(spark, tables_dir))


def approx_distinct_products_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop: exact units and the number of distinct non-NULL products sold."""
    return sketches.approx_distinct_products_per_shop(_p(spark, tables_dir))


def approx_price_quantiles_by_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact item_type: priced units and approximate median and 90th percentile price."""
    return sketches.approx_price_quantiles_by_item_type(_p(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least ``support`` of all units, with estimated unit counts."""
    return sketches.approx_top_products(_p(spark, tables_dir))


def sample_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Bernoulli sample: each row kept independently with probability ``fraction``."""
    return sketches.sample_purchases(_p(spark, tables_dir))


def preview_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ``n`` rows of the table, unchanged: a first look before analysis."""
    return sketches.preview_purchases(_p(spark, tables_dir))


def balanced_longitude_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bands`` longitude bands holding equal numbers of purchases."""
    return locations.balanced_longitude_bands(_p(spark, tables_dir))


def location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k geographic clusters of purchase locations (Lloyd's k-means on lon/lat degrees)."""
    return locations.location_clusters(_p(spark, tables_dir))


def demand_forecast_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product bought or stocked: recent units, daily rate, next-week forecast, stock held."""
    return forecast.demand_forecast_per_product(_p(spark, tables_dir), _s(spark, tables_dir))


def demand_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly demand forecast held against every past week."""
    return forecast.demand_forecast_backtest(_p(spark, tables_dir))


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue by month, area, item type and payment type, with every level of subtotal."""
    return breakdowns.sales_subtotals(_p(spark, tables_dir))


def product_abc_xyz_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's class by share of revenue and by steadiness of weekly sales."""
    return assortment.product_abc_xyz_classes(_p(spark, tables_dir))


def online_demand_by_nearest_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online purchases per nearest physical shop, with their revenue and mean distance."""
    return shops.online_demand_by_nearest_shop(_p(spark, tables_dir))


def stock_movement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported stock level against the one before it and the units sold in between."""
    levels = stock_files.stock_level_history(_sf(spark, tables_dir))
    return stock.stock_movement_reconciliation(_p(spark, tables_dir), levels)


def allocate_stock_to_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's stock shared out among its shops in proportion to their sales, in whole units."""
    return stock.allocate_stock_to_shops(_p(spark, tables_dir), _s(spark, tables_dir))


def restock_order_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units to order of each product so that stock covers four weeks at the latest rate of sales."""
    return stock.restock_order_plan(_p(spark, tables_dir), stock_files.current_stock(_sf(spark, tables_dir)))


def shop_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days without sales in shops that usually sell: closed shops, broken tills or missing data."""
    return timeline.shop_outages(_p(spark, tables_dir))


# Jobs that write tables under the session's checkpoint folder.


def close_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book all purchases by month in a new table, late ones in a month still open; return the months."""
    target = fresh_location(spark, "monthly_revenue")
    monthly_close.book_new_files(_p(spark, tables_dir), target)
    return monthly_close.monthly_revenue(spark, target)


def repair_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write purchases with their gaps filled from like sales, by file date; return what was written."""
    path = fresh_location(spark, "repaired_purchases")
    repair.write_repaired(_p(spark, tables_dir), path)
    return _written(spark, path, repair.repair_purchases(_p(spark, tables_dir)))


def shareable_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write purchases with buyers' locations coarsened, for partners; return what was written."""
    path = fresh_location(spark, "shareable_purchases")
    sharing.write_shareable(_p(spark, tables_dir), path)
    return _written(spark, path, sharing.shareable_purchases(_p(spark, tables_dir)))


def ingest_purchase_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw purchase files into a new purchases table, each file once; return its rows."""
    return ingest.load_purchase_files(_pf(spark, tables_dir), fresh_location(spark, "purchase_load"))


def retail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each analysis to ``output/<name>`` and return (analysis, row_count) per analysis."""
    return report.run_retail_report(
        _p(spark, tables_dir), _s(spark, tables_dir), fresh_location(spark, "retail_report")
    )


def retail_report_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load purchase files, merge stock files (both exactly once, under ``state``), then report."""
    return report.run_retail_report_from_files(
        _pf(spark, tables_dir),
        _sf(spark, tables_dir),
        fresh_location(spark, "daily_state"),
        fresh_location(spark, "daily_report"),
    )


def upsert_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge purchases into a new per-product totals table, one file date after the other; return the totals."""
    target = fresh_location(spark, "product_totals")
    upsert.merge_one_date_at_a_time(_p(spark, tables_dir), target)
    return upsert.product_totals(spark, target)


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's modal unit price per UTC purchase day, against its previous selling day."""
    return timeline.product_price_history(_p(spark, tables_dir))
