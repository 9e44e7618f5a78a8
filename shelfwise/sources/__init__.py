"""Readers for purchases and stock: Parquet tables, JSON Lines and CSV files, raw line tables."""

from shelfwise.sources.tables import (
    PURCHASE_COLUMNS,
    PURCHASE_SCHEMA,
    STOCK_SCHEMA,
    load_table,
    read_purchases,
    read_purchases_json,
    read_stock,
    read_stock_csv,
)

__all__ = [
    "PURCHASE_COLUMNS",
    "PURCHASE_SCHEMA",
    "STOCK_SCHEMA",
    "load_table",
    "read_purchases",
    "read_purchases_json",
    "read_stock",
    "read_stock_csv",
]
