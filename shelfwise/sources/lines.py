"""Helpers for raw line tables (file_name, line_no, line)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_copy_per_line(files: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): a re-delivered file's copies count once.

    Rows sharing file_name and line_no are identical copies, so grouping on
    the text as well gives the same groups and lets Spark use a hash
    aggregate (with a partial step before the shuffle) instead of sorting.
    """
    return files.groupBy("file_name", "line_no", "line").agg(F.count(F.lit(1)).alias("copies"))


def without_trailing_cr(line: str | Column = "line") -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def without_bom(text: Column) -> Column:
    """The text without a leading byte-order mark."""
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def is_blank(text: Column) -> Column:
    """True for empty or white-space-only text (Unicode white space)."""
    return text.rlike(r"(?U)\A\s*\z")


def file_date_of(file_name: str | Column = "file_name") -> Column:
    """The yyyy-mm-dd date written in a file name, as a date."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
