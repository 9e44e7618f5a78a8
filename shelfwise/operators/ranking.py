"""Deterministic top-k, overall and per group.

A ranking on a metric alone leaves ties to chance, so every ranking here adds
the group key as a tie-break (ascending, NULL last) and numbers rows with
``row_number``: ranks are never shared and the same input always gives the same
rows. ``orderBy().limit()`` plans as a TakeOrderedAndProject (a per-task top-k,
no full sort), and ``row_number() <= n`` lets Spark cut each group to n rows
before the window's shuffle (WindowGroupLimit).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_then_key(metric: str, keys: Sequence[str]) -> list[Column]:
    """Order by a metric descending (NULL last), then by keys ascending (NULL last)."""
    return [F.desc_nulls_last(metric)] + [F.asc_nulls_last(k) for k in keys]


def asc_then_key(metric: str, keys: Sequence[str]) -> list[Column]:
    """Order by a metric ascending (NULL last), then by keys ascending (NULL last)."""
    return [F.asc_nulls_last(metric)] + [F.asc_nulls_last(k) for k in keys]


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(n)


def number_within(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order``, never shared."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered in ``name``."""
    return number_within(df, groups, order, name).filter(F.col(name) <= n)


def competition_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: 1 plus the number of rows ordered strictly before, so ties share.

    The window has no partition, so call it on an aggregate whose row count has a
    known bound (one row per shop, say), never on raw rows.
    """
    return df.withColumn(name, F.rank().over(Window.orderBy(*order)))
