"""Running totals and row numbers over a total order, without a single-task window.

``Window.orderBy`` without ``partitionBy`` moves every row to one task. Here
the rows are range-partitioned on the order instead, so each task holds one
contiguous slice; a running sum is computed inside each slice, and the totals
of earlier slices (one small row per slice and group) are added as offsets.
The partitioned rows are checkpointed first, so the slice ids the offsets are
keyed on are fixed even if an executor is lost and work is redone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.lineage import cut_lineage


def running_sum(
    df: DataFrame,
    order: Sequence[Column],
    weight: str | Column,
    out: str = "running",
    groups: Sequence[str] = (),
    num_slices: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows up to and including this one.

    Rows are ordered by ``order`` within each group of ``groups`` (NULL groups
    included). Ties in ``order`` are broken arbitrarily, so give a total order
    when row numbers must be reproducible.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    keyed = df.withColumn("_w", w)
    sort_keys = [F.asc_nulls_first(g) for g in groups] + list(order)
    slices = num_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keyed.repartitionByRange(slices, *sort_keys).withColumn("_slice", F.spark_partition_id())
    ranged = cut_lineage(ranged)

    inside = Window.partitionBy("_slice", *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local", F.sum("_w").over(inside))

    totals = ranged.groupBy("_slice", *groups).agg(F.sum("_w").alias("_t"))
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"),
    )
    cond = [local["_slice"] == offsets["_o_slice"]] + [
        local[g].eqNullSafe(offsets[f"_o_{g}"]) for g in groups
    ]
    joined = local.join(offsets, reduce(lambda a, b: a & b, cond), "inner")
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop(
        "_w", "_slice", "_local", "_offset", "_o_slice", *[f"_o_{g}" for g in groups]
    )


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "row_number") -> DataFrame:
    """Add ``out``: 1, 2, ... over the whole table in ``order`` (a total order)."""
    return running_sum(df, order, F.lit(1), out).withColumn(out, F.col(out).cast("int"))
