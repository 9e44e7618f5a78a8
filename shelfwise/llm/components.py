"""Connected components of an edge table, as Spark joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.lineage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a long, b long) can reach: (node, component).

    Every round hooks each node to its smallest neighbour, follows that hook
    once more and puts the result in place of the node, in the edges and in the
    answer so far. Edges inside a merged group fall away, so the rounds work on
    ever fewer edges and their number grows with the logarithm of the longest
    chain. A node with very many edges costs one partial minimum in each task.
    An empty table gives an empty table.
    """
    left = cut_lineage(
        edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    found = None
    while not left.isEmpty():
        ends = left.select(F.col("a").alias("node"), F.col("b").alias("other")).union(left.select("b", "a"))
        hook = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("up"))
        hook = cut_lineage(hook)
        above = hook.select(F.col("node").alias("up"), F.col("up").alias("top"))
        jump = cut_lineage(hook.join(above, "up").select("node", "top"))
        if found is None:
            found = jump.withColumnRenamed("top", "component")
        else:
            to = jump.select(F.col("node").alias("component"), "top")
            found = found.join(to, "component", "left").select(
                "node", F.coalesce("top", "component").alias("component")
            )
        found = cut_lineage(found)
        a, b = jump.toDF("a", "new_a"), jump.toDF("b", "new_b")
        left = cut_lineage(
            left.join(a, "a")
            .join(b, "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
        )
    return found if found is not None else left.toDF("node", "component")
