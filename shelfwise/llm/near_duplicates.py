"""Groups of near-duplicate documents by one-permutation MinHash and star-shaped candidate edges.

Texts with the same shingles form one class, and only the classes go on. A
signature's slots are hashed into buckets; every bucket links its members to
one or two of them, its centers, so a bucket's candidates grow with its members and
never with their pairs. Candidates are confirmed on the full shingle sets. Where a
bucket also held dissimilar classes, two similar members may both have been
compared with a stranger only: the members of such buckets get a second round
with narrower buckets, which strangers rarely share. Where even those hold several
groups, as in a large family of texts on one template, their members are joined on
their rarest shingles, which finds every link between them. Two texts at the threshold
stay unlinked with a probability of about one in ten thousand, less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import minhash
from shelfwise.llm.arrow import lists, longs, map_texts
from shelfwise.llm.components import connected_components
from shelfwise.llm.words import text_array
from shelfwise.plans.lineage import cut_lineage, fresh_location

SHINGLE_WORDS = 5
SLOTS = 128

#: Slots in a bucket's key and buckets of each document: first for every class, then for the members of mixed buckets.
ROUNDS = ((4, 32), (8, 96))


def near_duplicate_groups(docs: DataFrame, similarity_percent: int = 75) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id and kept.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Two texts are linked when their sets of five-word shingles (A to Z
    in lower case; a shorter text is one shingle) share at least
    ``similarity_percent`` of their union. ``component_id`` is the smallest
    doc_id that links reach and ``kept`` marks the document that bears it.

    Null and wordless texts have no shingles and no links. A row without doc_id
    is grouped like any other, but gives its group no name: where no row of a
    group has a doc_id, component_id is null and all are kept. Rows that repeat
    a doc_id are judged by their own texts. An empty table gives an empty table.
    """
    return _groups(docs, similarity_percent).drop("text_key")


def _groups(docs: DataFrame, similarity_percent: int) -> DataFrame:
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("text").alias("text_key"),
    )
    rows = _stored(spark, map_texts(docs, _bucketed, _BUCKETED), "shingle-buckets")
    leads = cut_lineage(
        rows.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("doc_id").alias("least_id"), F.max("n_shingles").alias("size"), F.min(F.struct("doc_id", "text_key", "buckets")).alias("lead"))
    )
    members = leads.select("node", "size", F.col("least_id").alias("order"), F.explode("lead.buckets").alias("bucket"))
    stars = cut_lineage(_stars(members, similarity_percent, "first"))

    wanted = stars.select("node").union(stars.select("center")).distinct().join(leads, "node")
    wanted = wanted.select("node", F.col("lead.doc_id").alias("lead_id"), F.col("lead.text_key").alias("lead_key"))
    read = docs.join(wanted, F.expr("text_key = lead_key AND doc_id <=> lead_id")).dropDuplicates(["lead_key", "lead_id"])
    sets = _stored(spark, map_texts(read.select("node", "text"), _full_sets, _FULL_SETS), "shingle-sets")

    first = cut_lineage(_confirmed(_pairs(stars), sets, similarity_percent))
    strange = stars.join(first.where("similar"), ["node", "center"], "left_anti").select("bucket").distinct()
    mixed = stars.join(strange, "bucket")
    mixed = mixed.select("node").union(mixed.select("center")).distinct()
    finer = _stored(spark, sets.join(mixed, "node").mapInArrow(_narrow_buckets, _NARROW), "shingle-narrow-buckets")
    finer = finer.select("node", "size", F.explode("buckets").alias("bucket"))
    finer = finer.withColumn("order", F.xxhash64("node", "bucket"))
    again = _pairs(_stars(finer, similarity_percent, "first", "last")).join(first, ["node", "center"], "left_anti")
    second = _confirmed(again, sets, similarity_percent)

    links = first.union(second).where("similar").select(F.col("node").alias("a"), F.col("center").alias("b"))
    found = connected_components(links)
    crowded = sets.join(_still_mixed(finer, found), "node")
    last = _confirmed(_rarest_shared(crowded, similarity_percent), sets, similarity_percent).where("similar")
    links = found.union(cut_lineage(last.select("node", "center")))
    groups = leads.join(connected_components(links.toDF("a", "b")), "node", "left")
    names = groups.groupBy(F.coalesce("component", "node").alias("component")).agg(F.min("least_id").alias("group_id"))
    named = groups.select("node", F.coalesce("component", "node").alias("component")).join(names, "component")
    return (
        rows.drop("buckets")
        .join(named.select("node", "group_id"), "node", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "text_key", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, similarity_percent: int = 75) -> DataFrame:
    """The rows of ``docs`` that stay when each group of near-duplicates keeps one document, with all columns.

    Rows that repeat both doc_id and text stay once.
    """
    kept = _groups(docs, similarity_percent).where("kept")
    kept = kept.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    rows = rows.withColumn("row_id", F.col("row.doc_id").cast("long"))
    rows = rows.join(kept, F.expr("text_key = key AND row_id <=> id"), "left_semi")
    return rows.dropDuplicates(["text_key", "row_id"]).select("row.*")


def _stars(members: DataFrame, percent: int, *ends: str) -> DataFrame:
    """Each member of a bucket beside the bucket's centers: its ``ends`` (first, last) by ``order``.

    The smaller node of a pair stands first. ``possible`` tells whether the sizes of the two sets leave room for the similarity.
    """
    ranked = F.struct("order", "node", "size")
    centers = members.groupBy("bucket").agg(
        F.min(ranked).alias("first"), F.max(ranked).alias("last"), F.count("*").alias("size")
    )
    centers = centers.where("size > 1").select("bucket", F.explode(F.array(*ends)).alias("c"))
    possible = 100 * F.least("size", "c.size") >= percent * F.greatest("size", "c.size")
    return members.join(centers, "bucket").where("node <> c.node").select(
        "bucket",
        F.least("node", "c.node").alias("node"),
        F.greatest("node", "c.node").alias("center"),
        possible.alias("possible"),
    )


def _pairs(stars: DataFrame) -> DataFrame:
    """The pairs worth a comparison, each once."""
    return stars.where("possible").select("node", "center").distinct()


def _still_mixed(members: DataFrame, found: DataFrame) -> DataFrame:
    """The nodes, with their groups so far, of buckets in which two nodes of different groups may not have met: node, component."""
    grouped = members.join(found, "node", "left").select("node", "bucket", F.coalesce("component", "node").alias("component"))
    several = grouped.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    # with up to three members, the two centers have met everyone
    several = several.where("members > 3 AND least < most").select("bucket")
    return grouped.join(several, "bucket").select("node", "component").distinct()


def _rarest_shared(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs (node, center) of different groups in ``sets`` (node, shingles, component) that can reach the similarity.

    Of n shingles a similar set has at least ``percent``. So two similar sets, each ordered by how
    many sets hold a shingle, share one among the few rarest that the rest leaves over. The group that
    holds a shingle most often stands on one side of the join only: copies are not compared with each other.
    """
    each = sets.select("node", "component", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    order = F.array_sort(F.collect_list(F.struct("holders", "shingle")))
    ranked = each.join(shared, "shingle").groupBy("node", "component", "size").agg(order.alias("shared"))
    # shingles that no other set holds are the rarest: they come first and match nothing
    ranked = ranked.withColumn("alone", F.expr("size - size(shared)"))
    rarest = F.expr(f"slice(shared, 1, greatest(0, size - CAST(ceil({percent} * size / 100) AS INT) + 1 - alone))")
    rare = cut_lineage(
        ranked.select("node", "component", "size", "alone", F.posexplode(rarest).alias("at", "item"))
        .select("node", "component", F.expr("size - alone - at").alias("rest"), "size", "item.shingle")
    )
    often = rare.groupBy("shingle", "component").count().groupBy("shingle")
    often = often.agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
    fewer = rare.join(often.where("groups > 1"), "shingle").where("component <> main").drop("main", "groups")
    a, b = fewer.alias("a"), rare.alias("b")
    # ``rest`` counts a set's shingles from the common one on: no more can be common when it is the first
    enough = f"{100 + percent} * least(a.rest, b.rest) >= {percent} * (a.size + b.size)"
    met = a.join(b, F.expr(f"a.shingle = b.shingle AND a.component <> b.component AND {enough}"))
    return met.select(F.least("a.node", "b.node").alias("node"), F.greatest("a.node", "b.node").alias("center")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Whether each pair (node, center) reaches the similarity on its full shingle sets."""
    a = sets.select("node", F.col("shingles").alias("a"))
    b = sets.select(F.col("node").alias("center"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    union = F.size("a") + F.size("b") - common
    return pairs.join(a, "node").join(b, "center").select(
        "node", "center", (100 * common.cast("long") >= percent * union.cast("long")).alias("similar")
    )


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder, so that lost executors and later steps find it there."""
    path = fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_BUCKETED = "doc_id long, text_key long, n_shingles long, node long, buckets array<long>"


def _bucketed(part: pa.RecordBatch) -> pa.RecordBatch:
    shingles, first = minhash.shingle_sets(text_array(part.column("text")), SHINGLE_WORDS)
    buckets = minhash.bucket_keys(minhash.signatures(shingles, first, SLOTS), *ROUNDS[0])
    each = np.arange(len(first)) * ROUNDS[0][1]
    columns = [
        part.column("doc_id"),
        part.column("text_key"),
        longs(np.diff(first)),
        longs(minhash.set_keys(shingles, first)),
        lists(buckets.reshape(-1), each),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "node", "buckets"])


_FULL_SETS = "node long, shingles array<long>"


def _full_sets(part: pa.RecordBatch) -> pa.RecordBatch:
    shingles, first = minhash.shingle_sets(text_array(part.column("text")), SHINGLE_WORDS)
    return pa.RecordBatch.from_arrays([part.column("node"), lists(shingles, first)], ["node", "shingles"])


_NARROW = "node long, size long, buckets array<long>"


def _narrow_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            column = part.column("shingles")
            first = column.offsets.to_numpy().astype(np.int64)
            shingles = column.values.to_numpy()[first[0] : first[-1]].view(np.uint64)
            buckets = minhash.bucket_keys(minhash.signatures(shingles, first - first[0], SLOTS), *ROUNDS[1])
            each = np.arange(part.num_rows + 1) * ROUNDS[1][1]
            columns = [part.column("node"), longs(np.diff(first)), lists(buckets.reshape(-1), each)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "size", "buckets"])
