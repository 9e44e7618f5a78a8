"""Mixing of sources to target weights, dealt to output shards by a splitting tree.

Each source's documents fall into blocks by a hash. A source's target says how
often all of its blocks are taken and which further ones. The blocks' number per
source is then split between the two halves of the shards, and so on down to
single shards, each time by a draw from the multivariate hypergeometric
distribution: every shard gets a fair sample of all sources, and together they
hold each chosen block exactly once. Only block counts pass through the Spark
driver, at most ``MAX_BLOCKS`` of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.plans.lineage import cut_lineage

BLOCKS_PER_SOURCE = 2048
#: The blocks of all sources together; with very many sources each gets fewer.
MAX_BLOCKS = 1 << 18
MAX_REPEATS = 2
#: Draws of a source's last blocks, of which the closest counts; large sources meet their target at the first.
DRAWS = 16


def repeating_weights(sources: list[str | None]) -> list[float]:
    """Weights 3, 1, 2, repeated over the sources in order."""
    return [(3.0, 1.0, 2.0)[k % 3] for k in range(len(sources))]


def target_sizes(sizes: np.ndarray, weights: np.ndarray, total: float, repeats: int = MAX_REPEATS) -> np.ndarray:
    """Share ``total`` by weight, no source above ``repeats`` times its size; what is over goes to the others."""
    limit = repeats * sizes.astype(float)
    target, full = np.zeros(len(sizes)), np.zeros(len(sizes), dtype=bool)
    while not full.all():
        rest = max(total - limit[full].sum(), 0.0)
        target = np.where(full, limit, rest * weights / max(weights[~full].sum(), 1e-300))
        over = ~full & (target > limit)
        if not over.any():
            break
        full |= over
        target = np.where(full, limit, target)
    return target


def mix_plan(
    docs: DataFrame,
    weights: Callable[[list[str | None]], list[float]] = repeating_weights,
    ratio: float = 1.5,
    shards: int = 64,
    seed: int = 5,
) -> DataFrame:
    """How often each document enters the mix, and where: one row each.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Columns: doc_id, text_key
    (a hash of the text), size (its words), source_size, target (words wanted of
    its source) and shards, the output shard of each copy taken. The mix holds
    ``ratio`` times all words, shared by ``weights`` (given the sources by code
    point, null last), with no document more than twice.

    Null texts have size 0 and follow their block. A source's words miss the
    target by no more than any exchange of two blocks could mend. Repeated rows fall
    into one block. Runs with the same input and seed agree.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    )
    rows = cut_lineage(rows.withColumn("draw", F.xxhash64("doc_id", "text_key", F.lit(seed))))
    names = [r["source"] for r in rows.select("source").distinct().limit(MAX_BLOCKS + 1).collect()]
    if len(names) > MAX_BLOCKS:
        raise ValueError(f"a mix takes at most {MAX_BLOCKS} sources; group the smaller ones first")
    names.sort(key=lambda s: (s is None, s or ""))
    blocks = max(1, min(BLOCKS_PER_SOURCE, MAX_BLOCKS // max(len(names), 1)))
    rows = rows.withColumn("block", F.pmod("draw", F.lit(blocks)).cast("int"))
    counted = rows.groupBy("source", "block").agg(F.sum("size").alias("size")).orderBy("source", "block").collect()

    by_source = _grouped(counted)
    sizes = np.array([sum(r["size"] for r in by_source[name]) for name in names], np.int64)
    targets = target_sizes(sizes, np.array(weights(names), float), ratio * sizes.sum())
    rng = np.random.default_rng(seed)
    drawn = [_drawn_blocks(np.array([r["size"] for r in by_source[name]]), t, rng) for name, t in zip(names, targets)]
    quotas = _split(np.array([len(d) for d in drawn], np.int64), shards, rng)
    plan: dict[str, list] = {"of_source": [], "of_block": [], "source_size": [], "target": [], "shards": []}
    for k, name in enumerate(names):
        shard = np.repeat(np.arange(shards), quotas[:, k])
        places: list[list[int]] = [[] for _ in by_source[name]]
        for block, at in zip(drawn[k].tolist(), shard.tolist()):
            places[block].append(at)
        plan["of_source"] += [name] * len(places)
        plan["of_block"] += [r["block"] for r in by_source[name]]
        plan["source_size"] += [int(sizes[k])] * len(places)
        plan["target"] += [float(targets[k])] * len(places)
        plan["shards"] += places
    types = [pa.string(), pa.int32(), pa.int64(), pa.float64(), pa.list_(pa.int32())]
    table = spark.createDataFrame(pa.table([pa.array(v, t) for v, t in zip(plan.values(), types)], names=list(plan)))
    return rows.join(F.broadcast(table), F.expr("source <=> of_source AND block = of_block")).select(
        "doc_id", "text_key", "size", "source_size", "target", "shards"
    )


def mixed(docs: DataFrame, shards: int = 64, seed: int = 5, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, once for each copy taken, dealt to shards in random order.

    The columns are those of ``docs`` and ``mix_shard``, which replaces one of
    that name. A shard's rows lie in one partition.
    """
    plan = mix_plan(docs, shards=shards, seed=seed, **options).where("size(shards) > 0")
    plan = plan.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "shards").distinct()
    rows = docs.drop("mix_shard").select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    taken = rows.join(plan, F.expr("text_key = key AND row.doc_id <=> id"))
    taken = taken.select("row", "text_key", F.posexplode("shards").alias("copy", "mix_shard"))
    order = F.xxhash64("row.doc_id", "text_key", "copy", F.lit(seed))
    return (
        taken.withColumn("order", order)
        .repartition(shards, "mix_shard")
        .sortWithinPartitions("mix_shard", "order")
        .select("row.*", "mix_shard")
    )


def _grouped(rows: list[Row]) -> dict[str | None, list[Row]]:
    out: dict[str | None, list[Row]] = {}
    for row in rows:
        out.setdefault(row["source"], []).append(row)
    return out


def _drawn_blocks(sizes: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """Block numbers in a random order: all as often as the target allows, then those that fill the rest."""
    total = int(sizes.sum())
    if not total:
        return np.zeros(0, np.int64)
    passes = min(int(target // total), MAX_REPEATS)
    out = [rng.permutation(len(sizes)) for _ in range(passes)]
    rest, last = target - passes * total, np.zeros(0, np.int64)
    for _ in range(DRAWS if passes < MAX_REPEATS else 0):
        drawn = _filling(sizes, rest, rng)
        last = min(last, drawn, key=lambda blocks: abs(rest - sizes[blocks].sum()))
        if abs(rest - sizes[last].sum()) <= target / 1000:
            break
    return np.concatenate([*out, last])


def _filling(sizes: np.ndarray, wanted: float, rng: np.random.Generator) -> np.ndarray:
    """Blocks that hold about ``wanted`` words: drawn at random, then exchanged as long as that comes closer.

    A step takes one block in, one out or both, whichever leaves the smallest gap.
    """
    order = rng.permutation(len(sizes))
    taken = np.zeros(len(sizes), bool)
    taken[order] = np.cumsum(sizes[order]) <= wanted
    size = np.append(sizes, 0)  # the last place stands for no block
    while True:
        gap = wanted - sizes[taken].sum()
        inside, outside = (np.append(np.flatnonzero(which), len(sizes)) for which in (taken, ~taken))
        outside = outside[np.argsort(size[outside], kind="stable")]
        best = size[inside] + gap
        above = np.minimum(np.searchsorted(size[outside], best), len(outside) - 1)
        near = np.stack([above, np.maximum(above - 1, 0)])
        left = np.abs(best - size[outside[near]])
        side, place = np.unravel_index(np.argmin(left), left.shape)
        if left[side, place] >= abs(gap):
            return order[taken[order]]
        for block, state in ((inside[place], False), (outside[near[side, place]], True)):
            if block < len(sizes):
                taken[block] = state


def _split(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of each source every shard gets: one row per shard."""
    if shards == 1 or not len(counts):
        return counts[None, :] if shards == 1 else np.zeros((shards, 0), np.int64)
    left = shards // 2
    part = rng.multivariate_hypergeometric(counts, int(counts.sum()) * left // shards, method="marginals")
    return np.concatenate([_split(part, left, rng), _split(counts - part, shards - left, rng)])
