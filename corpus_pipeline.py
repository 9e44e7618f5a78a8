"""A corpus from raw documents: judged, freed of repeats and benchmark text, and mixed by source.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it
kept and returns a DataFrame; ``run`` writes every stage's result to the shared
checkpoint folder and reads it again, so a lost executor costs one stage at
most. All stages but the last return the columns of ``documents``. Nulls, empty
and repeated rows are treated as the operators' docstrings say; an empty table
passes every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import aligned_lines, decontamination, mixing, near_duplicates, quality_rules
from shelfwise.plans.lineage import fresh_location


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the classifier learns from ``labels``."""
    model = quality_rules.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.good_documents(docs, model)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier one has; those left without a word go."""
    return aligned_lines.documents_without_aligned_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix to train on: documents once for each time taken, in random order, with their shard."""
    return mixing.mixed(docs)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", new_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
