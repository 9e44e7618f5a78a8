"""Ready-to-run jobs on a folder of corpus tables: each takes a SparkSession and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    aligned_lines,
    chat,
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    quality_rules,
    repeated_passages,
    resampling,
    secrets,
    spellings,
    token_alignment,
    token_counts,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages that occur earlier are gone, as counts and a digest of the kept words."""
    kept = repeated_passages.without_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that stand in documents, changed words allowed for."""
    return decontamination.benchmark_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document, with a digest of those found by form and the list of all."""
    found = secrets.secret_spans(_table(spark, tables_dir, "documents"))
    formed = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(formed(kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secrets.span_text(formed("assign", "access", "hex")), 256).alias("base_sha256"),
        secrets.span_text(F.col("found")).alias("spans"),
        "n_live",
        "n_copied",
    )


def token_count_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under the 32k-piece model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), model)


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the labelled documents."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    found = language_id.predict(docs, model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text statistics and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_rules.train(docs, _table(spark, tables_dir, "labels"))
    return quality_rules.quality(docs, model)


def aligned_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the blocks of lines that an earlier document has."""
    return aligned_lines.without_aligned_lines(_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents an importance draw towards good quality keeps."""
    return resampling.resampled(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times the corpus."""
    plan = mixing.mix_plan(_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.size("shards")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "shards")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Every conversation formatted for training and read back: sizes and digests of its turns and of what is learnt."""
    turns = chat.read_turns(chat.formatted_turns(messages))
    said = F.concat("role", F.lit("\n"), "text", F.lit("\n"))
    each = F.struct("place", said.alias("said"), "learnt", F.col("size").cast("long").alias("size"))
    total = lambda sizes: F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    return (
        turns.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(each)).alias("turns"))
        .select("conv_id", "turns", F.array_join("turns.learnt", "").alias("learnt"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join("turns.said", ""), 256).alias("turns_sha256"),
            F.length("learnt").cast("long").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            total("turns.size").alias("formatted_chars"),
        )
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of documents, each with its number of near words, its usual form and where forms lead."""
    found = spellings.spelling_forms(spellings.vocabulary(docs))
    return found.select("word", "root", "form", "n", "n_near", "form_n")


def token_alignment_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a 32k-piece tokenizer meet in each document; TOKENIZER_DIR names their folder."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.aligned_tokens(
        _table(spark, tables_dir, "documents"),
        os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"),
    )
