"""The training-data jobs over stored tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoaxtrail.llm import (
    decontamination,
    exact_dedup,
    licenses,
    near_dedup,
    packing,
    quality,
    quality_rules,
    sharding,
    substring_dedup,
    suffix_dedup,
    whitening,
)
from hoaxtrail.llm.steps import numbered
from hoaxtrail.sources.tables import read_table


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4096, one row for each piece."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), packing.default_tokenizer())


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16, its place in the shard, and its shard once a seventeenth is added."""
    text = F.col("text").cast("binary")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = sharding.even_tree(regions=4, racks=2, shards=2)
    rows = sharding.with_shard(rows, tree, "shard")
    rows = sharding.with_shard(rows, sharding.with_new_shard(tree, 16), "grown_shard")
    return numbered(rows, ["shard"], "document-shards", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stands for its text: of equal texts the largest doc_id."""
    docs = read_table(spark, tables_dir, "documents")
    rows = docs.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("text_sha256"))
    return exact_dedup.mark_exact_duplicates(rows).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every span of 50 words or more that occurs in more than one place of the corpus."""
    return suffix_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words left after removing what 20 words in a row repeat from earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    return substring_dedup.remove_repeated_passages(docs, with_text=False).drop("kept_text")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of the item that it covers."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return decontamination.contaminated_documents(docs, benchmark)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability to be good, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    score = quality.fit_quality_model(docs).score(F.col("text"))
    return docs.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= 0.5)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, named by the smallest doc_id."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents")).drop("content")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice found in a document."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first 32 principal components, scaled to variance 1, one row for each component."""
    rows = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics, and whether the quality rules learned from the labels keep it."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules.apply_quality_rules(docs, quality_rules.fit_quality_rules(docs, read_table(spark, tables_dir, "labels")))
