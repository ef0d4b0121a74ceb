"""Prepare a document corpus for training: filter, de-duplicate, decontaminate and pack it.

Every stage takes (spark, docs, tables_dir) and works on what the stage before
it kept. Each result is written to the shared work folder and read again, so a
stage doesn't depend on the executors that ran the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoaxtrail.llm import decontamination, exact_dedup, near_dedup, packing, quality
from hoaxtrail.llm.steps import saved
from hoaxtrail.sources.tables import read_table

#: Percent of their shingles that near copies share.
NEAR_COPY = 80


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier, fitted on these documents, takes for good."""
    return docs.where(quality.fit_quality_model(docs).score(F.col("text")) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs, NEAR_COPY)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into sequences of 4096."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality", drop_junk),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
