"""Exact duplicates by two passes over a Bloom filter.

The first pass counts how many rows hit each position of the filter; positions
hit once prove a text unique. The second pass tests every row against the
positions that were hit again: only rows that may be repeated are shuffled,
all others pass straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoaxtrail.llm.steps import join_groups, saved

#: The filter has 2**27 positions. What is broadcast is at most 2**21 words of 64 positions, at any input size.
FILTER_BITS = 27


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hexadecimal; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def mark_exact_duplicates(rows: DataFrame, digest: str = "text_sha256", filter_bits: int = FILTER_BITS) -> DataFrame:
    """Rows with the columns keep_id, group_size and kept added.

    Rows are equal when their ``digest`` is. Of equal rows the one with the
    largest ``doc_id`` is kept (a null id is the smallest); of repeated rows
    with the same id, one is. keep_id is that row's id. Results are exact: a
    filter with too few positions for its input only shuffles more rows.
    An empty table gives an empty result.
    """
    # One hash function: a second one would double what the first pass shuffles.
    position = F.pmod(F.xxhash64(digest), F.lit(1 << filter_bits))
    bit = F.col("_position").bitwiseAND(63).cast("int")
    hit_again = (
        rows.groupBy(position.alias("_position"))
        .count()
        .where("count > 1")
        .groupBy(F.shiftright("_position", 6).alias("_word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    )
    tested = (
        rows.withColumn("_position", position)
        .withColumn("_word", F.shiftright("_position", 6))
        .join(F.broadcast(hit_again), "_word", "left")
        .withColumn("_again", F.coalesce(F.call_function("getbit", "_bits", bit) == 1, F.lit(False)))
        .drop("_word", "_bits", "_position")
    )
    unique = tested.where(~F.col("_again")).select(
        *rows.columns, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    again = saved(
        tested.where("_again").drop("_again").withColumn("_row", F.monotonically_increasing_id()), "possible-duplicates"
    )
    groups = saved(
        again.groupBy(digest).agg(F.max(F.struct("doc_id", "_row")).alias("_keep"), F.count(F.lit(1)).alias("group_size")),
        "duplicate-groups",
    )
    decided = join_groups(again, groups, digest, "group_size", F.col("_row"))
    return unique.unionByName(
        decided.select(
            *rows.columns,
            F.col("_keep.doc_id").alias("keep_id"),
            "group_size",
            (F.col("_row") == F.col("_keep._row")).alias("kept"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The documents without all but one of each group of equal texts; columns as given."""
    rows = docs.select("doc_id", F.struct("*").alias("doc"), text_digest(docs["text"]).alias("text_sha256"))
    return mark_exact_duplicates(rows, filter_bits=filter_bits).where("kept").select("doc.*")
