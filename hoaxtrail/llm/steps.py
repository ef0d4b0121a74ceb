"""Steps that several operators share: cutting lineage, numbering rows in groups, joining rows with skewed groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoaxtrail.sources.sinks import saved

#: A group is hot when it holds more than one in this many rows, so fewer groups than this can be hot.
HOT_SHARE = 1000
#: Tasks over which a hot group is dealt.
HOT_PARTS = 64


def numbered(rows: DataFrame, keys: list[str], name: str, number: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, never gathering a group.

    Each task's share of a group is numbered by itself; the shares' sizes,
    added up in task order, say where each share begins. ``name`` names the
    written copy of the rows that keeps the numbers stable.
    """
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("_share", F.shiftright("_row", 33))
    share = [*keys, "_share"]
    begins = (
        rows.groupBy(*share)
        .count()
        .withColumn("_begin", F.sum("count").over(Window.partitionBy(*keys).orderBy("_share")) - F.col("count"))
        .drop("count")
    )
    inside = F.row_number().over(Window.partitionBy(*share).orderBy("_row")) - 1
    return (
        rows.withColumn("_inside", inside)
        .join(begins, share)
        .withColumn(number, F.col("_begin") + F.col("_inside"))
        .drop("_row", "_share", "_begin", "_inside")
    )


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, deal_by: Column) -> DataFrame:
    """Join each row with the one row of its group; ``size`` is the groups' column with their numbers of rows.

    Hot groups (over 1/1000 of all rows, so fewer than 1000 groups: a bounded
    broadcast) are dealt over tasks by ``deal_by`` and their row is repeated
    in each.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(groups.where(F.col(size) * HOT_SHARE > total).select(key, F.lit(True).alias("_hot")))
    part = F.when(F.col("_hot"), F.pmod(F.xxhash64(deal_by), F.lit(HOT_PARTS))).otherwise(0).cast("int")
    parts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(hot, key, "left").withColumn("_part", part).drop("_hot")
    repeated = groups.join(hot, key, "left").withColumn("_part", F.explode(parts)).drop("_hot")
    return dealt.join(repeated, [key, "_part"]).drop("_part")
