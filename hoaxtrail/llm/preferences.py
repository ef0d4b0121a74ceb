"""Formatting preference pairs: a shared prompt, and two completions of which only the answers are trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoaxtrail.llm.steps import join_groups, saved

#: Text before and after a turn; {role} is its role.
TURN = ("<|im_start|>{role}\n", "<|im_end|>\n")
_FIRST = -(1 << 63)


def _rendered(turn: tuple[str, str]) -> tuple[Column, Column]:
    """A turn's text, and how many of its characters are masked: all but what an assistant writes."""
    before, _, after = turn[0].partition("{role}")
    head = F.concat(F.lit(before), F.coalesce("role", F.lit("")), F.lit(after))
    text = F.concat(head, F.coalesce("text", F.lit("")), F.lit(turn[1]))
    return text, F.when(F.col("role") == "assistant", F.length(head)).otherwise(F.length(text))


def format_preferences(chosen: DataFrame, rejected: DataFrame, turn: tuple[str, str] = TURN) -> DataFrame:
    """Render pairs of conversations (conv_id, turn, role, text), matched by conv_id.

    Result: conv_id, part, turn, text, masked_chars; one row for each turn, in
    order of (part, turn). The longest run of first turns that both
    conversations share is the part ``prompt``, rendered once and masked
    whole; what follows is ``chosen`` and ``rejected``, where a row's first
    masked_chars characters are not trained on. Turns stay rows of their own,
    so a conversation of any length is never gathered.

    Repeated rows count once. Different messages with one turn number are one
    turn, in the order of role and text. A null turn number comes first, a
    null role or text is empty, and null conv_ids are one conversation. A
    conversation on one side only is all completion.
    """
    sides = [
        side.select(
            F.col("conv_id"),
            F.coalesce(F.col("turn").cast("long"), F.lit(_FIRST)).alias("turn"),
            F.col("role").cast("string").alias("role"),
            F.col("text").cast("string").alias("text"),
            F.lit(name == "chosen").alias("chosen"),
        )
        for name, side in (("chosen", chosen), ("rejected", rejected))
    ]
    key = F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))
    turns = (
        sides[0]
        .union(sides[1])
        .groupBy("conv_id", "turn", "role", "text")
        .agg(F.bool_or("chosen").alias("chosen"), F.bool_or(~F.col("chosen")).alias("rejected"))
        .withColumn("_key", key)
    )
    turns = saved(turns, "preference-turns")
    changed = saved(
        turns.groupBy("_key").agg(
            F.min(F.when(~(F.col("chosen") & F.col("rejected")), F.col("turn"))).alias("changed"), F.count(F.lit(1)).alias("turns")
        ),
        "first-changes",
    )
    text, masked = _rendered(turn)
    shared = F.col("changed").isNull() | (F.col("turn") < F.col("changed"))
    parts = F.when(shared, F.array(F.lit("prompt"))).otherwise(
        F.array_compact(F.array(F.when(F.col("chosen"), "chosen"), F.when(F.col("rejected"), "rejected")))
    )
    rows = join_groups(turns, changed, "_key", "turns", F.xxhash64("turn", "role", "text"))
    return rows.select("conv_id", F.explode(parts).alias("part"), "turn", text.alias("text"), masked.alias("masked")).select(
        "conv_id",
        "part",
        F.nullif("turn", F.lit(_FIRST)).alias("turn"),
        "text",
        F.when(F.col("part") == "prompt", F.length("text")).otherwise(F.col("masked")).alias("masked_chars"),
    )
