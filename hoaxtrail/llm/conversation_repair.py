"""Repairing the structure of conversations with the fewest edits.

A whole conversation is an optional system message and then pairs of a user's
and an assistant's message. Keeping, re-roling and deleting turns and inserting
empty ones are the steps of a lattice of (turns read, last role written). Two
searches by cost, one from each end, meet in it.

Spark cuts the conversations into short blocks of turns. Only a few bytes of
each turn, not its text, come together for the search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoaxtrail.llm.steps import saved

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: The last role written: none yet, system, user or assistant. A conversation may end with none or an assistant.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = (_NONE, _ASSISTANT)
#: What each initial leads to from each last role, and what an inserted or re-roled turn becomes.
_KEPT = {("s", _NONE): _SYSTEM, ("a", _USER): _ASSISTANT} | {("u", q): _USER for q in (_NONE, _SYSTEM, _ASSISTANT)}
_WANTED = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_SPACE = " \t\n\v\f\r"
#: Most turns in a block, as a power of two.
_BLOCK_BITS = 10


def _moves(initial: str, fault: str) -> list[tuple[str, int, int, int]]:
    """Edits that read a turn: (edit, last role before, last role after, cost)."""
    moves = [("D", q, q, DELETE) for q in range(4)]
    if fault in "bd":
        return moves
    more = TRUNCATED if fault == "t" else 0
    moves += [("K", q, after, more) for (i, q), after in _KEPT.items() if i == initial]
    return moves + [("R", q, _WANTED[q], REROLE + more) for q in range(4)]


_READS = {i + f: _moves(i, f) for i in "sua-" for f in "bdt-"}
_INSERTS = [("I", q, _WANTED[q], INSERT) for q in range(4)]


def _forward(turns: list[str]):
    def edges(node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
        at, last = node
        if at < len(turns):
            yield from ((e, (at + 1, b), c) for e, a, b, c in _READS[turns[at]] if a == last)
        yield from ((e, (at, b), c) for e, a, b, c in _INSERTS if a == last)

    return edges


def _backward(turns: list[str]):
    def edges(node: tuple[int, int]) -> Iterator[tuple[str, tuple[int, int], int]]:
        at, last = node
        if at:
            yield from ((e, (at - 1, a), c) for e, a, b, c in _READS[turns[at - 1]] if b == last)
        yield from ((e, (at, a), c) for e, a, b, c in _INSERTS if b == last)

    return edges


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest edits; of equal ones the first in ASCII order.

    Each turn is the initial of its role (``-`` for any other) and its fault:
    ``b``lank, ``d``uplicate, ``t``runcated or ``-``.
    """
    ways = _forward(turns), _backward(turns)
    start, ends = (0, _NONE), [(len(turns), q) for q in _ENDS]
    cost = {start: 0}, dict.fromkeys(ends, 0)
    heaps = [(0, start)], [(0, e) for e in ends]
    final: tuple[set, set] = set(), set()
    best = 0 if start in ends else inf
    # Beyond the first meeting until no other path can be as cheap: then every equal crossing is known.
    while sum(h[0][0] if h else inf for h in heaps) <= best:
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        reached, node = heappop(heaps[side])
        if node in final[side]:
            continue
        final[side].add(node)
        for _, other, more in ways[side](node):
            if reached + more < cost[side].get(other, inf):
                cost[side][other] = reached + more
                best = min(best, reached + more + cost[1 - side].get(other, inf))
                heappush(heaps[side], (reached + more, other))
    # What is left to pay: known behind the crossings, and followed back from them to the start.
    left = {n: cost[1][n] for n in final[1]}
    left |= {n: cost[1][n] for n in final[0] if n in cost[1] and cost[0][n] + cost[1][n] == best}
    todo = list(left)
    while todo:
        node = todo.pop()
        for _, before, more in ways[1](node):
            if before in final[0] and before not in left and cost[0][before] + more + left[node] == best:
                left[before] = left[node] + more
                todo.append(before)
    # The least of all cheapest audits: no such audit is the beginning of another one, so the least edit comes first.
    node, audit = start, []
    while node not in ends or left[node]:
        edit, node = min((e, n) for e, n, c in ways[0](node) if n in left and c + left[n] == left[node])
        audit.append(edit)
    return int(best), "".join(audit)


_SOLUTION = (
    "struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, "
    "blocks: array<array<struct<turn: int, role: string>>>>"
)


def _repair(codes: list[str], said: list[list[int]]) -> dict:
    """Faults and cheapest edits of one conversation, given as its blocks' codes and message hashes."""
    turns, seen = [], set()
    for block, messages in zip(codes, said, strict=True):
        for k, message in enumerate(messages):
            initial, fault = block[2 * k : 2 * k + 2]
            turns.append(initial + ("d" if fault != "b" and message in seen else fault))
            seen.add(message)
    cost, audit = cheapest_edits(turns)
    # The turns that each block of the input gives; inserted ones come with the turn read next, or last.
    blocks: list[list[dict]] = [[] for _ in codes]
    at, block, last = 0, 0, _NONE
    for edit in audit:
        while block + 1 < len(codes) and at == len(said[block]):
            at, block = 0, block + 1
        if edit in "IR":
            last = _WANTED[last]
            blocks[block].append({"turn": at if edit == "R" else None, "role": _NAMES[last]})
        elif edit == "K":
            last = _KEPT[codes[block][2 * at], last]
            blocks[block].append({"turn": at, "role": None})
        at += edit != "I"
    faults = [t[1] for t in turns]
    legal = sum(a[0] + b[0] in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return {
        "blank": faults.count("b"),
        "duplicate": faults.count("d"),
        "truncated": faults.count("t"),
        "illegal": max(len(turns) - 1, 0) - legal,
        "cost": cost,
        "audit": audit,
        "blocks": blocks,
    }


def _repaired(codes: pa.Array, said: pa.Array) -> pa.Array:
    return pa.array([_repair(c, s) for c, s in zip(codes.to_pylist(), said.to_pylist(), strict=True)], _ARROW)


_ARROW = pa.struct(
    [(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("blocks", pa.list_(pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())]))))]
)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations (conv_id, turn, role, text); returns the audits and the repaired turns.

    The audits hold conv_id, gaps, blank, duplicate, truncated, illegal, cost
    and audit, one row for each conversation. The repaired turns come in
    blocks: conv_id, block, turns (array of role and text); in order of block,
    they are the conversation.

    Turns are taken in order of turn number, null first; those of one number by
    role and then by a hash of their text. A turn without any character but
    white space is blank; one whose role and text occurred before is a
    duplicate; one whose last such character isn't ``.``, ``!`` or ``?`` is
    truncated. Each turn counts for its first fault. Blank and duplicate turns
    are deleted. gaps counts the missing numbers between the first and the last
    turn; illegal counts neighbours whose roles may not follow each other. A
    null role is no role, a null text is blank, and null conv_ids are one
    conversation. An empty table gives empty results.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    order = ["conv_id", "turn", "role", "said"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("said", F.xxhash64("role", "text")).repartitionByRange(*order).sortWithinPartitions(*order)
    # Numbers go up by one inside a task, so a block has few turns however long its conversation is.
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")
    initial, last = F.substring("role", 1, 1), F.substring(F.rtrim("text", F.lit(_SPACE)), -1, 1)
    fault = F.when(last == "", "b").when(~last.isin(*".!?"), "t").otherwise("-")
    code = F.concat(F.when(initial.isin(*"sua"), initial).otherwise("-"), fault)
    turn = F.struct("place", code.alias("code"), "said", "role", "text")
    blocks = (
        rows.groupBy("conv_id", F.shiftright("place", _BLOCK_BITS).alias("block"))
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.collect_set("turn").alias("numbers"))
        .withColumn("codes", F.array_join("turns.code", ""))
    )
    blocks = saved(blocks, "turn-blocks")
    numbers = blocks.select("conv_id", F.explode("numbers").alias("number")).groupBy("conv_id").agg(
        (F.max("number") - F.min("number") + 1 - F.count_distinct("number")).alias("gaps")
    )
    short = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "codes", F.col("turns.said").alias("said")))).alias("all"))
    solve = F.arrow_udf(_repaired, _SOLUTION)
    solved = saved(short.select("conv_id", F.col("all.block").alias("order"), solve("all.codes", "all.said").alias("solved")), "solved-conversations")
    same = F.col("s.conv_id").eqNullSafe(F.col("o.conv_id"))
    audits = solved.alias("s").join(numbers.alias("o"), same, "left").select(
        "s.conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), *(f"solved.{c}" for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    )
    edits = solved.select("conv_id", F.explode(F.arrays_zip("order", F.col("solved.blocks").alias("edits"))).alias("part"))
    edits = edits.select("conv_id", "part.order", "part.edits")

    def written(edit):
        source = F.get(F.col("o.turns"), edit["turn"])
        return F.struct(F.coalesce(edit["role"], source["role"]).alias("role"), F.coalesce(source["text"], F.lit("")).alias("text"))

    repaired = edits.alias("s").join(blocks.alias("o"), same & (F.col("s.order") == F.col("o.block"))).select(
        "s.conv_id", "o.block", F.transform("s.edits", written).alias("turns")
    )
    return audits, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the digest of each conversation's turns as ``role:text``, joined by newlines.

    ``repaired`` comes from :func:`repair_conversations`. A conversation streams
    through its task block by block; one without turns has no row.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = repaired.where(F.size("turns") > 0).select("conv_id", "block", lines.alias("lines"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done = []
            for conversation, text in zip(batch["conv_id"].to_pylist(), batch["lines"].to_pylist(), strict=True):
                if digest is not None and conversation == name:
                    digest.update(b"\n" + text.encode())
                    continue
                if digest is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = conversation, hashlib.sha256(text.encode())
            yield _digests(done, batch.schema.field("conv_id").type)
        if digest is not None:
            yield _digests([(name, digest.hexdigest())], batch.schema.field("conv_id").type)

    conv_id = repaired.schema["conv_id"].dataType.simpleString()
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.mapInArrow(digests, f"conv_id {conv_id}, repaired_sha256 string")


def _digests(rows: list[tuple], conv_id: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, conv_id), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
