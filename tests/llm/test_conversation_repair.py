"""Cheapest repairs against a plain search over all edits, and whole conversations against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from hoaxtrail.llm import conversation_repair
from hoaxtrail.llm.conversation_repair import cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, cost string, block int"


def least(turns):
    """(cost, audit, roles written) by relaxing every edit until nothing changes."""
    found = {"": (0, "", "")}

    def better(into, state, candidate):
        if state not in into or candidate[:2] < into[state][:2]:
            into[state] = candidate
            return True
        return False

    def after(state, role):
        # The state is the last role written; a system message only comes first.
        return role if (state, role) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")} else None

    def insert():
        changed = True
        while changed:
            changed = False
            for state, (cost, audit, written) in list(found.items()):
                for role in "ua":
                    if after(state, role):
                        changed |= better(found, role, (cost + 3, audit + "I", written + role))

    insert()
    for initial, fault in turns:
        read = {}
        for state, (cost, audit, written) in found.items():
            better(read, state, (cost + 4, audit + "D", written))
            if fault in "bd":
                continue
            more = 3 * (fault == "t")
            if after(state, initial):
                better(read, initial, (cost + more, audit + "K", written + initial))
            for role in "ua":
                if after(state, role):
                    better(read, role, (cost + more + 3, audit + "R", written + role))
        found = read
        insert()
    return min(found[s] for s in ("", "a") if s in found)


@pytest.mark.parametrize("seed", range(6))
def test_edits_are_the_cheapest_and_first_in_order(seed):
    rng = random.Random(seed)
    for _ in range(300):
        turns = [rng.choice("ssuuuaaa-") + rng.choice("----ttbd") for _ in range(rng.randrange(9))]
        cost, audit, written = least(turns)
        assert cheapest_edits(turns) == (cost, audit), turns
        assert re.fullmatch("(s?(ua)+)?", written)


def test_a_long_conversation():
    turns = ["s-"] + ["u-", "a-"] * 20_000 + ["u-"]
    assert cheapest_edits(turns) == (3, "K" * len(turns) + "I")


def repaired(rows):
    """The audit columns and the repaired text of one conversation's rows in order."""
    turns, seen = [], set()
    for role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")[-1:]
        fault = "b" if not last else "d" if (role, text) in seen else "-" if last in ".!?" else "t"
        seen.add((role, text))
        turns.append(((role or "-")[0] if (role or "-")[0] in "sua" else "-") + fault)
    cost, audit, written = least(turns)
    left, roles, out = iter(rows), iter(written), []
    for edit in audit:
        role, text = next(left) if edit != "I" else (None, "")
        if edit != "D":
            new = {"s": "system", "u": "user", "a": "assistant"}[next(roles)]
            out.append(f"{role if edit == 'K' else new}:{text}")
    faults = [sum(t[1] == f for t in turns) for f in "bdt"]
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return [*faults, illegal, cost, audit], "\n".join(out)


@pytest.mark.parametrize("bits", [1, 10])
def test_conversations_match_plain_repair(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "_BLOCK_BITS", bits)
    rng = random.Random(bits)
    # Made-up turns: few different messages, so that some repeat, and roles and texts of every odd kind.
    rows = []
    for conversation in [*range(40), None]:
        for turn in sorted(rng.sample(range(30), rng.randrange(1, 12))):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = rng.choice([None, "", " \n", "cut off", "Why?\t", "é ß", *(f"Answer {rng.randrange(9)}." for _ in range(9))])
            rows.append((conversation, None if turn == 0 else turn, role, text, "x", 1))
    audits, blocks = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversation_digests(blocks).collect()}
    by_id = defaultdict(list)
    for conversation, turn, role, text, *_ in rows:
        by_id[conversation].append((turn, role, text))
    found = audits.collect()
    assert len(found) == len(by_id)
    for r in found:
        turns = by_id[r["conv_id"]]
        expected, text = repaired([t[1:] for t in turns])
        numbers = [t[0] for t in turns if t[0] is not None]
        assert list(r[2:]) == expected
        assert r["gaps"] == (numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0)
        assert digests.get(r["conv_id"]) == (hashlib.sha256(text.encode()).hexdigest() if text else None)


def test_equal_turn_numbers_and_an_empty_table(spark):
    rows = [(1, 0, "user", "Hi.", "", 0), (1, 1, "assistant", "Yes.", "", 0), (1, 1, "assistant", "Yes.", "", 0), (1, 1, "user", "And?", "", 0)]
    audits, blocks = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert [r["audit"] for r in audits.collect()] == ["KKDKI"]
    assert [(t["role"], t["text"]) for r in blocks.collect() for t in r["turns"]] == [("user", "Hi."), ("assistant", "Yes."), ("user", "And?"), ("assistant", "")]
    audits, blocks = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert audits.count() == blocks.count() == conversation_digests(blocks).count() == 0
