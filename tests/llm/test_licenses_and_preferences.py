"""Licence notices and preference pairs on small made-up rows."""

import random
import re

from hoaxtrail.llm.licenses import NOTICES, find_licenses
from hoaxtrail.llm.preferences import format_preferences


def test_notices_are_found_wherever_they_stand(spark):
    filler = [f"word{k}" for k in range(400)]
    rows, expected = [(0, None), (1, ""), (2, "Released under the"), (3, " ".join(filler))], set()
    for name, notices in NOTICES.items():
        for notice in notices:
            for at in (0, 1, 7, 53, 399, 400):
                doc = len(rows)
                rows.append((doc, " ".join([*filler[:at], notice.upper() if at % 2 else notice.replace(" ", "\n"), *filler[at:]])))
                expected.add((doc, name))
    df = spark.createDataFrame([(*r, "x", 0) for r in rows + rows[-1:]], "doc_id long, text string, license string, first_word int")
    found = find_licenses(df).collect()
    assert {(r["doc_id"], r["license"]) for r in found if r["containment"] == 1.0} == expected
    assert len(found) == len(expected)
    assert find_licenses(df.limit(0)).count() == find_licenses(df, {}).count() == 0


def test_changed_notices_match_a_search_of_all_windows(spark):
    rng = random.Random(3)
    notices = {f"made up {n}": [" ".join(f"n{n}x{k}" for k in range(n))] for n in (5, 9, 30, 40, 110)}
    rows = []
    for (notice,) in notices.values():
        for _ in range(40):
            words = notice.split()
            for _ in range(rng.randrange(1 + len(words) // 12 + 1)):
                at = rng.randrange(len(words))
                words[at : at + rng.randrange(2)] = ["other"] * rng.randrange(3)
            around = [f"a{rng.randrange(99)}" for _ in range(rng.randrange(300))]
            at = rng.randrange(len(around) + 1)
            rows.append((len(rows), " ".join([*around[:at], *words, *around[at:]])))

    def shingles(text):
        words = text.split()
        return [tuple(words[k : k + 5]) for k in range(len(words) - 4)]

    def held(text, notice, length):
        """The most of the notice that any window of so many shingles holds."""
        want, have = set(shingles(notice)), shingles(text)
        return max((len(want & set(have[k : k + length])) / len(want) for k in range(len(have))), default=0)

    found = {(r["doc_id"], r["license"]) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()}
    sure, possible = set(), set()
    for name, (notice,) in notices.items():
        size = len(shingles(notice))
        for doc, text in rows:
            if held(text, notice, size) >= 0.8:
                sure.add((doc, name))
            if held(text, notice, 3 * size) >= 0.8:
                possible.add((doc, name))
    assert sure <= found <= possible and 50 < len(sure) < len(rows) - 20


SCHEMA = "conv_id long, turn long, role string, text string, part string"


def test_shared_turns_are_the_prompt(spark):
    # Made-up chat turns.
    start = [(1, 0, "user", "hi", ""), (1, 1, "assistant", "hello", ""), (1, 2, "user", "2+2?", "")]
    chosen = [*start, (1, 3, "assistant", "4", ""), (2, 0, "user", "same", ""), (None, None, None, None, None), (3, 0, "user", "only", "")]
    rejected = [*start, *start, (1, 3, "assistant", "5", ""), (1, 4, "user", "no", ""), (2, 0, "user", "same", ""), (None, None, None, None, None)]
    result = format_preferences(spark.createDataFrame(chosen, SCHEMA), spark.createDataFrame(rejected, SCHEMA)).collect()
    parts = {}
    for r in sorted(result, key=lambda r: (r["turn"] is not None, r["turn"])):
        parts.setdefault((r["conv_id"], r["part"]), []).append(re.sub(r"<\|im_(start|end)\|>", "|", r["text"][r["masked_chars"] :]))
    assert parts == {
        (1, "prompt"): ["", "", ""],
        (1, "chosen"): ["4|\n"],
        (1, "rejected"): ["5|\n", ""],
        (2, "prompt"): [""],
        (3, "chosen"): [""],
        (None, "prompt"): [""],
    }
    empty = spark.createDataFrame([], SCHEMA)
    assert format_preferences(empty, empty).count() == 0
