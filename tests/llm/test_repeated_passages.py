"""Passage de-duplication against brute force over all windows."""

import hashlib
import re
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

from texts import SCHEMA, corpus

from hoaxtrail.llm.substring_dedup import remove_repeated_passages
from hoaxtrail.llm.repeated_windows import in_order
from hoaxtrail.llm.suffix_dedup import matching_suffixes, repeated_passages


def windows(rows, size):
    """Every window's places, in order; a null id is the smallest."""
    words = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    found = {}
    for doc in sorted(words, key=lambda i: (i is not None, i)):
        for at in range(len(words[doc]) - size + 1):
            found.setdefault(tuple(words[doc][at : at + size]), []).append((doc, at))
    return words, found


@pytest.mark.parametrize("seed", [1, 2])
def test_removal_matches_brute_force(spark, seed):
    rows = corpus(seed)
    words, found = windows(rows, 20)
    gone = {(d, at + k) for places in found.values() for d, at in places[1:] for k in range(20)}
    result = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(result) == set(words)
    for doc, all_words in words.items():
        kept = " ".join(w for k, w in enumerate(all_words) if (doc, k) not in gone)
        got = result[doc]
        assert (got["n_words"], got["kept_text"]) == (len(all_words), kept)
        assert got["n_removed"] == sum((doc, k) in gone for k in range(len(all_words)))
        assert got["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("seed", [1, 2])
def test_spans_match_brute_force(spark, seed):
    rows = corpus(seed)
    _, found = windows(rows, 50)
    covered, later = set(), set()
    for places in found.values():
        if len(places) > 1:
            covered |= {(d, at + k) for d, at in places for k in range(50)}
            later |= {(d, at + k) for d, at in places[1:] for k in range(50)}
    result = repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    spans = [(r["doc_id"], r["start_word"] + k) for r in result for k in range(r["n_words"])]
    assert len(spans) == len(set(spans)) and set(spans) == covered and covered
    assert sum(r["n_repeated_earlier"] for r in result) == len(later)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(80)))
    rows = spark.createDataFrame([(1, text)] * 3 + [(2, text)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["n_removed"]) for r in remove_repeated_passages(rows).collect()) == [(1, 0)] * 3 + [(2, 80)]
    assert {r["doc_id"] for r in repeated_passages(rows).collect()} == {1, 2}
    assert remove_repeated_passages(rows.limit(0)).count() == repeated_passages(rows.limit(0)).count() == 0


def test_texts_without_an_id_of_their_own(spark):
    def run(name, n):
        return [f"{name}{k}" for k in range(n)]

    shared = run("s", 60)
    texts = [shared + run("a", 5), shared + run("b", 90), run("c", 30) + shared, run("d", 70), run("d", 70), run("e", 3)]
    for ids in ([None] * 6, [7, 7, 7, None, None, 7]):
        rows = spark.createDataFrame([(i, " ".join(t)) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string")
        result = remove_repeated_passages(rows).collect()
        assert sorted(r["n_words"] for r in result) == sorted(map(len, texts))
        # One copy of each passage stays, and all that stands beside it.
        assert sorted(w for r in result for w in r["kept_text"].split()) == sorted({w for t in texts for w in t})
        assert sorted((r["doc_id"] or 0) for r in result) == sorted(i or 0 for i in ids)
        spans = sorted((r["start_word"], r["n_words"], r["n_repeated_earlier"] > 0) for r in repeated_passages(rows).collect())
        assert [s[:2] for s in spans] == [(0, 60), (0, 60), (0, 70), (0, 70), (30, 60)] and sum(s[2] for s in spans) == 3


def test_neighbours_in_the_suffix_array_say_how_far_a_match_reaches(spark):
    shared = [f"s{k}" for k in range(49)]
    # In one text the passage breaks off a little earlier; each text is a slice of its own.
    ends = {1: 49, 2: 49, 3: 44, 4: 0}
    texts = {d: " ".join([*shared[:n], *(f"{'long' * 4000}{d}-{k}" for k in range(70))]) for d, n in ends.items()}
    docs = in_order(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "suffix-test")
    number = {r["id"]: r["doc_id"] for r in docs.collect()}
    found = {(number[r["id"]], r["start"]): r["room"] for r in matching_suffixes(docs).collect()}
    assert {d for d, _ in found} <= {1, 2, 3} and {d for d, _ in found} >= {1, 2}
    for (doc, start), room in found.items():
        # Words that differ look the same once in 64 times, so a match may look a little longer.
        assert 0 <= ends[doc] - start - 31 <= room <= ends[doc] - start - 31 + 3
    assert repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).count() == 0
