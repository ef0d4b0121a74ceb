"""Near-duplicate groups against all pairs."""

import random
import re
import tracemalloc

import pyarrow as pa

import corpus_pipeline
from hoaxtrail.llm import near_dedup
from hoaxtrail.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, content string, one int"


def edited(rng, words, edits):
    """A copy with some words replaced, dropped or added."""
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[f"new{rng.randrange(10**6)}"], [], [words[at], f"in{rng.randrange(10**6)}"]])
    return words


def corpus():
    rng = random.Random(5)
    texts = [None, "", " \n", "One two", "one  TWO", "one two three"]
    for size, copies in ((40, 8), (150, 60), (400, 20)):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        family = [base]
        for _ in range(copies):
            family.append(edited(rng, rng.choice([base, family[-1]]), rng.randrange(8)))
        texts += [" ".join(w) for w in family] + [" ".join(base[: size * k // 20]) for k in range(10, 20)]
    texts += [" ".join(f"w{rng.randrange(3000)}" for _ in range(100)) for _ in range(40)]
    texts += texts[3:30]
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


def groups(rows):
    """Number of shingles and smallest reachable id of each row, by comparing all pairs."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and y and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


def test_groups_match_all_pairs(spark):
    rows = corpus()
    df = spark.createDataFrame([(i, t, "c", 1) for i, t in rows], SCHEMA)
    expected = groups(rows)
    got = near_duplicates(df).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected and len(got) == len(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(d for d, (_, c) in expected.items() if c == d)


def test_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c d e f", "", 0), (3, "A b c d e f", "", 0), (4, None, None, None)], SCHEMA)
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates(df).collect()} == {(None, None, True), (3, None, False), (4, 4, True)}
    assert near_duplicates(df.limit(0)).count() == drop_near_duplicates(df.limit(0)).count() == 0


def test_pairs_far_from_the_text_that_shares_most_keys(spark):
    rng = random.Random(3)
    template = [f"t{k}" for k in range(200)]

    def own(n):
        return [f"o{rng.randrange(10**9)}" for _ in range(n)]

    # All texts share a template, but only those of a pair are linked.
    texts = [template + own(48) for _ in range(150)]
    for _ in range(150):
        pair = template + own(60)
        texts += [pair + own(18), pair + own(18)]
    rows = [(i, " ".join(t), "", 0) for i, t in enumerate(texts)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == groups([r[:2] for r in rows])
    assert sum(d != c for d, (_, c) in got.items()) == 150


def test_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    words = [f"w{k}" for k in range(104)]
    texts = [words, [*words[:94], *(f"x{k}" for k in range(10))], [*words[:84], *(f"y{k}" for k in range(20))]]
    df = spark.createDataFrame([(i, " ".join(t), "", 0) for i, t in enumerate(texts)], SCHEMA)
    # Of 100 shingles, the first two texts share 90 (0.82 of the union); the third shares 80 with each (0.67).
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, df, "").collect()) == [0, 2]
    assert drop_near_duplicates(df).count() == 3


def test_one_row_of_a_group_stays_when_ids_are_missing_or_shared(spark):
    words = [f"w{k}" for k in range(100)]
    near = [" ".join([*words, *(f"x{k}" for k in range(n))]) for n in (0, 1, 2)]
    for doc_id in (None, 1):
        rows = [(doc_id, t, "", 0) for t in [*near, near[0], None, ""]] + [(5, near[1], "", 0)]
        df = spark.createDataFrame(rows, SCHEMA)
        left = drop_near_duplicates(df).collect()
        assert len(left) == 3 and sum(bool(r["text"]) for r in left) == 1 and {r["doc_id"] for r in left} == {doc_id}


def test_texts_that_share_a_template_take_few_comparisons(spark, monkeypatch):
    compared = []
    compare = near_dedup._compared

    def counted(*args):
        result = compare(*args)
        compared.append(result.count())
        return result

    monkeypatch.setattr(near_dedup, "_compared", counted)
    template, taken = [f"t{k}" for k in range(200)], []
    for texts in (150, 600):
        rng = random.Random(texts)
        rows = [(i, " ".join(template + [f"o{rng.randrange(10**9)}" for _ in range(60)]), "", 0) for i in range(texts)]
        compared.clear()
        assert near_duplicates(spark.createDataFrame(rows, SCHEMA)).where("kept").count() == texts
        taken.append(sum(compared))
    assert taken[1] < 5 * taken[0] < 20 * 150


def test_many_copies_with_words_lost_or_changed(spark):
    rng = random.Random(8)
    base = [f"b{k}" for k in range(120)]
    texts = []
    for _ in range(220):
        words = edited(rng, base, rng.randrange(12))
        # Some are cut short, and some are edited copies of such a copy.
        texts.append(words[: rng.choice([120, 120, 100, 96, 90])])
        if rng.random() < 0.3:
            texts.append(edited(rng, texts[-1], rng.randrange(4)))
    rows = [(i, " ".join(t), "", 0) for i, t in enumerate(texts)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == groups([r[:2] for r in rows]) and len({c for _, c in got.values()}) > 5


def test_shingles_of_many_texts_are_not_all_in_memory_at_once():
    texts = pa.array([" ".join(f"w{k * i % 9973}" for k in range(400)) for i in range(1, 2001)])
    near_dedup.content_of.func(texts[:1])
    tracemalloc.start()
    found = near_dedup.content_of.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(texts) and peak < 24 << 20


def test_a_join_on_digests_computes_them_once(spark):
    texts = spark.createDataFrame([("one two three four five six",)], "text string")
    wanted = spark.createDataFrame([(bytes(16),)], "content binary")
    joined = texts.withColumn("content", near_dedup.content_of("text")).join(wanted, "content", "left_semi")
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
