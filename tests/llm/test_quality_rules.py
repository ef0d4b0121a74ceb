"""Document statistics against plain Python, the trees' constraints, and labels they never saw."""

import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hoaxtrail.llm.quality_rules import FEATURES, apply_quality_rules, fit_quality_rules, fit_trees
from hoaxtrail.sources.tables import read_table
from texts import SCHEMA, corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_counts(spark):
    lines = ["a b", " a b", "a b", "", "  ", "\t", "é*ß|<>&%$#", "a b", " ", " ", "\x0b"]
    run = " ".join(f"r{i}" for i in range(11))
    extra = ["\n".join(lines), "\n\n\n", f"{run} x {run}", f"{run} {run}\n{run}", "w " * 40, " ".join([run[:20]] * 9), "long " * 600_000]
    rows = [*corpus(), *((1000 + i, t, "", "", 0) for i, t in enumerate(extra)), (1000, extra[0], "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = apply_quality_rules(docs, fit_trees(np.zeros((0, len(FEATURES))), np.zeros(0))).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    got = sorted(((r["doc_id"], *r[1:6]) for r in found), key=key)
    assert got == sorted(((r[0], *counts(r[1])) for r in rows), key=key)
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        # Without any label, only the fixed rules speak.
        assert r["kept"] != r["base_failed"]


def test_constrained_statistics_only_lower_the_score():
    rng = np.random.default_rng(4)
    x = rng.random((3000, len(FEATURES)))
    # The labels contradict the constraint in part: documents are bad in the middle of the range.
    good = (np.abs(x[:, 2] - 0.5) > 0.2) & (x[:, 0] > 0.3) ^ (rng.random(3000) < 0.1)
    trees = fit_trees(x, good.astype(float))
    assert ((trees.score(x) > 0) == good).mean() > 0.6
    for feature, sign in enumerate(FEATURES.values()):
        steps = np.repeat(x[:200, None], 40, 1)
        steps[:, :, feature] = np.linspace(0, 1, 40)
        change = np.diff(trees.score(steps.reshape(-1, x.shape[1])).reshape(200, 40), axis=1)
        assert sign == 0 or (sign * change >= -1e-12).all()
    assert np.ptp(trees.score(x)) > 1


def test_rules_agree_with_labels_they_never_saw(spark, data_root):
    docs, labels = (read_table(spark, os.path.join(data_root, "sf0.1"), t) for t in ("documents", "labels"))
    trees = fit_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    judged = apply_quality_rules(docs, trees).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    right = {r[0]: r[1] for r in judged.groupBy("quality").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).collect()}
    assert right[0] > 0.97 and right[1] > 0.99


def test_odd_labels_and_empty_tables(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    labels = spark.createDataFrame([(1, 1, "a"), (1, 0, "b"), (2, None, ""), (None, 1, ""), (3, 7, ""), (4, 1, ""), (4, 1, "")], "doc_id long, quality int, text string")
    assert apply_quality_rules(docs, fit_quality_rules(docs, labels)).count() == docs.count()
    empty = fit_quality_rules(docs.limit(0), labels.limit(0))
    assert apply_quality_rules(docs.limit(0), empty).count() == 0 and empty.base > 0
