"""Whitening against exact fractions and on odd vectors."""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from hoaxtrail.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def vectors(rows=60, size=6, seed=2):
    """Made-up vectors with dependent dimensions, repeated rows and rows to leave out; the last columns only clash."""
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(rows, size)) @ rng.normal(size=(size, size)) + 3
    out = [(i, [float(np.float32(c)) for c in v], 1, "x") for i, v in enumerate(mixed)]
    out += [(5, out[5][1], 2, None), (None, out[7][1], None, None)]
    odd = [None, [], [None] + [1.0] * (size - 1), [math.nan] + [1.0] * (size - 1), [1.0] * (size - 1) + [-math.inf]]
    return out + [(900 + i, v, 0, "") for i, v in enumerate(odd)]


def whole(rows):
    good = [r for r in rows if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]
    return [[math.floor(64 * Fraction(c)) + 1_000_000 for c in r[1]] for r in good], good


def test_covariance_and_deviations_are_exact(spark):
    rows = vectors()
    x, good = whole(rows)
    n, size = len(x), len(x[0])
    means = [Fraction(sum(v[i] for v in x), n) for i in range(size)]
    covariance = np.array([[float(sum((v[i] - means[i]) * (v[j] - means[j]) for v in x) / n) for j in range(size)] for i in range(size)])
    found = defaultdict(dict)
    for r in whiten(spark.createDataFrame(rows, SCHEMA), components=4).where("vec_id is not null and vec_id != 5").collect():
        found[r["vec_id"]][r["component"]] = r
    variances, axes = np.linalg.eigh(covariance)
    for v, (vec_id, *_) in zip(x, good, strict=True):
        if vec_id in (None, 5):
            continue
        assert sorted(found[vec_id]) == [1, 2, 3, 4]
        deviation = sum((n * c - n * m) ** 2 for c, m in zip(v, means, strict=True))
        for k, r in found[vec_id].items():
            assert (r["n"], r["deviation"]) == (n, deviation)
            expected = sum(float(c - m) * a for c, m, a in zip(v, means, axes[:, -k], strict=True)) / math.sqrt(variances[-k])
            assert abs(abs(r["whitened"]) - abs(expected)) < 1e-9
            assert abs(r["explained"] - variances[-k] / np.trace(covariance)) < 1e-12 and r["identity_error"] < 1e-9


def test_large_entries_keep_exact_sums(spark):
    rows = [(i, [1e8 * (i % 3), -1e8 * (i % 5)], 0, "") for i in range(30)]
    x, _ = whole(rows)
    fit = fit_whitening(spark.createDataFrame(rows, SCHEMA))
    assert (fit.count, fit.sums) == (30, [sum(c) for c in zip(*x, strict=True)])
    assert np.isclose(fit.trace, np.var([v[0] for v in x]) + np.var([v[1] for v in x]), rtol=1e-9)
    deviation = [r["deviation"] for r in whiten(spark.createDataFrame(rows, SCHEMA)).where("component = 1").orderBy("vec_id").collect()]
    assert deviation == [sum((30 * c - s) ** 2 for c, s in zip(v, fit.sums, strict=True)) for v in x]


def test_dimensions_without_variance_and_empty_tables(spark):
    flat = spark.createDataFrame([(i, [float(i), 2.0, float(2 * i)], 0, "") for i in range(9)], SCHEMA)
    assert [r[0] for r in whiten(flat).select("component").distinct().collect()] == [1]
    assert whiten(flat.where("vec_id = 3")).count() == whiten(flat.limit(0)).count() == 0
    assert whiten(flat.limit(0)).columns == whiten(flat.withColumn("component", F.lit(1))).columns
