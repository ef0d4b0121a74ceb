"""A quality classifier that learns from heuristics instead of labelled documents.

Simple labellers vote on every document or abstain. Expectation-maximisation
over the counts of vote patterns estimates how often each labeller is right,
without labels. The resulting probabilities train a linear scorer on hashed
features, which also judges documents on which no labeller votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoaxtrail.llm.word_arrays import Words, slices

#: Most texts, chosen by their hash, on which the scorer is trained.
TRAINING_DOCUMENTS = 5000
FEATURES = 4096
LABELLERS = ("symbols", "capitals", "repeats", "variety", "columns", "prose")
ABSTAIN, BAD, GOOD = 0, 1, 2
_UPPER, _SYMBOL = np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91] = True
_SYMBOL[[*b"!#$%&*+/<=>@\\^_`{|}~"]] = True


def _by_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sums over the words of each text."""
    total = np.r_[0, np.cumsum(values)]
    return np.diff(total[words.first]).astype(float)


def votes(texts: pa.Array) -> np.ndarray:
    """The labellers' votes on each text, as one number in base 3. A text of fewer than five words gets none."""
    w = Words(texts)
    n = np.maximum(np.diff(w.first), 1)
    last, before = w.data[w.end - 1], w.data[np.maximum(w.end - 2, 0)]
    long = w.end - w.start > 1
    symbols = _by_text(w, _SYMBOL[last] & _SYMBOL[before] & long) / n
    capitals = _by_text(w, _UPPER[w.data[w.start]] & _UPPER[w.data[np.minimum(w.start + 1, w.end - 1)]] & long) / n
    same = np.r_[False, w.hashes[1:] == w.hashes[:-1]][: len(w.hashes)]
    repeats = _by_text(w, same) / n
    columns = _by_text(w, _SYMBOL[last] & ~long) / n
    plain = _by_text(w, ~_SYMBOL[last] & ~same) / n
    # How many of 256 hash values the words take, against as many random words.
    text = np.repeat(np.arange(len(texts)), np.diff(w.first))
    taken = np.bincount(text * 256 + (w.hashes & np.uint64(255)).astype(np.int64), minlength=256 * len(texts))
    variety = (taken.reshape(-1, 256) > 0).sum(1) / (256 * (1 - np.exp(-n / 256)))
    cast = (
        np.where(symbols > 0.2, BAD, ABSTAIN),
        np.where(capitals > 0.3, BAD, ABSTAIN),
        np.where(repeats > 0.2, BAD, ABSTAIN),
        np.where(variety < 0.35, BAD, ABSTAIN),
        np.where(columns > 0.25, BAD, ABSTAIN),
        np.where(plain < 0.6, BAD, np.where((plain > 0.8) & (variety > 0.35) & (capitals < 0.3), GOOD, ABSTAIN)),
    )
    pattern = sum(v * 3**i for i, v in enumerate(cast))
    return np.where(np.diff(w.first) < 5, 0, pattern).astype(np.int32)


def estimate_labels(counts: dict[int, int], rounds: int = 200) -> dict[int, float]:
    """Probability that a document is good, for each vote pattern.

    Expectation-maximisation in turn weighs the labellers' votes by their
    accuracies and counts how often each agrees with the outcome. A labeller
    that abstains says nothing. It starts from the view that a document is bad
    when any labeller says so.
    """
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns], float)
    cast = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = np.where((cast == BAD).any(1), 0.1, 0.9)
    for _ in range(rounds):
        voted = (cast != ABSTAIN) * weight[:, None]
        right = np.where(cast == GOOD, good[:, None], 1 - good[:, None]) * voted
        accuracy = (right.sum(0) + 9) / (voted.sum(0) + 10)
        prior = ((weight * good).sum() + 1) / (weight.sum() + 2)
        trust = np.log(accuracy / (1 - accuracy))
        odds = np.log(prior / (1 - prior)) + (((cast == GOOD) * 1.0 - (cast == BAD)) * trust).sum(1)
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return dict(zip(patterns.tolist(), good.tolist(), strict=True))


def _slots(w: Words) -> tuple[np.ndarray, ...]:
    """Hashed features of each word: its first and last two bytes, and whether it repeats the word before."""
    data = w.data.astype(np.uint64)
    ends = data[w.end - 1] * np.uint64(257) + data[np.maximum(w.end - 2, w.start)]
    starts = data[w.start] * np.uint64(257) + data[np.minimum(w.start + 1, w.end - 1)] + np.uint64(1 << 20)
    same = np.r_[False, w.hashes[1:] == w.hashes[:-1]][: len(w.hashes)].astype(np.uint64) + np.uint64(1 << 21)
    return tuple(((kind * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 12)).astype(np.int64) for kind in (ends, starts, same))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features that each text has: number of features of each text, then slot and share of the words of each feature."""
    w = Words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(w.first))
    found, count = np.unique(np.concatenate([text * FEATURES + slot for slot in _slots(w)]), return_counts=True)
    home = found // FEATURES
    return np.bincount(home, minlength=len(texts)), found % FEATURES, count / np.diff(w.first)[home]


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability that a text is good. A null or empty text has no features and gets the bias' probability."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def good(texts: pa.Array) -> pa.Array:
            parts = [np.zeros(0)]
            for part in slices(pa.record_batch([texts], ["text"])):
                w = Words(part["text"])
                total = _by_text(w, sum(weights[slot] for slot in _slots(w)).astype(float))
                parts.append(total / np.maximum(np.diff(w.first), 1))
            return pa.array(1 / (1 + np.exp(-(np.concatenate(parts) + bias))))

        return good(text.cast("string"))


def fit_scorer(x: tuple[np.ndarray, np.ndarray, np.ndarray], good: np.ndarray, steps: int = 300, decay: float = 1e-5) -> QualityModel:
    """Logistic regression on probabilities by accelerated gradient descent; both classes weigh the same.

    ``x`` holds the documents' features as ``features`` gives them.
    """
    weight = np.where(good > 0.5, 0.5 / max((good > 0.5).sum(), 1), 0.5 / max((good <= 0.5).sum(), 1))
    sizes, slot, share = x
    row = np.repeat(np.arange(len(sizes)), sizes)
    w, b = np.zeros(FEATURES), 0.0
    momentum, rate = np.zeros(FEATURES + 1), 4.0
    for _ in range(steps):
        score = np.bincount(row, share * w[slot], len(sizes)) + b
        error = weight * (1 / (1 + np.exp(-score)) - good)
        momentum = 0.9 * momentum - rate * np.r_[np.bincount(slot, share * error[row], FEATURES) + decay * w, error.sum()]
        w, b = w + momentum[:-1], b + momentum[-1]
    return QualityModel(w.astype(np.float32), float(b))


def fit_quality_model(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from all documents' votes; the scorer is fitted on at most ``training_documents`` different texts.

    Each of these counts once, however many copies it has, so no group of equal
    texts outweighs the others. Null texts teach nothing.
    """

    @F.arrow_udf("int")
    def pattern(texts: pa.Array) -> pa.Array:
        parts = [votes(p["text"]) for p in slices(pa.record_batch([texts], ["text"]))]
        return pa.array(np.concatenate([*parts, np.zeros(0, np.int32)]))

    text = F.col("text").cast("string")
    docs = docs.select(text.alias("text"), F.xxhash64(text).alias("hash")).where("text is not null")
    # At most 3**6 patterns.
    counts = {r[0]: r[1] for r in docs.groupBy(pattern(text).alias("pattern")).count().collect()}
    if not counts:
        return QualityModel(np.zeros(FEATURES, np.float32), 1.0)
    good = estimate_labels(counts)
    last = docs.select("hash").distinct().orderBy("hash").limit(training_documents).agg(F.max("hash")).first()[0]
    chosen = docs.where(F.col("hash") <= last).groupBy("hash").agg(F.first("text").alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, slot, share = features(part["text"])
                ends = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in (slot.astype(np.int32), share)]
                yield pa.RecordBatch.from_arrays([pa.array(votes(part["text"])), *lists], ["pattern", "slot", "share"])

    rows = chosen.select("text").mapInArrow(described, "pattern int, slot array<int>, share array<double>").toArrow()
    slot, share = (np.asarray(pc.list_flatten(rows[c].combine_chunks())) for c in ("slot", "share"))
    sizes = np.asarray(pc.list_value_length(rows["slot"]))
    return fit_scorer((sizes, slot, share), np.array([good[p] for p in rows["pattern"].to_pylist()]))
