"""Quality rules learned from labelled documents: boosted trees over document statistics.

Statistics that only speak against a document can only lower its score
(monotonic constraints), so a rule never rewards, say, more repetition. The
trees are kept as arrays of nodes, and all documents of a slice go down all
trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoaxtrail.llm.repeated_windows import covered
from hoaxtrail.llm.word_arrays import Words, mix, slices

#: Most labelled documents on which the trees are trained.
TRAINING_DOCUMENTS = 20_000
ROUNDS, DEPTH, RATE = 60, 3, 0.2
BINS = 64
#: Weight that draws a node's value towards zero, and the least weight of documents in a node.
DAMPING, LEAST = 1.0, 2.0
REPEAT_WINDOW = 8
#: A document of fewer words, or with more than this percentage of its words repeated, always fails.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: What the trees see, and whether a higher value may only raise (1) or only lower (-1) the score.
FEATURES = {
    "words": 0,
    "letters_per_word": 0,
    "symbols_per_word": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "capitals_per_letter": -1,
    "exclamations_per_word": -1,
    "different_words": 0,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _bytes(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[*characters]] = True
    return table


_SYMBOLS, _EXCLAMATIONS = _bytes(b"#*$%&|<>"), _bytes(b"!?")
_CAPITALS, _CONTINUED = _bytes(bytes(range(65, 91))), _bytes(bytes(range(128, 192)))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    text = np.asarray(pc.list_parent_indices(lines), np.int64)
    lines = pc.list_flatten(lines).dictionary_encode()
    wordy = np.asarray(pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]"), bool)
    line = np.asarray(lines.indices, np.int64)
    text, line = text[wordy[line]], line[wordy[line]]
    different = np.unique(text * max(len(wordy), 1) + line) // max(len(wordy), 1)
    return np.bincount(text, minlength=len(texts)) - np.bincount(different, minlength=len(texts))


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts of COUNTS and the values of FEATURES, one row for each text."""
    w = Words(texts)
    n = np.diff(w.first)
    home = np.repeat(np.arange(len(n)), n)

    def held(table: np.ndarray) -> np.ndarray:
        """How many such bytes each text's words hold."""
        at = np.flatnonzero(table[w.data])
        return np.bincount(home[np.searchsorted(w.start, at, side="right") - 1], minlength=len(n))

    letters = np.bincount(home, w.end - w.start, len(n)).astype(np.int64) - held(_CONTINUED)
    text, begin = w.windows(REPEAT_WINDOW)
    # A window's hash together with its text, so that only windows of one text are equal.
    window = mix(w.runs(begin, REPEAT_WINDOW) + mix(text.astype(np.uint64)))
    order = np.argsort(window)
    same = window[order[1:]] == window[order[:-1]]
    again = order[np.r_[same, False][: len(order)] | np.r_[False, same][: len(order)]]
    repeated = np.bincount(home[covered(w, text[again], begin[again] - w.first[text[again]], REPEAT_WINDOW)], minlength=len(n))
    different = np.unique(mix(w.hashes + mix(home.astype(np.uint64))), return_index=True)[1]
    counts = np.stack([n, letters, held(_SYMBOLS), _repeated_lines(texts), repeated], 1)
    words, lines = np.maximum(n, 1), np.asarray(pc.fill_null(pc.count_substring(texts, "\n"), 0)) + 1
    values = [n, letters / words, counts[:, 2] / words, counts[:, 3] / lines, repeated / words]
    values += [held(_CAPITALS) / np.maximum(letters, 1), held(_EXCLAMATIONS) / words, np.bincount(home[different], minlength=len(n)) / words]
    return counts, np.stack(values, 1).astype(float)


@dataclass
class Trees:
    """Trees of one depth as arrays (tree, node); node k goes on to 2k + 1, or to 2k + 2 if its feature exceeds its edge."""

    feature: np.ndarray
    edge: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds that a document is good."""
        tree, row = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(tree)), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.edge[tree, node])
        return self.base + self.value[tree, node].sum(1)


def _best_split(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, low: float, high: float, signs: np.ndarray):
    """(gain, feature, bin, value of the lower part, value of the upper part) of the best allowed split."""

    def gain(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(-g / (h + DAMPING), low, high)
        return -(g * value + (h + DAMPING) * value**2 / 2), value

    best = (1e-9, 0, 0, 0.0, 0.0)
    whole, _ = gain(slope.sum(), weight.sum())
    for feature, sign in enumerate(signs):
        g, h = (np.cumsum(np.bincount(bins[:, feature], v, BINS)) for v in (slope, weight))
        (lower, below), (upper, above) = gain(g, h), gain(g[-1] - g, h[-1] - h)
        allowed = (h >= LEAST) & (h[-1] - h >= LEAST) & (sign * (above - below) >= 0)
        gains = np.where(allowed, lower + upper - whole, 0)
        k = int(gains.argmax())
        if gains[k] > best[0]:
            best = float(gains[k]), feature, k, float(below[k]), float(above[k])
    return best


def _grow(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, ...]:
    """One tree: the feature, the bin and the value of each node."""
    nodes = 2 ** (DEPTH + 1) - 1
    feature, edge, value = np.zeros(nodes, np.int64), np.full(nodes, BINS), np.zeros(nodes)
    bounds = [(-np.inf, np.inf)] * nodes
    rows = {0: np.arange(len(bins))}
    for k in range(nodes // 2):
        here = rows.pop(k)
        low, high = bounds[k]
        gain, f, cut, below, above = _best_split(bins[here], slope[here], weight[here], low, high, signs)
        left, right = 2 * k + 1, 2 * k + 2
        bounds[left] = bounds[right] = low, high
        if gain <= 1e-9:
            # Everything goes on to the left with the node's own value.
            below = above = value[k]
            upper = np.zeros(len(here), bool)
        else:
            feature[k], edge[k] = f, cut
            upper = bins[here, f] > cut
            middle = (below + above) / 2
            if signs[f] > 0:
                bounds[left], bounds[right] = (low, middle), (middle, high)
            elif signs[f] < 0:
                bounds[left], bounds[right] = (middle, high), (low, middle)
        value[left], value[right] = below, above
        rows[left], rows[right] = here[~upper], here[upper]
    return feature, edge, value


def fit_trees(x: np.ndarray, good: np.ndarray, signs: tuple[int, ...] = tuple(FEATURES.values())) -> Trees:
    """Boost trees on the features' ranks; ``good`` holds probabilities. Without rows, every document is good."""
    share = (good.sum() + 1) / (len(good) + 1.5)
    base = float(np.log(share / (1 - share)))
    nodes = 2 ** (DEPTH + 1) - 1
    out = Trees(np.zeros((ROUNDS, nodes), np.int64), np.full((ROUNDS, nodes), np.inf), np.zeros((ROUNDS, nodes)), base)
    if not len(x):
        return out
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[:-1], method="lower")) for column in x.T]
    bins = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)], 1)
    score = np.full(len(x), base)
    for t in range(ROUNDS):
        likely = 1 / (1 + np.exp(-score))
        feature, cut, value = _grow(bins, likely - good, likely * (1 - likely), np.array(signs))
        out.feature[t], out.value[t] = feature, RATE * value
        out.edge[t] = [edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut, strict=True)]
        score += Trees(out.feature[t : t + 1], out.edge[t : t + 1], out.value[t : t + 1], 0.0).score(x)
    return out


def fit_quality_rules(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Trees:
    """Train on at most ``training_documents`` documents (doc_id, text) that have a label (doc_id, quality 0 or 1).

    Labels without a doc_id or a quality teach nothing; several of one document
    are averaged. Of several texts with one doc_id, one is taken.
    """
    known = labels.where("doc_id is not null and quality between 0 and 1").groupBy(F.col("doc_id").alias("_id")).agg(F.avg("quality").alias("_good"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(training_documents)
    texts = docs.select(docs["doc_id"].alias("_id"), docs["text"].cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "_id").groupBy("_id", "_good").agg(F.max("text").alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values = statistics(part["text"])[1]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([part["_good"], lists], ["good", "x"])

    found = rows.select("_good", "text").mapInArrow(measured, "good double, x array<double>").toArrow()
    x = np.asarray(pc.list_flatten(found["x"].combine_chunks())).reshape(-1, len(FEATURES))
    return fit_trees(x, np.asarray(found["good"].combine_chunks(), float))


def apply_quality_rules(docs: DataFrame, trees: Trees) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, score) for each document.

    Words are runs of anything but space and 0x09-0x0D. word_chars counts the
    characters in them, n_symbols those of ``#*$%&|<>``, n_dup_lines the lines
    with a word that equal an earlier line, and n_repeat_words the words in
    runs of eight that the text holds more than once. A text of fewer than 20
    words, or with more than 30 percent of them repeated, fails at once; all
    others are kept when the trees give them a score (log odds) of 0 or more. A null or
    empty text has no words and fails. Repeated rows give repeated results.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts, values = statistics(part["text"])
                score = trees.score(values)
                failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])
                columns = [*counts.T, failed, ~failed & (score >= 0), score]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(np.ascontiguousarray(c)) for c in columns)], names)

    names = ["doc_id", *COUNTS, "base_failed", "kept", "score"]
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    types = f"doc_id {doc_id}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, score double"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(judge, types)
