"""Finding benchmark items in documents by greedy string tiling.

Runs of five words that a document shares with an item are the seeds. Seeds in
a row make matches; the longest match is marked as a tile, what overlaps it is
cut back, and so on until no match of five free words is left. Tiles may lie in
any order, so an item whose sentences were shuffled is still found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoaxtrail.llm.word_arrays import SMALL_SLICE_BYTES, Words, slices, spans

MIN_MATCH = 5
COVERAGE = 0.8
#: Benchmark text that is sent to the tasks at once; a larger benchmark goes in several blocks.
BLOCK_BYTES = 8 << 20
FOUND = "array<struct<item_id: bigint, coverage: double>>"


def tile(matches: list[tuple[int, int, int]], doc_words: int, item_words: int) -> int:
    """Words of the item that greedy tiles cover. matches: (length, start in the document, start in the item)."""
    heap = [(-n, i, j) for n, i, j in matches]
    heapq.heapify(heap)
    doc_free, item_free = np.ones(doc_words, bool), np.ones(item_words, bool)
    covered = 0
    while heap:
        n, i, j = heapq.heappop(heap)
        free = doc_free[i : i - n] & item_free[j : j - n]
        if free.all():
            doc_free[i : i - n] = item_free[j : j - n] = False
            covered -= n
            continue
        edges = np.flatnonzero(np.diff(np.r_[False, free, False]))
        for a, b in edges.reshape(-1, 2).tolist():
            if b - a >= MIN_MATCH:
                heapq.heappush(heap, (a - b, i + a, j + a))
    return covered


class Benchmark:
    """The seeds of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = Words(pa.array(texts, pa.string()), fold_case=True)
        self.ids, self.size = np.array(ids, np.int64), np.diff(words.first)
        item, begin = words.windows(MIN_MATCH)
        seeds = words.runs(begin, MIN_MATCH)
        order = np.argsort(seeds, kind="stable")
        self.item, self.place = item[order], (begin - words.first[item])[order]
        self.seeds, self.first, self.count = np.unique(seeds[order], return_index=True, return_counts=True)
        # Most document seeds are ruled out by their first 16 bits.
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.seeds >> np.uint64(48)).astype(np.int64)] = True

    def find(self, texts: pa.Array, coverage: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and coverage of each found pair, in the texts' order."""
        words = Words(texts, fold_case=True)
        text, begin = words.windows(MIN_MATCH)
        hashes = words.runs(begin, MIN_MATCH)
        hit = np.flatnonzero(self.maybe[(hashes >> np.uint64(48)).astype(np.int64)])
        seed = np.minimum(np.searchsorted(self.seeds, hashes[hit]), max(len(self.seeds) - 1, 0))
        same = self.seeds[seed] == hashes[hit] if len(self.seeds) else np.zeros(0, bool)
        hit, seed = hit[same], seed[same]
        if not len(hit):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        count = self.count[seed]
        entry = np.repeat(self.first[seed], count) + spans(count)
        text, at = np.repeat(text[hit], count), np.repeat(begin[hit], count)
        item, place = self.item[entry], self.place[entry]
        at = at - words.first[text]
        order = np.lexsort((at, at - place, item, text))
        text, item, at, place = text[order], item[order], at[order], place[order]
        # Seeds that follow each other in both texts are one match.
        joined = (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(at) == 1) & (np.diff(place) == 1)
        starts = np.flatnonzero(np.r_[True, ~joined][: len(text)])
        length = np.diff(np.r_[starts, len(text)]) + MIN_MATCH - 1
        pair = np.flatnonzero(np.r_[True, (np.diff(text[starts]) != 0) | (np.diff(item[starts]) != 0)][: len(starts)])
        found = []
        for a, b in zip(pair.tolist(), [*pair[1:].tolist(), len(starts)], strict=True):
            s = starts[a:b]
            t, i = int(text[s[0]]), int(item[s[0]])
            need = coverage * self.size[i]
            if length[a:b].sum() >= need:  # else the tiles can't reach it
                low = int(at[s].min())
                span = int((at[s] + length[a:b]).max()) - low
                matches = list(zip(length[a:b].tolist(), (at[s] - low).tolist(), place[s].tolist(), strict=True))
                covered = tile(matches, span, int(self.size[i]))
                if covered >= need:
                    found.append((t, i, covered / self.size[i]))
        t, i, c = np.array(found, float).reshape(-1, 3).T
        return t.astype(np.int64), self.ids[i.astype(np.int64)], c


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    ids, texts, held = [], [], 0
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    for row in rows.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        held += len(row[1].encode())
        if held >= BLOCK_BYTES:
            yield Benchmark(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield Benchmark(ids, texts)


def benchmark_matches(text: Column, benchmark: DataFrame, coverage: float = COVERAGE) -> Column:
    """An array of (item_id, coverage) of the benchmark items that a text contains.

    An item is found when tiles of five words or more cover at least
    ``coverage`` of its words; letter case (A-Z) doesn't count. Items of fewer
    than five words are never found, and a null or empty text contains none.
    """

    def finder(block: Benchmark):
        @F.arrow_udf(FOUND)
        def found(texts: pa.Array) -> pa.Array:
            offsets, ids, shares = [np.zeros(1, np.int64)], [], []
            for part in slices(pa.record_batch([texts], ["text"]), size=SMALL_SLICE_BYTES):
                t, i, c = block.find(part["text"], coverage)
                offsets.append(offsets[-1][-1] + np.cumsum(np.bincount(t, minlength=len(part))))
                ids.append(i)
                shares.append(c)
            pairs = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([*ids, np.zeros(0, np.int64)])), pa.array(np.concatenate([*shares, np.zeros(0)]))],
                ["item_id", "coverage"],
            )
            return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets), pa.int32()), pairs)

        return found(text.cast("string"))

    found = [finder(block) for block in _blocks(benchmark)]
    return F.concat(*found) if found else F.array().cast(FOUND)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage) of each benchmark item found in a document."""
    return docs.select("doc_id", F.inline(benchmark_matches(F.col("text"), benchmark, coverage)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that contain no benchmark item; columns as given."""
    return docs.where(F.size(benchmark_matches(docs["text"], benchmark, coverage)) == 0)
