"""Where windows of words occur more than once in a corpus.

Two passes find them without shuffling every window. The first hashes short
runs of words at few chosen places (anchors) and finds those that occur again.
The second hashes the whole windows around such anchors only. Callers choose
the places, so that two equal windows always have an anchor in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoaxtrail.llm.exact_dedup import text_digest
from hoaxtrail.llm.steps import saved
from hoaxtrail.llm.word_arrays import Words, mix, slices

#: Stands for a null doc_id, as the smallest.
NO_ID = -(1 << 63)
#: role of an occurrence: the only one in its slice, a later one in its slice, the first of several there.
SINGLE, _LATER, _FIRST = 0, 1, 2
KEYED = "deal long, id long, at long"
#: Chooses anchors among the words of a slice that may begin one.
Places = Callable[[Words, np.ndarray], np.ndarray]
_PLACES = "id long, start long, later boolean"


def with_id(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col("text").cast("string"))


def in_order(docs: DataFrame, name: str) -> DataFrame:
    """(id, doc_id, text) of each row, with ids that number the documents in order of doc_id, null first.

    Rows with the same doc_id and equal texts are one document. All others are
    documents of their own, every row with a null doc_id among them; those of
    one doc_id are in order of their texts' digests. ``name`` names the written
    copy that keeps the numbers stable.
    """
    document = ["doc_id", "_digest", "_row"]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("_digest", text_digest(F.col("text")))
    rows = rows.withColumn("_row", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    rows = rows.repartitionByRange(*document).sortWithinPartitions(*document).withColumn("_place", F.monotonically_increasing_id())
    return saved(rows.select(F.min("_place").over(Window.partitionBy(*document)).alias("id"), "doc_id", "text"), name)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before in any column."""
    out = np.ones(len(columns[0]), bool)
    if len(out):
        out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def keyed(key: np.ndarray, doc: np.ndarray, start: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    """Rows to be grouped by ``deal``: one for each key and slice is dealt by its key, the others anywhere.

    So a key that fills a large part of the corpus sends one row a slice to its
    task. ``at`` is start * 4 + role; ``more`` names further columns to carry.
    """
    order = np.lexsort((start, doc, key))
    key, doc, start = key[order], doc[order], start[order]
    first = np.flatnonzero(_changes(key))
    size = np.diff(np.r_[first, len(key)])
    role = np.full(len(key), _LATER)
    role[first] = np.where(size > 1, _FIRST, SINGLE)
    # Rows with one id are one document: the same place again isn't a later one.
    there = (doc != np.repeat(doc[first], size)) | (start != np.repeat(start[first], size)) | (role != _LATER)
    deal = np.where(role == _LATER, mix(key + start.astype(np.uint64) + doc.astype(np.uint64)), key).view(np.int64)
    columns = {"deal": deal, "id": doc, "at": start * 4 + role} | {name: x[order] for name, x in more.items()}
    return pa.RecordBatch.from_pydict({name: pa.array(x[there]) for name, x in columns.items()})


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and place, those whose key occurs again; later: not the first place of its key."""
    held = None  # the last row, the first place of its key and whether the row has been returned
    for batch in batches:
        deal, doc, at = (np.asarray(batch[c]) for c in ("deal", "id", "at"))
        start, role = at >> 2, at & 3
        later = role == _LATER
        out = [(doc[later], start[later], np.ones(later.sum(), bool))]
        deal, doc, start, role = (x[~later] for x in (deal, doc, start, role))
        if held:
            deal, doc, start, role = (np.r_[h, x] for h, x in zip(held[0], (deal, doc, start, role), strict=True))
        if len(deal):
            new = _changes(deal)
            first = np.maximum.accumulate(np.where(new, np.arange(len(deal)), 0))
            first_doc, first_start = doc[first], start[first]
            if held:
                first_doc[first == 0], first_start[first == 0] = held[1]
            again = ~new | np.r_[~new[1:], False] | (role == _FIRST)
            sent = bool(held and held[2])
            give = again.copy()
            give[0] &= not sent
            out.append((doc[give], start[give], ((doc != first_doc) | (start != first_start))[give]))
            last = [x[-1:] for x in (deal, doc, start, role)]
            held = last, (first_doc[-1], first_start[-1]), bool(again[-1]) or (sent and len(deal) == 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["id", "start", "later"])


def _repeated(keyed: DataFrame) -> DataFrame:
    return keyed.repartition("deal").sortWithinPartitions("deal", "id", "at").mapInArrow(_settle, _PLACES)


def anchors(part: pa.RecordBatch, window: int, anchor: int, places: Places) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a slice, and the text and first word of each anchor that ``places`` chooses in it."""
    words = Words(part["text"])
    text, begin = words.windows(anchor)
    long = np.diff(words.first)[text] >= window
    text, begin = text[long], begin[long]
    chosen = places(words, begin)
    return words, text[chosen], begin[chosen]


def repeated_windows(docs: DataFrame, window: int, anchor: int, places: Places, name: str) -> DataFrame:
    """(id, windows): for each document that has any, the windows of ``window`` words that occur more than once.

    ``docs`` comes from ``in_order``. ``places(words, begin)`` chooses, among the words ``begin`` that have
    ``anchor`` words of their text ahead, the anchors. An anchor must lie
    wholly in its windows. ``windows`` is as in ``windows_around``.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, text, begin = anchors(part, window, anchor, places)
                yield keyed(words.runs(begin, anchor), np.asarray(part["id"])[text], begin - words.first[text])

    again = _repeated(docs.mapInArrow(hashed, KEYED)).withColumn("room", F.lit(window - anchor))
    return windows_around(docs, again, window, anchor, name)


def windows_around(docs: DataFrame, places: DataFrame, window: int, anchor: int, name: str) -> DataFrame:
    """(id, windows): the windows that hold one of the anchors (id, start, room) and occur more than once.

    ``room`` is how many words after the anchor its windows may reach, at most
    ``window - anchor``. ``windows`` holds start * 2 + 1 for a window whose
    words also start earlier (in a smaller id, or further up in the same
    document), start * 2 for a first occurrence.
    """
    reach = window - anchor

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part["text"])
                lists = part["anchors"]
                text = np.repeat(np.arange(len(part)), np.diff(np.asarray(lists.offsets)))
                start, room = np.divmod(np.asarray(lists.flatten()), reach + 1)
                at = words.first[text] + start
                # Every window that holds the anchor: extended to the left and to the right.
                low = np.maximum(at - reach, words.first[text])
                count = np.maximum(np.minimum(at - reach + room, words.first[text + 1] - window) - low + 1, 0)
                near = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(near, low, np.where(count, 1, 0))
                np.add.at(near, low + count, np.where(count, -1, 0))
                begin = np.flatnonzero(np.cumsum(near) > 0)
                text = np.searchsorted(words.first, begin, side="right") - 1
                yield keyed(words.runs(begin, window), np.asarray(part["id"])[text], begin - words.first[text])

    packed = F.col("start") * (reach + 1) + F.col("room")
    listed = places.groupBy("id").agg(F.collect_list(packed).alias("anchors"))
    found = docs.join(saved(listed, f"{name}-anchors").hint("shuffle_hash"), "id").mapInArrow(windows, KEYED)
    place = F.col("start") * 2 + F.col("later").cast("long")
    return saved(_repeated(found).groupBy("id").agg(F.collect_list(place).alias("windows")), f"{name}-windows")


def covered(words: Words, text: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window that begins at word ``start`` of its text."""
    edges = np.zeros(len(words.start) + 1, np.int64)
    at = words.first[text] + start
    np.add.at(edges, at, 1)
    np.add.at(edges, at + window, -1)
    return np.cumsum(edges)[:-1] > 0


def listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and value of each element of a list column; a null list has none."""
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
    return np.repeat(np.arange(len(column)), sizes), np.asarray(column.flatten())

