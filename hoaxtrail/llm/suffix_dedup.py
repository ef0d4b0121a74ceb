"""Long passages that occur in several places, by a sparse suffix array.

Only suffixes that begin at a minimiser are kept: where the hash of eight words
is the smallest among its neighbours', which depends on the words alone and not
on their position. Suffixes that begin with the same words are sorted by the
words that follow, so the longest match of each is with a neighbour, and
comparing neighbours says how far it reaches. From there matches are extended
to the left and to the right to the full length of a passage.

The words that follow are compared by six bits of their hashes. Chance can only
make a match look longer; whole passages are confirmed afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoaxtrail.llm.repeated_windows import KEYED, SINGLE, anchors, in_order, keyed, listed, windows_around
from hoaxtrail.llm.word_arrays import Words, slices

PASSAGE = 50
#: A suffix is kept when it has the smallest hash among this many suffixes in a row.
NEIGHBOURS = 20
GRAM = 8
#: A suffix's order among those with the same beginning: six bits for each following word, the first ten in one number.
_BITS, _NEXT, _LAST = 6, 10, NEIGHBOURS - 1 - 10
_SUFFIXES = f"{KEYED}, next long, last long"
_SPANS = "doc_id long, start_word long, n_words long, n_repeated_earlier long"


def _minimisers(words: Words, begin: np.ndarray) -> np.ndarray:
    """The smallest gram among every NEIGHBOURS in a row (the first of equal ones)."""
    # Windows that cross from one text into the next choose a few suffixes more, which does no harm.
    if len(begin) < NEIGHBOURS:
        return np.arange(len(begin))
    rows = np.lib.stride_tricks.sliding_window_view(words.runs(begin, GRAM), NEIGHBOURS)
    return np.unique(np.arange(len(rows)) + rows.argmin(1))


def _following(words: Words, begin: np.ndarray, count: int) -> np.ndarray:
    """Numbers that sort as the ``count`` words from each word ``begin`` on do, by the first bits of their hashes."""
    # Beyond a text's end stand other words: its passages end there anyway.
    letters = np.r_[words.hashes >> np.uint64(64 - _BITS), np.zeros(NEIGHBOURS, np.uint64)].astype(np.int64)
    order = np.zeros(len(begin), np.int64)
    for k in range(count):
        order = order << _BITS | letters[begin + k]
    return order


def _alike(a: str, b: Column, count: int) -> Column:
    """How many of the ``count`` words that two numbers stand for are the same, from the first on."""
    differ = F.col(a).bitwiseXOR(b)
    return F.when(differ == 0, count).otherwise(count - F.ceil(F.length(F.bin(differ)) / _BITS)).cast("int")


def matching_suffixes(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """(id, start, room): the kept suffixes whose first words another one begins with too.

    room is how many further words, up to a whole passage, the longest such
    match has. ``docs`` comes from ``in_order``.
    """
    begins_with = passage - NEIGHBOURS + 1

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, text, begin = anchors(part, passage, begins_with, _minimisers)
                after = begin + begins_with
                order = {"next": _following(words, after, _NEXT), "last": _following(words, after + _NEXT, _LAST)}
                yield keyed(words.runs(begin, begins_with), np.asarray(part["id"])[text], begin - words.first[text], **order)

    same = Window.partitionBy("deal")
    in_word_order = same.orderBy("next", "last")

    def match(neighbour: Callable[[str], Column]) -> Column:
        following, last = neighbour("next").over(in_word_order), neighbour("last").over(in_word_order)
        return F.when(F.col("next") == following, _NEXT + _alike("last", last, _LAST)).when(following.isNotNull(), _alike("next", following, _NEXT))

    # Of suffixes that begin alike in one slice a single one is here, so how far the others match isn't known.
    several = F.max(F.col("at").bitwiseAND(3) != SINGLE).over(same)
    room = F.when(several, NEIGHBOURS - 1).otherwise(F.greatest(match(F.lag), match(F.lead)))
    return docs.mapInArrow(suffixes, _SUFFIXES).select("id", F.shiftright("at", 2).alias("start"), room.alias("room")).where("room IS NOT NULL")


def repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """The spans of each document that occur in more than one place, as first word and number of words.

    Every run of ``passage`` words that also starts elsewhere, in another
    document or the same one, is in a span; spans that touch are one.
    n_repeated_earlier counts the span's words that also occur in a smaller
    doc_id or further up: those may be removed, leaving one copy. Null, empty
    and short texts have no spans. A null doc_id counts as the smallest. Rows
    with the same doc_id and equal texts are one document; different texts of
    one doc_id, and all rows with a null one, are documents of their own.
    """
    docs = in_order(docs, "span-documents")
    found = windows_around(docs, matching_suffixes(docs, passage), passage, passage - NEIGHBOURS + 1, "suffixes")

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, place = listed(batch["windows"])
            order = np.lexsort((place, row))
            row, start, later = row[order], place[order] >> 1, place[order] & 1 == 1
            new = np.r_[True, (np.diff(row) != 0) | (np.diff(start) > passage)][: len(row)]
            span = np.flatnonzero(new)
            last = np.r_[span[1:], len(row)][: len(span)] - 1
            # Words newly covered by each later window.
            before = np.full(len(row), -passage)
            at, home, begin = np.flatnonzero(later), row[later], start[later]
            before[at[1:]] = np.where(home[1:] == home[:-1], begin[:-1], -passage)
            gain = np.where(later, np.minimum(start - before, passage), 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(row[span])),
                    pa.array(start[span]),
                    pa.array(start[last] - start[span] + passage),
                    pa.array(np.add.reduceat(gain, span) if len(span) else gain),
                ],
                ["doc_id", "start_word", "n_words", "n_repeated_earlier"],
            )

    return found.join(docs.select("id", "doc_id").distinct(), "id").mapInArrow(spans, _SPANS)

