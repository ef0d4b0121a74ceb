"""Removing passages that occur earlier in the corpus, by difference-cover anchors.

Words are hashed only at positions that fall on a difference cover modulo a
period. Any two positions share an offset below the period at which both are on
the cover, so equal windows always share an aligned anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoaxtrail.llm.repeated_windows import covered, in_order, listed, repeated_windows
from hoaxtrail.llm.word_arrays import Words, slices

WINDOW = 20
PERIOD = 13
#: Every number modulo 13 is a difference of two of these.
COVER = (0, 1, 3, 9)
_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _on_cover(words: Words, begin: np.ndarray) -> np.ndarray:
    text = np.searchsorted(words.first, begin, side="right") - 1
    return np.isin(np.arange(PERIOD), COVER)[(begin - words.first[text]) % PERIOD]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Each document without the words of passages that also start earlier.

    A word goes when it lies in ``window`` consecutive words of its document
    that also start in a document with a smaller doc_id, or further up in the
    same one. Windows are judged on the input. Words are runs of anything but
    space and 0x09-0x0D, and are compared unchanged. kept_text holds the kept
    words joined by single spaces (null unless ``with_text``), kept_sha256 its
    SHA-256. A null or empty text has no words. A null doc_id counts as the
    smallest. Rows with the same doc_id and equal texts are one document, so
    they don't remove each other's words; different texts of one doc_id, and
    all rows with a null one, are documents of their own.
    """
    docs = in_order(docs, "passage-documents")
    found = repeated_windows(docs, window, window - PERIOD + 1, _on_cover, "passages")
    later = found.select("id", F.filter("windows", lambda w: w % 2 == 1).alias("windows")).where(F.size("windows") > 0)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part["text"])
                text, start = listed(part["windows"])
                keep = np.flatnonzero(~covered(words, text, start >> 1, window))
                home = np.searchsorted(words.first, keep, side="right") - 1
                # A kept word takes the white space after it along, as one space, if another follows.
                more = np.r_[home[1:] == home[:-1], False][: len(keep)]
                edges = np.zeros(len(words.data) + 2, np.int8)
                np.add.at(edges, words.start[keep], 1)
                np.add.at(edges, words.end[keep] + more, -1)
                data = words.data.copy()
                data[words.end[keep[more]]] = 0x20
                data = data[np.cumsum(edges, dtype=np.int8)[: len(data)] > 0].tobytes()
                sizes = np.bincount(home, words.end[keep] - words.start[keep] + more, len(part)).astype(np.int64)
                ends = np.cumsum(sizes)
                texts = [data[e - n : e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                count = np.diff(words.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        pa.array(count),
                        pa.array(count - np.bincount(home, minlength=len(part))),
                        pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                        pa.array(texts if with_text else [None] * len(texts), pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
                )

    return docs.join(later.hint("shuffle_hash"), "id", "left").mapInArrow(cut, _RESULT)
