"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences and a rest. The
rests are placed by shortest-pack-first over the histogram of their lengths:
longest lengths first, each into the sequences that hold least so far. The
histogram has at most one bin per length, so the plan is small at any corpus
size; rests are then joined to the plan by their rank within their length.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoaxtrail.llm.steps import numbered
from hoaxtrail.llm.word_arrays import slices, spans

SEQUENCE_TOKENS = 4096
#: Words whose ids a task remembers; others are tokenised again (about 20 MB).
REMEMBERED_WORDS = 100_000
#: Letters and punctuation of plain words: A-Z, a-z and the accented letters of Latin-1, and what ASCII has besides letters and digits.
LETTERS = "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha() and c not in "\xaa\xb5\xba")
PUNCTUATION = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum())
_PLAIN_WORD = re.compile(f"([{LETTERS}]+)([{re.escape(PUNCTUATION)}]*)")
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Token ids of whole texts from the ids of their words.

    Right for tokenizers whose pieces never span white space. Each distinct
    word of a slice is tokenised once. Most words are letters with punctuation
    after them; where the tokenizer separates the two, its model gets them
    directly, without the slower rules for text in general.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.written = {ord(c): "".join(self._pieces(c)) for c in LETTERS + PUNCTUATION}
        separate = [LETTERS.translate(self.written), PUNCTUATION.translate(self.written)]
        self.separates = self._pieces(LETTERS + PUNCTUATION) == separate

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model gets for a text."""
        rules, splits = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = rules.normalize_str(text) if rules else text
        return [piece for piece, _ in splits.pre_tokenize_str(text)] if splits else [text]

    def _remember(self, text: str, ids: list[int]) -> bytes:
        data = np.array(ids, np.uint32).tobytes()
        if len(self.known) < REMEMBERED_WORDS:
            self.known[text] = data
        return data

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as bytes of 32-bit numbers."""
        known, written, model = self.known, self.written, self.tokenizer.model
        out: list[bytes | None] = []
        for word in words:
            ids = known.get(word)
            if ids is None and self.separates and (parts := _PLAIN_WORD.fullmatch(word)):
                ids = b""
                for part in filter(None, parts.groups()):
                    ids += known.get(part) or self._remember(part, [t.id for t in model.tokenize(part.translate(written))])
            out.append(ids)
        other = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(other, self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False), strict=True):
            out[i] = self._remember(words[i], e.ids)
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids of each text (a null text has none)."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        column = words.flatten().dictionary_encode()
        ids = self._word_ids(column.dictionary.to_pylist())
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first, flat = np.cumsum(size) - size, np.frombuffer(b"".join(ids), np.uint32)
        used = np.asarray(column.indices)
        counts = size[used]
        ends = np.r_[0, np.cumsum(counts)][np.asarray(words.offsets) - words.offsets[0].as_py()]
        return flat[np.repeat(first[used], counts) + spans(counts)], np.diff(ends)


@lru_cache(maxsize=1)
def task_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python process, with the words that its earlier tasks have met."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``size`` ids.

    A null or empty text is the end id alone. ids_crc32 is the CRC-32 of the
    piece's ids as little-endian 32-bit numbers.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_tokenizer(definition)
        for batch in batches:
            for part in slices(batch):
                ids, counts = encoder.encode(part["text"])
                ends = np.cumsum(counts)
                tokens = counts + 1
                pieces = -(-tokens // size)
                row, number = np.repeat(np.arange(len(counts)), pieces), spans(pieces)
                start = number * size
                length = np.minimum(tokens[row] - start, size)
                closing = np.array([end_id], np.uint32).tobytes()
                data, begin = memoryview(ids.astype("<u4")).cast("B"), (ends - counts)[row] + start
                last = start + length == tokens[row]
                crc = [
                    zlib.crc32(closing, c) if z else c
                    for b, n, z in zip(begin.tolist(), (length - last).tolist(), last.tolist(), strict=True)
                    for c in (zlib.crc32(data[4 * b : 4 * (b + n)]),)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (start, length, crc, tokens[row]))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def shortest_pack_first(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> dict[str, np.ndarray]:
    """Place ``histogram`` (length -> count) into sequences of ``size``.

    Each entry of the result places the pieces of one length with ranks from
    ``rank`` up to the next entry's into sequences from ``sequence`` on,
    ``each`` in a sequence, from position ``offset`` on. Sequences with equal
    contents are planned as one group, so the work follows the number of
    lengths and not of documents.
    """
    entries: list[tuple[int, int, int, int, int]] = []
    open_: list[tuple[int, int, int]] = []  # (tokens held, first sequence, number of sequences)
    sequences = 0
    for length in sorted((n for n, c in histogram.items() if c), reverse=True):
        left, rank = histogram[length], 0
        while left and open_ and open_[0][0] + length <= size:
            held, first, count = heapq.heappop(open_)
            # As many in each sequence as fit before it holds as much as the next group's, one at least.
            level = open_[0][0] if open_ else size
            each = max(1, min((size - held) // length, (level - held) // length, left // count))
            used = min(count, left)
            entries.append((length, rank, first, each, held))
            if used < count:
                heapq.heappush(open_, (held, first + used, count - used))
            if held + each * length < size:
                heapq.heappush(open_, (held + each * length, first, used))
            rank, left = rank + used * each, left - used * each
        each = size // length
        for count, n in ((left // each, each), (1, left % each)):
            if count and n:
                entries.append((length, rank, sequences, n, 0))
                if n * length < size:
                    heapq.heappush(open_, (n * length, sequences, count))
                rank, sequences = rank + count * n, sequences + count
    return dict(zip(("length", "rank", "sequence", "each", "offset"), np.array(entries, np.int64).reshape(-1, 5).T, strict=True))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece (column ``length``, 1 to ``size``) a sequence_id and its offset in that sequence, without gaps."""
    ranked = numbered(pieces, ["length"], "token-pieces", "_rank")
    # At most one row for each length.
    histogram = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    plan = shortest_pack_first(histogram, size)
    columns = pieces.columns
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    order = np.lexsort((plan["rank"], plan["length"]))
    plan = {k: v[order] for k, v in plan.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ranks count on from one length to the next, so one sorted array finds the entry.
        total = np.cumsum([0, *(histogram.get(n, 0) for n in range(size + 1))])
        starts = plan["rank"] + total[plan["length"]]
        for batch in batches:
            length, rank = np.asarray(batch["length"]), np.asarray(batch["_rank"])
            entry = np.searchsorted(starts, rank + total[length], side="right") - 1
            inside = rank - plan["rank"][entry]
            sequence = plan["sequence"][entry] + inside // plan["each"][entry]
            offset = plan["offset"][entry] + inside % plan["each"][entry] * length
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], schema.names
            )

    return ranked.select(*columns, "_rank").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """All documents' ids packed into sequences: one row for each piece."""
    return pack(token_pieces(docs, tokenizer, end_id, size), size)
