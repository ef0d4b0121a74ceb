"""The words of many texts at once, as NumPy arrays.

Used inside Spark tasks, on one small slice of an Arrow batch at a time, so a
task's memory depends on the slice and not on the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: For steps that judge each text by itself and hold many numbers for each of its words.
SMALL_SLICE_BYTES = 1 << 18
#: A table with the hash value of each byte, a multiplier for bytes and one for words.
_SEED = np.random.default_rng(20240229)
_BYTES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_STEP, _WORD_STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _folded() -> np.ndarray:
    table = _BYTES.copy()
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


_BYTES_FOLDED = _folded()


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse; those beyond a slice's size aren't kept."""

    def __init__(self, step: np.uint64):
        self.steps = step, np.uint64(pow(int(step), -1, 2**64))
        self.tables = [np.ones(1, np.uint64)] * 2

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        tables = self.tables
        if len(tables[0]) < n:
            size = max(n, 1 << 16)
            tables = [np.cumprod(np.r_[np.uint64(1), np.full(size, s)], dtype=np.uint64) for s in self.steps]
            if size <= 2 * SLICE_BYTES:
                self.tables = tables
        return tables[0][:n], tables[1]


_byte_powers, _word_powers = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(lengths: np.ndarray) -> np.ndarray:
    """0..n-1 for every n in lengths, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


class Words:
    """Words of a slice of texts: runs of bytes other than space and 0x09-0x0D.

    ``first[d]`` is the number of the first word of text d (``first[-1]``: all
    words); word w lies at ``data[start[w]:end[w]]``. A null text has no words.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = texts.cast(pa.large_binary())
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None and len(at) else np.zeros(0, np.uint8)
        bounds = at - at[0]
        n = len(self.data)
        space = _SPACE[self.data]
        begins, ends = np.ones(n + 1, bool), np.ones(n + 1, bool)
        begins[1:n] = space[:-1]
        begins[bounds] = True
        ends[: n - 1] = space[1:]
        ends[bounds[1:] - 1] = True
        self.start = np.flatnonzero(begins[:n] & ~space)
        self.end = np.flatnonzero(ends[:n] & ~space) + 1
        self.first = np.searchsorted(self.start, bounds)
        powers, inverse = _byte_powers.get(n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((_BYTES_FOLDED if fold_case else _BYTES)[self.data] * powers, out=total[1:])
        self.hashes = mix((total[self.end] - total[self.start]) * inverse[self.start])
        self._total = None

    def runs(self, begin: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of the run of ``length`` words from each word ``begin`` on (a running Karp-Rabin hash: any length in one step)."""
        powers, inverse = _word_powers.get(len(self.hashes))
        if self._total is None:
            self._total = np.zeros(len(self.hashes) + 1, np.uint64)
            np.cumsum(self.hashes * powers, out=self._total[1:])
        return mix((self._total[begin + length] - self._total[begin]) * inverse[begin])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of each run of ``length`` words inside one text."""
        counts = np.maximum(np.diff(self.first) - length + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        return text, self.first[text] + spans(counts)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text; a longer text is a slice of its own."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
    group = np.cumsum(lengths) // size
    cuts = np.r_[0, np.flatnonzero(np.diff(group)) + 1, len(lengths)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)
