"""Whitening embeddings with an exact covariance, found from squares alone.

Entries become whole numbers, so their sums have no rounding. Squares are
summed for every dimension and for the sum of every two dimensions; half of
what the variance of a sum exceeds the two variances is the covariance
(polarisation). Only sums leave a task: as many as pairs of dimensions,
however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Units of an entry, and what is added to them.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Sizes of entries beyond this have no exact sums.
LARGEST = 1 << 40
#: A component with less than this share of the largest one's variance is rounding noise and has no scale of its own.
LEAST_VARIANCE = 1e-11
#: Vectors that a task takes at once.
BLOCK = 4096
_EXACT = pa.decimal128(38, 0)


@dataclass
class Whitening:
    """``count`` vectors with their sums, unit components (columns) and variances, in whole units."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The whole number nearest to each dimension's mean, and what is left of ``sums`` beside it."""
        nearest = [(2 * s + self.count) // (2 * self.count) for s in self.sums]
        return np.array(nearest, np.int64), np.array([s - self.count * m for s, m in zip(self.sums, nearest, strict=True)], np.int64)


def usable(embedding: Column) -> Column:
    """Whether a vector has entries, all of them numbers."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite & (F.size(embedding) > 0), F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their vectors in whole units."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            entries = np.floor(SCALE * np.asarray(part["embedding"].flatten(), float)) + SHIFT
            if np.abs(entries).max() > LARGEST:
                raise ValueError("an embedding has an entry too large for exact sums")
            yield part, entries.astype(np.int64).reshape(len(part), -1)


def _whole(values: np.ndarray, most: int) -> np.ndarray:
    """The values as they are if numbers up to ``most`` fit 64 bits, else as Python integers."""
    return values if most < 1 << 63 else values.astype(object)


def _totals(vectors: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], exact: bool = True) -> list:
    """The sum of ``of_block`` over all vectors."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _blocks(batches):
            part = of_block(x)
            part = part.astype(object) if exact else part
            total = part if total is None else total + part
        if total is not None:
            values = pa.array(map(Decimal, total.tolist()), _EXACT) if exact else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), values], ["place", "total"])

    rows = vectors.mapInArrow(sums, f"place long, total {'decimal(38,0)' if exact else 'double'}")
    # One row for each sum: at most the number of pairs of dimensions.
    found = dict(rows.groupBy("place").agg(F.sum("total")).collect())
    return [int(found[k]) if exact else found[k] for k in sorted(found)]


def _pair_squares(x: np.ndarray) -> np.ndarray:
    """Sums of squares of each dimension and of its sum with each later one."""
    x = _whole(x, 4 * len(x) * int(np.abs(x).max()) ** 2)
    return np.concatenate([np.r_[(x[:, i] ** 2).sum(), ((x[:, i, None] + x[:, i + 1 :]) ** 2).sum(0)] for i in range(x.shape[1])])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The first principal components of all vectors (a column ``embedding`` of one length, all usable)."""
    vectors = vectors.select("embedding")
    count, *sums = _totals(vectors, lambda x: np.r_[len(x), x.sum(0)]) or [0]
    fit = Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if not count:
        return fit
    nearest, rest = fit.centre()
    squares = iter(_totals(vectors, lambda x: _pair_squares(x - nearest)))
    # n * squares - rest**2 is n**2 times the variance about the true mean, still in whole numbers.
    size, rest = len(sums), rest.tolist()
    spread = {(i, j): count * next(squares) - (rest[i] + (rest[j] if j > i else 0)) ** 2 for i in range(size) for j in range(i, size)}
    covariance = np.zeros((size, size))
    for (i, j), both in spread.items():
        doubled = 2 * both if i == j else both - spread[i, i] - spread[j, j]
        covariance[i, j] = covariance[j, i] = doubled / (2 * count * count)
    variances, axes = np.linalg.eigh(covariance)
    kept = np.flatnonzero(variances > LEAST_VARIANCE * max(variances[-1], 0))[::-1][:components]
    return Whitening(count, sums, axes[:, kept], variances[kept], float(np.trace(covariance)))


def _project(fit: Whitening) -> Callable[[np.ndarray], np.ndarray]:
    nearest, rest = fit.centre()
    scaled = fit.components / np.sqrt(fit.variances)
    return lambda x: (x - nearest - rest / fit.count) @ scaled


def whitened_vectors(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened): each vector on the components, each with variance 1.

    deviation is the exact sum over dimensions of (count * x - sum)**2, where x
    is the entry in whole units.
    """
    nearest, rest = fit.centre()
    project = _project(fit)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _blocks(batches):
            y = _whole(x - nearest, x.shape[1] * (fit.count * (int(np.abs(x - nearest).max()) + 1)) ** 2)
            deviation = ((fit.count * y - rest) ** 2).sum(1)
            white = project(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32()), pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"], pa.array(map(Decimal, deviation.tolist()), _EXACT), lists], ["vec_id", "deviation", "whitened"]
            )

    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(rows, f"vec_id {vec_id}, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors lies from the identity, at most in any entry."""
    project, size = _project(fit), len(fit.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = project(x)
        return np.r_[white.sum(0), (white.T @ white).ravel()]

    total = np.array(_totals(vectors.select("embedding"), moments, exact=False)) / fit.count
    mean = total[:size]
    return float(np.abs(total[size:].reshape(size, size) - np.outer(mean, mean) - np.eye(size)).max())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Vectors that are null, empty or hold a null or an entry that is not finite
    are left out; all others must have one length. Components are numbered from
    1 by falling variance. One without variance can't be scaled and has no
    rows, so a table of equal vectors, like an empty one, gives none. Repeated
    rows and null vec_ids count like any other.
    """
    vectors = embeddings.where(usable(F.col("embedding")))
    fit = fit_whitening(vectors, components)
    measured = identity_error(vectors, fit) if len(fit.variances) else 0.0
    explained = F.array(*(F.lit(float(v / fit.trace)) for v in fit.variances)).cast("array<double>")
    rows = whitened_vectors(vectors, fit) if len(fit.variances) else vectors.selectExpr("vec_id", "cast(0 as decimal(38,0)) deviation", "cast(array() as array<double>) whitened")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(measured).alias("identity_error"),
    )
