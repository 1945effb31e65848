"""Whitening of embeddings by shifted Cholesky QR.

A Gram matrix is a sum over rows, so every pass over the vectors returns one
small matrix per task. Each pass factors the Gram matrix of the rows as they
stand, slightly shifted so that the factor always exists, and the next pass
works on the rows solved through the triangular factors so far. After a few
passes the rows are orthogonal to rounding error, also where the covariance
itself would be too ill-conditioned to decompose. The product of the factors
is the R of the centred rows; its singular values and right singular vectors
give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskit.llm.common import stored

#: Passes that factor a Gram matrix; two would do for well-conditioned rows.
PASSES = 3
#: Rows that a task turns into matrices at once.
BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """Exact count and sums of the fitted vectors, and their components by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray  # one per column
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Differences from the mean; whole numbers are subtracted before the division, so nothing cancels."""
        whole = [s // self.n for s in self.sums]
        return (vectors - np.array(whole, np.int64)) - np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole, strict=True)])

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact sum of squares of n * x - sum over the dimensions."""
        ends = [int(f(vectors[:, i])) for i in range(vectors.shape[1]) for f in (np.min, np.max)] if len(vectors) else []
        widest = max((abs(self.n * x - self.sums[i // 2]) for i, x in enumerate(ends)), default=0)
        numbers = np.int64 if widest**2 * vectors.shape[1] < 2**63 and self.n * max(map(abs, ends), default=0) < 2**63 else object
        return ((vectors.astype(numbers) * self.n - np.array(self.sums, numbers)) ** 2).sum(axis=1).tolist()


def whole_vectors(df: DataFrame, scale: int = 64, offset: int = 1_000_000, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, x) with every entry c of a vector turned into the whole number floor(scale * c) + offset.

    Rows are left out whose vector is NULL or empty, holds a NULL, infinite
    or NaN entry, or one too large for a 64-bit number, and rows whose
    vector is not as long as most are (of two lengths equally common, the
    longer one counts). Repeated rows stay.
    """
    entry = lambda c: F.floor(c.cast("double") * scale)
    fits = lambda c: F.coalesce(F.abs(c.cast("double") * scale) < float(2**52), F.lit(False))
    usable = df.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("v")).where((F.size("v") > 0) & F.forall("v", fits))
    lengths = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size("v") == (lengths.length if lengths else 0)).select("vec_id", F.transform("v", lambda c: entry(c) + offset).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.slice(start, BLOCK)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over all vectors; every task returns one row and an aggregation adds them by position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(b.column(0))) for b in _blocks(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["i", "s"])

    parts = vectors.select("x").mapInArrow(run, f"i int, s {kind}")
    exact = F.sum(F.col("s").cast("decimal(38,0)")) if kind == "long" else F.sum("s")
    return np.array([r.s for r in parts.groupBy("i").agg(exact.alias("s")).orderBy("i").collect()], object if kind == "long" else float)


def fit_whitening(vectors: DataFrame, most: int = 16) -> Whitening | None:
    """Learn up to ``most`` components from whole vectors ``x``, every distinct one counted once.

    Only matrices with a row and a column per dimension reach the driver.
    Directions without variance give no component. Returns None if there is
    no component at all: no vectors, or all of them equal.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    if n < 2:
        return None
    sums = [int(s) for s in _summed(distinct, lambda x: x.sum(axis=0, dtype=np.int64), "long")]
    d = len(sums)
    model = Whitening(n, sums, np.eye(d), np.ones(d), 0.0)
    factors: list[np.ndarray] = []
    for _ in range(PASSES):

        def gram(x: np.ndarray, solved_by: tuple = tuple(factors)) -> np.ndarray:
            q = model.centred(x).T
            for r in solved_by:
                q = np.linalg.solve(r.T, q)
            return q @ q.T

        g = _summed(distinct, gram, "double").reshape(d, d)
        if not factors:
            total = float(np.trace(g)) / n
        # Only the last shift stays in the result, as a relative error of its own size.
        shift = d * np.finfo(float).eps * np.max(g) * (1 if factors else 11 * (d + 1))
        factors.append(np.linalg.cholesky(g + shift * np.eye(d)).T)
    r = np.linalg.multi_dot(factors[::-1])
    _, singular, directions = np.linalg.svd(r)
    variances = singular**2 / n
    known = variances[:most] > 1e-12 * variances[0]
    return Whitening(n, sums, directions[:most][known].T, variances[:most][known], total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened distinct vectors and the identity."""

    def gram(x: np.ndarray) -> np.ndarray:
        w = model.whiten(x)
        return w.T @ w

    k = len(model.variances)
    return float(np.abs(_summed(vectors.select("x").distinct(), gram, "double").reshape(k, k) / model.n - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of every vector: its squared distance from the mean, n² times and exact, and its whitened entries.

    A deviation beyond 64 bits is NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            x = _matrix(batch.column("x"))
            deviations = pa.array([v if v < 2**63 else None for v in model.deviations(x)], pa.int64())
            entries = pa.ListArray.from_arrays(
                pa.array(range(0, (len(x) + 1) * len(model.variances), len(model.variances)), pa.int32()), pa.array(model.whiten(x).ravel())
            )
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviations, entries], names=["vec_id", "deviation", "whitened"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(run, f"vec_id {id_type}, deviation long, whitened array<double>")
