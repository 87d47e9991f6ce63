"""Whitening of embeddings along their leading principal components.

Entries are brought to whole numbers, so counts and sums are exact however rows are spread over tasks.
Spark gathers the mean and the covariance of the distinct vectors; what reaches the driver grows with
the number of dimensions only.  There the leading eigenpairs come from contour integration:

1. Inertia counts (signs in a symmetric factorisation) tell how many eigenvalues lie above a bound.
   Bisection finds intervals that hold the wanted ones and end in gaps.
2. Solves with complex shifts on a half circle around an interval, summed with quadrature weights,
   project a random subspace onto the eigenvectors inside.
3. Rayleigh-Ritz takes the pairs out of that subspace; the projection is repeated until they are exact.
4. The number found must equal the inertia count, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
COMPONENTS = 4
NODES = 16
COMBINERS = 16
#: Eigenvalues below this share of all variance count as zero.
LEAST_SHARE = 1e-10
_SAFE = 1 << 62


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above the bound.

    By Sylvester's law these are the positive pivots of a symmetric factorisation of ``matrix - bound``;
    pivots are single entries, or two-by-two blocks where the diagonal is small.
    """
    rest = matrix - bound * np.eye(len(matrix))
    count = 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = int(diagonal.argmax())
        apart = np.abs(np.triu(rest, 1))
        p, q = np.unravel_index(int(apart.argmax()), apart.shape)
        if diagonal[i] >= 0.64 * apart[p, q]:
            if diagonal[i] == 0:
                break  # nothing is left but zeros
            pivot = [i]
            count += int(rest[i, i] > 0)
        else:
            pivot = [int(p), int(q)]
            count += 1  # such a block has one eigenvalue of each sign
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return count


def _kth(matrix: np.ndarray, k: int, high: float) -> float:
    """Lower bound of the k-th largest eigenvalue, close to it; 0 if there is none above ``LEAST_SHARE``."""
    low = LEAST_SHARE
    if k > len(matrix) or eigenvalues_above(matrix, low) < k:
        return 0.0
    while high - low > 1e-6 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(matrix, middle) >= k else (low, middle)
    return low


def _intervals(matrix: np.ndarray, k: int) -> list[tuple[float, float]]:
    """Intervals, from the top, that together hold the ``k`` largest eigenvalues and end halfway into gaps.

    Eigenvalues that are nearly equal share an interval, so the last one may hold more than are wanted.
    """
    places = [_kth(matrix, 1, 1.01)]
    groups = [[places[0]]]
    while True:
        below = _kth(matrix, len(places) + 1, places[-1] * 1.00001)
        apart = places[-1] - below > 1e-4 * places[-1]
        if apart and len(places) >= k:
            break
        places.append(below)
        groups.append([below]) if apart else groups[-1].append(below)
    ends = [np.inf, *(g[-1] for g in groups)]
    starts = [*(g[0] for g in groups[1:]), below]
    margins = [min(up - g[0], g[-1] - down) / 2 for g, up, down in zip(groups, ends, starts, strict=False)]
    return [(g[-1] - m, g[0] + m) for g, m in zip(groups, margins, strict=True)]


def _project(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues between the bounds, falling, and their eigenvectors."""
    inside = eigenvalues_above(matrix, low) - eigenvalues_above(matrix, high)
    centre, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (places + 1) / 2)
    shifted = [(centre + radius * turn) * np.eye(len(matrix)) - matrix for turn in turns]
    guess = np.random.default_rng(1).standard_normal((len(matrix), min(len(matrix), inside + inside // 2 + 2)))
    best, idle = np.inf, 0
    while idle < 4:  # rounding ends the progress
        solved = (w * radius * turn * np.linalg.solve(a, guess) for w, turn, a in zip(weights, turns, shifted, strict=True))
        basis, _ = np.linalg.qr(np.real(sum(solved)) / 2)
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        guess = basis @ mixed
        own = np.flatnonzero((values > low) & (values < high))[::-1]
        if len(own) == inside:
            error = np.abs(matrix @ guess[:, own] - guess[:, own] * values[own]).max()
            if error < 0.9 * best:
                best, idle, found = error, 0, (values[own], guess[:, own])
                continue
        idle += 1
    if best > 1e-10:
        raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but not all were found")
    return found


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``k`` eigenvalues of a covariance, falling, with unit eigenvectors as columns.

    Fewer come back if fewer are above zero.  Equal eigenvalues share their eigenvectors' plane in any way.
    """
    total = float(np.trace(matrix))
    if not total > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    unit = matrix / total
    k = min(k, eigenvalues_above(unit, LEAST_SHARE))
    pairs = [_project(unit, low, high) for low, high in _intervals(unit, k)]
    values, vectors = np.concatenate([p[0] for p in pairs])[:k], np.hstack([p[1] for p in pairs])[:, :k]
    # The largest entry is positive, so that runs agree on the sign.
    return values * total, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening.  ``sums`` are exact; ``error`` is the whitened covariance's distance from the identity."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    variance: float
    error: float | None = None

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.vectors / np.sqrt(self.values)


def whole_vectors(df: DataFrame, vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """Rows with a usable vector, and a column ``x``: its entries times ``scale``, rounded down to longs.

    Vectors that are null or hold null, NaN or infinite entries are left out, as are those of
    another length than most (of equally common lengths, the larger counts).
    """
    entries = F.col(vector_col).cast("array<double>")
    usable = entries.isNotNull() & F.forall(entries, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    good = df.where(F.coalesce(usable, F.lit(False)))
    length = F.size(vector_col)
    most = good.groupBy(length.alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return good.where(length == (most.d if most else 0)).withColumn("x", F.transform(entries, lambda e: F.floor(e * scale)))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("x")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum over all rows of a flat array of numbers that ``add`` makes of a batch of vectors.

    Each task sends one array, and ``COMBINERS`` tasks add those up, so the driver gets few however many
    partitions there are.  Arrays of whole numbers (Python's, of any size) stay exact.
    """

    def total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for part in parts:
            found = part if found is None else found + part
        if found is not None:
            whole = found.dtype == object
            yield pa.RecordBatch.from_arrays(
                [pa.array([None if whole else found.tobytes()], pa.binary()), pa.array([list(map(str, found)) if whole else None], pa.list_(pa.string()))],
                ["real", "whole"],
            )

    def read(real: bytes | None, whole: list[str] | None) -> np.ndarray:
        return np.frombuffer(real) if whole is None else np.array(list(map(int, whole)), dtype=object)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(add(_matrix(batch)) for batch in batches if batch.num_rows)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(read(r["real"], r["whole"]) for batch in batches for r in batch.to_pylist())

    schema = "real binary, whole array<string>"
    rows = vectors.select("x").mapInArrow(each, schema).repartition(COMBINERS).mapInArrow(both, schema).collect()
    return sum(read(*row) for row in rows) if rows else None


def _count_and_sums(x: np.ndarray) -> np.ndarray:
    """Number of vectors and the sum of each entry, as Python's whole numbers."""
    wide = int(np.abs(x.astype(float)).max()) * len(x) >= _SAFE
    return np.array([len(x), *(x.astype(object) if wide else x).sum(axis=0).tolist()], dtype=object)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of the distinct vectors ``x``, along at most ``components`` directions; None without vectors."""
    distinct = vectors.select("x").distinct().checkpoint()
    found = _summed(distinct, _count_and_sums)
    if found is None:
        return None
    n, *sums = found.tolist()
    size = len(sums)
    mean = np.array([s / n for s in sums])
    covariance = _summed(distinct, lambda x: ((x - mean).T @ (x - mean)).ravel()).reshape(size, size) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors_found = leading_eigenpairs(covariance, components)
    model = Whitening(n, sums, values, vectors_found, float(np.trace(covariance)))
    k = len(values)
    if not k:
        return model

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    first, second = np.split(_summed(distinct, moments) / n, [k])
    spread = second.reshape(k, k) - np.outer(first, first)
    return Whitening(n, sums, values, vectors_found, model.variance, float(np.abs(spread - np.eye(k)).max()))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """Sum over dimensions of ``(n * x - sum)^2``, exact."""
    most = n * int(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, sums), default=0)
    if most * most * len(sums) < _SAFE:
        apart = n * x - np.array(sums, dtype=np.int64)
        return (apart * apart).sum(axis=1).tolist()
    apart = n * x.astype(object) - np.array(sums, dtype=object)
    return (apart * apart).sum(axis=1).tolist()


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Coordinates of every usable vector along the leading components of the distinct ones.

    One row per usable row (see :func:`whole_vectors`) and component, numbered from 1 by falling variance:
    vec_id, component, n (distinct vectors), deviation (squared distance from the mean, times ``n`` squared,
    exact; null beyond 38 digits), whitened, explained (share of all variance) and identity_error.
    Repeated rows and null ids keep their rows, other columns are not read.  Directions without variance
    give no component, so one distinct vector alone, or an empty table, gives an empty result.
    """
    vectors = whole_vectors(df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v")), "v")
    schema = (
        "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    model = fit(vectors, components)
    if model is None or not len(model.values):
        return df.sparkSession.createDataFrame([], schema)
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        k = len(m.values)
        for batch in batches:
            if not batch.num_rows:
                continue
            x, rows = _matrix(batch), batch.num_rows
            ids = batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k)))
            far = [str(d) if d < 10**38 else None for d in _deviations(x, m.n, m.sums)]
            columns = [
                ids,
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, m.n)),
                pa.array(far).cast(pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(m.apply(x).ravel()),
                pa.array(np.tile(m.values / m.variance, rows)),
                pa.array(np.full(rows * k, m.error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "x").mapInArrow(run, schema)
