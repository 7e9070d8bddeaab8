"""Whitening of embeddings: uncorrelated components of unit variance.

The covariance is summed up in Spark, each task multiplying its own centred
vectors.  Only this matrix, whose size depends on the vectors' length alone,
comes to the driver.  There Householder reflections turn it into a tridiagonal
one, Sturm counts bracket its largest eigenvalues by bisection, and inverse
iteration gives their vectors, made orthogonal again where eigenvalues lie
close together.  The resulting projection is broadcast to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Eigenvalues nearer than this share of the largest form a cluster.
CLUSTER = 1e-3
_EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """A fitted projection: how many vectors it rests on, their sums, and what they are multiplied with."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Projects vectors on their leading principal components, each scaled to unit variance.

    Reads vec_id and vector, an array of whole numbers, so that sums are exact;
    scale and round real numbers first.  Other columns are ignored.  Returns one
    row for each vector and component, numbered from 1 by falling variance:
    (vec_id, component, n, deviation, whitened, explained, identity_error).  n
    is the number of vectors, deviation the exact sum of (n * x - sum of x)^2
    over the entries, explained the component's share of the whole variance, and
    identity_error how far the covariance of all whitened vectors is from the
    identity at most.

    Null vectors, ones with null entries, and ones of another length than most
    have no rows.  Components without variance are left out, so an empty table
    and one of equal vectors give no rows.  Repeated rows count each time.
    """
    vectors = _of_usual_length(vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")))
    fit = fit_whitening(vectors.select("vector"), components)
    shared = vectors.sparkSession.sparkContext.broadcast(fit)
    kind = dict(vectors.dtypes)["vec_id"]
    return vectors.mapInArrow(_projected(shared), (
        f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
        "identity_error double"))


def _of_usual_length(vectors: DataFrame) -> DataFrame:
    whole = vectors.where("vector is not null and forall(vector, c -> c is not null)")
    usual = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("vector") == (usual["size"] if usual else 0)).where(F.size("vector") > 0)


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """The projection that whitens vectors of equal length, and how well it does on all of them."""
    totals = (vectors.mapInArrow(_totals, "entry int, n long, total long").groupBy("entry")
              .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
              .orderBy("entry").collect())
    if not totals:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = totals[0]["n"], [int(row["total"]) for row in totals]
    covariance = _covariance(vectors, n, sums, None)
    variances, directions = leading_eigenpairs(covariance, min(components, len(sums)))
    some = variances > len(sums) * _EPS * max(variances[0], 0)
    projection = directions[:, some] / np.sqrt(variances[some])
    error = 0.0
    if some.any():
        error = float(np.abs(_covariance(vectors, n, sums, projection) - np.eye(some.sum())).max())
    return Whitening(n, sums, projection, variances[some] / max(np.trace(covariance), _EPS), error)


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)


def _centred(numbers: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Differences from the mean: exact from its whole part, then from the rest of it."""
    whole = np.array([s // n for s in sums])
    return (numbers - whole) - np.array([s % n / n for s in sums])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0
    for batch in batches:
        if batch.num_rows:
            n, total = n + batch.num_rows, total + _numbers(batch).sum(0)
    if n:
        yield pa.RecordBatch.from_arrays([
            pa.array(np.arange(len(total), dtype=np.int32)), pa.array(np.full(len(total), n)), pa.array(total)],
            ["entry", "n", "total"])


def _covariance(vectors: DataFrame, n: int, sums: list[int], projection: np.ndarray | None) -> np.ndarray:
    """Covariance of the vectors, or of what the projection makes of them.

    Each task sends one matrix, and the matrices' rows are added up in as many tasks as there are partitions.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                centred = _centred(_numbers(batch), n, sums)
                centred = centred if projection is None else centred @ projection
                total = centred.T @ centred + (0 if total is None else total)
        if total is not None:
            yield _matrix_rows(dict(enumerate(total)))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, row in zip(batch.column("at").to_pylist(), batch.column("row").to_pylist(), strict=True):
                rows[at] = np.frombuffer(row) + rows.get(at, 0)
        if rows:
            yield _matrix_rows(rows)

    parts = vectors.mapInArrow(products, "at int, row binary").repartition("at").mapInArrow(added, "at int, row binary")
    found = sorted((row["at"], row["row"]) for row in parts.collect())
    return np.stack([np.frombuffer(row) for _, row in found]) / n


def _matrix_rows(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()),
                                       pa.array([row.tobytes() for row in rows.values()], pa.binary())], ["at", "row"])


def _projected(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        count = fit.projection.shape[1]
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            numbers = _numbers(batch)
            values = _centred(numbers, fit.n, fit.sums) @ fit.projection
            apart = [str(d) for d in deviations(numbers, fit.n, fit.sums)]
            each = np.repeat(np.arange(batch.num_rows), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(each), fit.n)), pa.array(apart).cast(pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(values.ravel()), pa.array(np.tile(fit.explained, batch.num_rows)),
                pa.array(np.full(len(each), fit.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def deviations(numbers: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Sum of (n * x - sum of x)^2 over each vector's entries, in whole numbers of any size where 64 bits may not do."""
    largest = n * max(abs(int(numbers.min())), abs(int(numbers.max()))) + max(map(abs, sums))
    exact = numbers if largest < 2**62 else numbers.astype(object)
    apart = exact * n - np.array(sums, exact.dtype)
    if int(np.abs(apart).max())**2 * numbers.shape[1] >= 2**63:
        apart = apart.astype(object)
    return (apart * apart).sum(1)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal, and the Householder vectors that make a symmetric matrix tridiagonal."""
    matrix, size = matrix.copy(), len(matrix)
    reflectors = np.zeros((max(size - 2, 0), size))
    for k in range(size - 2):
        column = matrix[k + 1:, k].copy()
        column[0] += np.copysign(np.linalg.norm(column), column[0])
        length = np.linalg.norm(column)
        if length == 0:
            continue
        unit = column / length
        reflectors[k, k + 1:] = unit
        rest = matrix[k + 1:, k + 1:]
        turned = rest @ unit
        turned -= (unit @ turned) * unit
        rest -= 2 * (np.outer(unit, turned) + np.outer(turned, unit))
        matrix[k + 1:, k] -= 2 * unit * (unit @ matrix[k + 1:, k])
    return np.diag(matrix).copy(), np.diag(matrix, -1).copy(), reflectors


def count_below(diagonal: np.ndarray, side: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each limit: the negative terms of its Sturm sequence."""
    smallest = _EPS * max(np.abs(diagonal).max(), np.abs(side).max(initial=0), np.finfo(float).tiny / _EPS)
    below, term = np.zeros(len(limits), np.int64), np.ones(len(limits))
    for k, value in enumerate(diagonal):
        term = value - limits - (side[k - 1]**2 / term if k else 0)
        term = np.where(np.abs(term) < smallest, -smallest, term)
        below += term < 0
    return below


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    size = len(matrix)
    diagonal, side, reflectors = tridiagonal(matrix)
    reach = np.abs(np.append(side, 0)) + np.abs(np.insert(side, 0, 0))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = size - np.arange(count)  # as many lie below a limit above the k-th largest
    scale = max(abs(low[0]), abs(high[0]))
    while True:
        middle = (low + high) / 2
        if not ((high - low > 2 * _EPS * scale) & (middle > low) & (middle < high)).any():
            break
        above = count_below(diagonal, side, middle) >= wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)
    values = (low + high) / 2
    vectors = _inverse_iteration(diagonal, side, values, scale)
    for unit in reflectors[::-1]:
        vectors -= 2 * np.outer(unit, unit @ vectors)
    return values, vectors


def _inverse_iteration(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray, scale: float) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, orthogonal also where eigenvalues cluster."""
    if scale == 0:
        return np.eye(len(diagonal), len(values))
    # Equal eigenvalues are set a little apart, so that their vectors differ.
    shifts = values - np.arange(len(values)) * 4 * _EPS * scale
    first = np.flatnonzero(np.append(True, values[:-1] - values[1:] > CLUSTER * scale))
    vectors = np.random.default_rng(19).standard_normal((len(diagonal), len(values)))
    for _ in range(5):
        vectors = _solve(diagonal, side, shifts, vectors, _EPS * scale)
        vectors /= np.abs(vectors).max(0)
        for a, b in zip(first, np.append(first[1:], len(values)), strict=True):
            vectors[:, a:b] = np.linalg.qr(vectors[:, a:b])[0]
    return vectors


def _solve(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solves (T - shift) x = right for all shifts at once, by elimination with row exchanges."""
    size, out = len(diagonal), right.copy()
    pivots = np.zeros((3, *right.shape))  # the eliminated rows: diagonal and the two places right of it
    current = np.stack([diagonal[0] - shifts, np.full(len(shifts), side[0] if size > 1 else 0.0), 0 * shifts])
    for k in range(size - 1):
        below = np.stack([np.full(len(shifts), side[k]), diagonal[k + 1] - shifts,
                          np.full(len(shifts), side[k + 1] if k + 2 < size else 0.0)])
        swap = np.abs(below[0]) > np.abs(current[0])
        pivot, other = np.where(swap, below, current), np.where(swap, current, below)
        out[k], out[k + 1] = np.where(swap, out[k + 1], out[k]), np.where(swap, out[k], out[k + 1])
        pivot[0] = np.where(np.abs(pivot[0]) < least, least, pivot[0])
        factor = other[0] / pivot[0]
        pivots[:, k] = pivot
        out[k + 1] -= factor * out[k]
        current = np.stack([other[1] - factor * pivot[1], other[2] - factor * pivot[2], 0 * shifts])
    pivots[:, -1] = current
    pivots[0, -1] = np.where(np.abs(current[0]) < least, least, current[0])
    for k in range(size - 1, -1, -1):
        if k + 1 < size:
            out[k] -= pivots[1, k] * out[k + 1]
        if k + 2 < size:
            out[k] -= pivots[2, k] * out[k + 2]
        out[k] /= pivots[0, k]
    return out
