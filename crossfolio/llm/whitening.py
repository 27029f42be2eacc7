"""Whitening of vectors: uncorrelated components of equal variance.

The centred rows are reduced block by block to their triangular QR factors, and
those again, until one small triangle is left. It has the singular values and
right singular vectors of all rows, and no covariance is ever formed, which
would square the rounding errors. Householder reflections make the triangle
bidiagonal, quotient-difference sweeps (dqds) find its singular values to full
relative accuracy, and twisted factorisations give each one's vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import materialize
from .vectors import matrix, of_one_length

#: Tasks that merge the triangles of all others before the last merge.
MERGERS = 16
_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of a square matrix: ``r = U B V'``."""
    a = r.astype(float).copy()
    n = len(a)
    v = np.eye(n)
    for k in range(n):
        u = _reflector(a[k:, k])
        a[k:, k:] -= np.multiply.outer(2 * u, (u[:, None] * a[k:, k:]).sum(axis=0))
        if k < n - 2:
            u = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= np.multiply.outer((a[k:, k + 1 :] * u).sum(axis=1), 2 * u)
            v[:, k + 1 :] -= np.multiply.outer((v[:, k + 1 :] * u).sum(axis=1), 2 * u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection maps ``x`` to a multiple of the first axis."""
    u = x.copy()
    u[0] += math.copysign(math.sqrt(float((x * x).sum())), x[0])
    norm = math.sqrt(float((u * u).sum()))
    return u / norm if norm > 0 else u


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Squares of an upper bidiagonal matrix' singular values, by dqds, largest first."""
    q, e = [float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above]
    found, moved = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= _EPS * _EPS * (moved + q[-1]) or e[-1] <= _TINY:
            found.append(moved + q.pop())
            if e:
                e.pop()
            continue
        # A shift below the smallest eigenvalue keeps all quotients positive.
        beside = [math.sqrt(a * b) for a, b in zip(q, e)]
        discs = [a + b for a, b in zip(q, [0.0, *e])]
        shift = max(0.0, 0.999 * min(a - b - c for a, b, c in zip(discs, [0.0, *beside], [*beside, 0.0])))
        step = _sweep(q, e, shift) or _sweep(q, e, 0.0)
        moved += step[2]
        q, e = step[:2]
    return sorted(found, reverse=True)


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One transform of the quotients and differences; None if the shift was too large."""
    new_q, new_e = [], []
    d = q[0] - shift
    for i, ei in enumerate(e):
        if d < 0:
            return None
        new_q.append(max(d + ei, _TINY))
        ratio = q[i + 1] / new_q[-1]
        new_e.append(ei * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, shift


def right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: list[float]) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for the given squared singular values, as columns."""
    small = _EPS * (float(np.abs(diagonal).max()) + float(np.abs(above).max(initial=0.0)))
    cuts = [0, *(i + 1 for i, x in enumerate(above) if abs(x) <= small), len(diagonal)]
    owned = []
    for begin, end in zip(cuts, cuts[1:]):  # blocks that nothing links have vectors of their own
        d, e = diagonal[begin:end], above[begin : end - 1]
        vectors = []
        for square in squared_singular_values(d, e):
            vectors.append((square, _apart(_twisted(d, e, square), square, d, e, vectors)))
        for square, z in vectors:
            whole = np.zeros(len(diagonal))
            whole[begin:end] = z
            owned.append((square, whole))
    owned.sort(key=lambda pair: -pair[0])
    return np.stack([z for _, z in owned[: len(squares)]], axis=1)


def _apart(z: np.ndarray, square: float, d: np.ndarray, e: np.ndarray, found: list) -> np.ndarray:
    """``z`` made orthogonal to the vectors of almost equal singular values."""
    near = [v for s, v in found if abs(s - square) <= 1e-3 * max(s, square)]
    if not near:
        return z
    b = np.diag(d) + np.diag(e, 1)
    middle = (b[:, :, None] * b[:, None, :]).sum(axis=0) - square * (1 + 4 * _EPS) * np.eye(len(d))
    for attempt in range(4):
        rest = z.copy()
        for _ in range(2):
            for v in near:
                rest -= (v * rest).sum() * v
        norm = math.sqrt(float((rest * rest).sum()))
        if norm > 0.3:
            return rest / norm
        start = np.cos(np.arange(1, len(d) + 1) * (attempt + 1.0))
        for v in near:
            start -= (v * start).sum() * v
        z = np.linalg.solve(middle + _EPS * square * np.eye(len(d)), start)
        z /= math.sqrt(float((z * z).sum()))
    return rest / norm


def _twisted(d: np.ndarray, e: np.ndarray, square: float) -> np.ndarray:
    """The null vector of ``B'B - square`` from the factorisations that meet where the residual is least."""
    n = len(d)
    q = [max(float(x) ** 2, _TINY) for x in d]
    l = [float(x) / float(y) if y else float(x) / math.sqrt(_TINY) for x, y in zip(e, d)]
    down, up = [0.0] * n, [0.0] * n
    lower, upper = [0.0] * n, [0.0] * n
    s = -square
    for i in range(n - 1):
        down[i] = s
        pivot = (s + q[i]) or _TINY
        lower[i] = q[i] * l[i] / pivot
        s = lower[i] * l[i] * s - square
    down[-1] = s
    p = q[-1] - square
    for i in range(n - 2, -1, -1):
        up[i + 1] = p
        pivot = (q[i] * l[i] ** 2 + p) or _TINY
        ratio = q[i] / pivot
        upper[i] = l[i] * ratio
        p = p * ratio - square
    up[0] = p
    twist = min(range(n), key=lambda k: abs(down[k] + up[k] + square))
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -upper[i] * z[i]
    return z / math.sqrt(float((z * z).sum()))


def principal_axes(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a triangle, largest first, and their right vectors as columns."""
    if not len(triangle):
        return np.zeros(0), np.zeros((0, 0))
    diagonal, above, v = bidiagonal(triangle)
    squares = squared_singular_values(diagonal, above)
    small = right_vectors(diagonal, above, squares)
    return np.array(squares), np.stack([(v * z).sum(axis=1) for z in small.T], axis=1)


def triangle_of(rows: np.ndarray) -> np.ndarray:
    """The square triangular QR factor of some rows."""
    length = rows.shape[1]
    if len(rows) < length:
        rows = np.vstack([rows, np.zeros((length - len(rows), length))])
    return np.linalg.qr(rows, mode="r")


@dataclass
class Whitening:
    """What is known of the distinct vectors: their number, sums, axes and the variance along these."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times each whole-number vector less the sums: exact."""
        return rows * self.n - np.array(self.sums, dtype=np.int64)

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        centred = self.deviations(rows) / self.n
        return np.stack([(centred * axis).sum(axis=1) for axis in self.axes.T], axis=1) / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, length: int, vector: str = "vector", components: int = 16) -> Whitening | None:
    """Fits to each distinct vector of whole numbers once; None if there are none.

    Components without variance are left out.
    """
    distinct = materialize(vectors.select(vector).distinct())
    row = distinct.agg(F.count("*"), *[F.sum(F.get(vector, F.lit(i))) for i in range(length)]).first()
    if not row[0]:
        return None
    none = np.zeros((length, 0))
    fit = Whitening(row[0], list(row[1:]), none, np.zeros(0), np.zeros(0))

    triangles = distinct.mapInArrow(_triangles(lambda batch: fit.deviations(matrix(batch, vector, length)) / fit.n, length), "triangle array<double>")
    merged = triangles.repartition(MERGERS).mapInArrow(_triangles(lambda batch: matrix(batch, "triangle", length), length), "triangle array<double>")
    last = [row.triangle for row in merged.collect()]  # at most MERGERS triangles
    squares, axes = principal_axes(triangle_of(np.array(last).reshape(-1, length)))
    kept = min(components, int((squares > (length * _EPS) ** 2 * squares.sum()).sum()))
    fit.axes, fit.variances, fit.explained = axes[:, :kept], squares[:kept] / fit.n, squares[:kept] / max(squares.sum(), _TINY)
    if kept:
        fit.identity_error = _identity_error(distinct, fit, vector, length)
    return fit


def _triangles(rows_of_batch: Callable, length: int) -> Callable:
    """Reduces each task's rows to one triangle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((length, length))
        for batch in batches:
            triangle = triangle_of(np.vstack([triangle, rows_of_batch(batch)]))
        yield pa.RecordBatch.from_arrays([pa.array(list(triangle), pa.list_(pa.float64()))], names=["triangle"])

    return run


def _identity_error(distinct: DataFrame, fit: Whitening, vector: str, length: int) -> float:
    """The largest entry of the whitened vectors' covariance less the identity."""
    size = len(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            w = fit.whitened(matrix(batch, vector, length))
            total[0] += w.sum(axis=0)
            for i in range(size):
                total[i + 1] += (w * w[:, i : i + 1]).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(total.ravel()), pa.array(np.arange(total.size))], names=["x", "at"])

    sums = np.zeros((size + 1) * size)
    for at, x in distinct.mapInArrow(run, "x double, at long").groupBy("at").agg(F.sum("x")).collect():  # one row per entry
        sums[at] = x / fit.n
    mean, products = sums[:size], sums[size:].reshape(size, size)
    return float(np.abs(products - np.multiply.outer(mean, mean) - np.eye(size)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", components: int = 16) -> DataFrame:
    """Whitened components of vectors of whole numbers, fitted to each distinct vector once.

    One row per vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (the sum of squares of
    ``n`` times the vector less the sum of all, exact while it fits a long; NULL
    beyond), ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error``. Null vectors are left out, and those of another length
    than the smallest key's. Repeated rows each have their own result.
    Components without variance give no row, so a single distinct vector gives none.
    """
    vectors, length = of_one_length(vectors.select(F.col(key).alias("vec_id"), F.col(vector).alias("vector")).where("vector is not null"), "vec_id", "vector")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = fit_whitening(vectors, length, components=components) if length else None
    if fit is None or not len(fit.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(fit.variances)
        for batch in batches:
            rows = matrix(batch, "vector", length)
            apart = fit.deviations(rows)
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**62
            columns = [
                pa.array(np.repeat(batch.column("vec_id").to_numpy(zero_copy_only=False), size)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(rows) * size, fit.n)),
                pa.array(np.repeat((apart * apart).sum(axis=1), size), mask=np.repeat(~fits, size)),
                pa.array(fit.whitened(rows).ravel()),
                pa.array(np.tile(fit.explained, len(rows))),
                pa.array(np.full(len(rows) * size, fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return vectors.mapInArrow(run, schema)
