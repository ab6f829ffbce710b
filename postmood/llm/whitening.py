"""Whitened embeddings: centred, turned onto their principal axes and scaled to unit variance.

The covariance is summed over centred rows inside tasks, so the driver holds one
matrix of dimension x dimension whatever the number of rows.  Its leading
eigenvectors come from a Householder reduction to tridiagonal form, bisection by
Sturm counts and inverse iteration.  The axes then go to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.vectors import scaled, usable_vectors

COMPONENTS = 8
#: Axes with less than this share of the variance are rounding noise and can't be scaled.
FLAT = 1e-13
#: Eigenvalues closer than this share of the largest get vectors made orthogonal to each other.
CLUSTER = 1e-3


class Axes(NamedTuple):
    """What whitening needs: the rows' number and sums, and each axis with its variance."""

    rows: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and reflections that turn a symmetric matrix tridiagonal."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        mirror = mirror / size if size else mirror
        rest = a[k + 1:, k + 1:]
        turned = rest @ mirror
        turned -= (mirror @ turned) * mirror
        rest -= 2 * (np.outer(mirror, turned) + np.outer(turned, mirror))
        a[k + 1:, k] -= 2 * mirror * (mirror @ a[k + 1:, k])
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, each by bisection."""
    size, squares = len(diagonal), np.concatenate([[0.0], beside ** 2])
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).tiny + np.finfo(float).eps ** 2 * max(abs(low[0]), abs(high[0]))
    wanted = size - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for value, square in zip(diagonal, squares):  # Sturm count: negative pivots are eigenvalues below
            pivot = value - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        low, high = np.where(below < wanted, middle, low), np.where(below < wanted, high, middle)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values, size = largest_eigenvalues(diagonal, beside, count), len(diagonal)
    band = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = np.abs(values).max() or 1.0
    vectors, draw = np.zeros((size, count)), np.random.default_rng(0)
    for i, value in enumerate(values):
        near = vectors[:, :i][:, np.abs(values[:i] - value) < CLUSTER * scale]
        # Shifts of equal eigenvalues are kept apart, and off the exact value, where nothing can be solved.
        shifted = band - (value + (i + 1) * 4 * np.finfo(float).eps * scale) * np.eye(size)
        vector = draw.normal(size=size)
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector /= np.linalg.norm(vector)
                vector -= near @ (near.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    for k in reversed(range(len(mirrors))):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    return values, vectors


def _centred(column: pa.ListArray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Each row times the number of rows, less the sums: exact whole numbers."""
    return scaled(column, len(sums)).astype(np.int64) * rows - sums


def _covariance(vectors: DataFrame, size: int, rows_of: Callable[[pa.ListArray], np.ndarray], rows: int) -> np.ndarray:
    """Mean product of every two columns that ``rows_of`` computes from the vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            part = rows_of(batch.column(0))
            total += part.T @ part
        places = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(total[places])], names=["i", "j", "total"])

    out = np.zeros((size, size))
    for i, j, total in (vectors.select("vector").mapInArrow(run, "i long, j long, total double")
                        .groupBy("i", "j").agg(F.sum("total")).collect()):
        out[i, j] = out[j, i] = total / rows
    return out


def fit_axes(vectors: DataFrame, components: int = COMPONENTS) -> Axes | None:
    """Principal axes of all rows of ``usable_vectors``; None if there are none."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(0, np.int64)
        for batch in batches:
            column = batch.column(0)
            width = max(len(sums), int(np.asarray(column.value_lengths()).max(initial=0)))
            sums = np.pad(sums, (0, width - len(sums))) + scaled(column, width).sum(axis=0, dtype=np.int64)
            count += len(column)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(sums))), pa.array([count, *sums], pa.int64())],
                                         names=["place", "total"])

    totals = dict(vectors.select("vector").mapInArrow(add_up, "place long, total long")
                  .groupBy("place").agg(F.sum("total")).collect())
    rows = totals.pop(-1, 0)
    if not rows or not totals:
        return None
    sums = np.array([totals[i] for i in range(len(totals))], np.int64)
    spread = _covariance(vectors, len(sums), lambda column: _centred(column, rows, sums) / rows, rows)
    return Axes(rows, sums, *reversed(leading_eigenvectors(spread, min(components, len(sums)))), float(np.trace(spread)))


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every usable row's place on each principal axis, in standard deviations.

    Returns the key, ``component`` (from 1, by falling variance), ``n`` (rows),
    ``deviation`` (squared distance of n times the row from the rows' sum),
    ``whitened``, ``explained`` (the axis' share of the variance) and
    ``identity_error``: how far the result's covariance, measured over all rows, is
    from the identity at most.

    Rows with a null key or vector, or with null or non-finite components, are left
    out; shorter vectors are filled up with zeros.  Equal rows each count.  An axis
    without variance has null in ``whitened``, and a deviation beyond 64 bits is null.
    """
    vectors = usable_vectors(df, key, vector)
    schema = (f"`{key}` long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    axes = fit_axes(vectors, components)
    if axes is None:
        return df.sparkSession.createDataFrame([], schema)
    wide = axes.variances > FLAT * axes.total_variance
    scale = axes.vectors[:, wide] / np.sqrt(axes.variances[wide]) / axes.rows
    explained = axes.variances / axes.total_variance if axes.total_variance else np.zeros(len(wide))

    def place(column: pa.ListArray) -> np.ndarray:
        return _centred(column, axes.rows, axes.sums) @ scale

    measured = _covariance(vectors, scale.shape[1], place, axes.rows)
    error = float(np.abs(measured - np.eye(len(measured))).max(initial=0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(wide)
        for batch in batches:
            centred, size = _centred(batch.column(1), axes.rows, axes.sums), len(batch)
            fits = (centred.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            whitened = np.full((size, count), np.nan)
            whitened[:, wide] = centred @ scale
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.asarray(batch.column(0)), count)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                pa.array(np.full(size * count, axes.rows)),
                pa.array(np.repeat((centred ** 2).sum(axis=1), count), mask=np.repeat(~fits, count)),
                pa.array(whitened.ravel(), from_pandas=True), pa.array(np.tile(explained, size)),
                pa.array(np.full(size * count, error))],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(run, schema)
