"""Whitening of vectors by their leading principal components, found by contour integration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS, SHIFT = 1024, 100_000  # an entry c becomes the whole number floor(1024 c) + 100000
OUTPUT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``bound``, by its inertia.

    Symmetric elimination keeps the signs of the eigenvalues. The pivot is the
    largest diagonal entry or, where that is small, the largest pair off the
    diagonal, which always has one positive and one negative eigenvalue.
    """
    rest, above = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        i = int(np.argmax(np.abs(np.diag(rest))))
        off = np.abs(rest - np.diag(np.diag(rest)))
        p, q = np.unravel_index(int(np.argmax(off)), off.shape)
        if abs(rest[i, i]) >= 0.64 * off[p, q]:
            if rest[i, i] == 0:
                break
            pivot, above = [i], above + int(rest[i, i] > 0)
        else:
            pivot, above = [int(p), int(q)], above + 1
        keep = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(keep, pivot)]
        rest = rest[np.ix_(keep, keep)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def leading_components(matrix: np.ndarray, most: int, points: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Inertia counts narrow down an interval that holds just enough eigenvalues. A
    contour integral around it, by ``points`` complex shifted solves, projects a few
    more vectors than that onto their eigenvectors; Rayleigh-Ritz then separates
    these, and both steps repeat until the eigenvectors hold to double precision.
    A last inertia count proves that no eigenvalue between those found is missing.
    Eigenvalues that are zero to double precision are left out.
    """
    size, scale = len(matrix), float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    if not scale:
        return np.empty(0), np.empty((size, 0))
    low, high = scale * size * 1e-15, scale * 1.001
    inside = eigenvalues_above(matrix, low)
    most, past = min(most, inside), high
    while inside > most + 4 and past - low > 1e-9 * scale:
        middle = (low + past) / 2
        count = eigenvalues_above(matrix, middle)
        low, past, inside = (middle, past, count) if count >= most else (low, middle, inside)

    nodes, weights = np.polynomial.legendre.leggauss(points)
    turn, radius = np.exp(0.5j * np.pi * (nodes + 1)), (high - low) / 2
    dice, width = np.random.default_rng(11), inside + inside // 2 + 4
    for _ in range(5):
        basis, before = dice.standard_normal((size, min(size, width))), np.inf
        for _ in range(60):
            basis = sum(w / 2 * (radius * t * np.linalg.solve((low + radius + radius * t) * np.eye(size) - matrix, basis)).real
                        for t, w in zip(turn, weights, strict=True))
            basis = np.linalg.qr(basis)[0]
            values, within = np.linalg.eigh(basis.T @ matrix @ basis)
            values, basis = values[::-1], basis @ within[:, ::-1]
            error = np.abs(matrix @ basis[:, :most] - basis[:, :most] * values[:most]).max(initial=0.0)
            if error <= 1e-15 * scale or before < 1e-12 * scale and error > before / 2:
                break
            before = error
        edge = values[most - 1] - 1e-11 * scale
        if error <= 1e-12 * scale and eigenvalues_above(matrix, edge) == np.count_nonzero(values > edge):
            break
        width *= 2
    else:
        raise ArithmeticError("eigenvalues are missing from the contour")
    found = basis[:, :most]
    return values[:most], found * np.where(found[np.abs(found).argmax(axis=0), np.arange(most)] < 0, -1, 1)


def _matrices(batch: pa.RecordBatch, length: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole-number entries of the usable vectors, one matrix for each length."""
    lengths = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy()
    entries = pc.list_flatten(batch.column(1)).to_numpy(zero_copy_only=False).astype("f8")
    begin = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]).tolist() if length is None else [length]:
        rows = np.flatnonzero(lengths == size)
        values = entries[begin[rows, None] + np.arange(size)]
        fine = np.isfinite(values).all(axis=1)
        yield rows[fine], np.floor(STEPS * values[fine]).astype("i8") + SHIFT


def _summed(vectors: DataFrame, length: int | None, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[tuple[int, int], float]:
    """Sums over all vectors of the numbers that ``part`` gives for a matrix of them, by vector length and place.

    Tasks add up their own rows first. What reaches the driver grows with the square
    of the vector length, not with the number of vectors.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _matrices(batch, length):
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + part(x)
        for size, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), size, "i4")), pa.array(np.arange(len(total), dtype="i4")), pa.array(total)],
                                             names=["length", "place", "value"])

    sums = vectors.mapInArrow(add, f"length int, place int, value {kind}").groupBy("length", "place").agg(F.sum("value").alias("value"))
    return {(row.length, row.place): row.value for row in sums.collect()}


def _square(sums: dict[tuple[int, int], float], size: int) -> np.ndarray:
    return np.array([value for _, value in sorted(sums.items())]).reshape(size, size)


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's coordinates along the leading principal components, scaled to unit variance.

    Entries become whole numbers x = floor(1024 c) + 100000, so that sums are the
    same in any order. Returns one row for each vector and component (from 1, by
    falling variance): ``vec_id``, ``component``, ``n`` (vectors), ``deviation`` (the sum over
    all dimensions of (n x - sum of x) squared), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the covariance of
    all whitened vectors, measured in a pass of its own, is from the identity).

    Vectors that are NULL, empty, or hold a NULL or non-finite entry are left out; so
    are those whose length is not the commonest one (of equally common lengths the
    longest counts). Repeated rows count as often as they stand. There are fewer
    components where the vectors vary in fewer directions, and no rows for an empty
    table or equal vectors. ``deviation`` is NULL beyond 64 bits. Other columns are ignored.
    """
    vectors = vectors.selectExpr("cast(vec_id as bigint) vec_id", "cast(embedding as array<double>) embedding")
    sums = _summed(vectors, None, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    n, size = max(((count, size) for (size, place), count in sums.items() if place == size), default=(0, 0))
    total = np.array([sums[size, place] for place in range(size)], "i8")
    near = (total + n // 2) // max(n, 1)  # the means as whole numbers: what is left of x is small, and its products are exact
    left = (total - n * near) / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        x = (x - near).astype("f8")
        return (x.T @ x).ravel()

    covariance = _square(_summed(vectors, size, products, "double"), size) / n - np.outer(left, left) if n else np.zeros((0, 0))
    values, axes = leading_components(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], OUTPUT)
    explained, axes = values / np.trace(covariance), axes / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        w = ((x - near) - left) @ axes
        return np.append((w.T @ w).ravel(), w.sum(axis=0))

    measured = np.array([value for _, value in sorted(_summed(vectors, size, spread, "double").items())]) / n
    mean = measured[len(values) ** 2:]
    error = float(np.abs(measured[:len(values) ** 2].reshape(len(values), -1) - np.outer(mean, mean) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _matrices(batch, size):
                away = n * x - total
                fits = (away.astype("f8") ** 2).sum(axis=1) < 2.0 ** 63
                k, each = len(values), len(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(rows, k))), pa.array(np.tile(np.arange(1, k + 1, dtype="i4"), each)),
                     pa.array(np.full(each * k, n, "i8")), pa.array(np.repeat((away * away).sum(axis=1), k), mask=np.repeat(~fits, k)),
                     pa.array((((x - near) - left) @ axes).ravel()), pa.array(np.tile(explained, each)), pa.array(np.full(each * k, error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, OUTPUT)
