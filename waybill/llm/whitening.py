"""Whitening of embeddings by an incremental eigendecomposition of their covariance.

Every task keeps the eigenvalues and eigenvectors of what it has read and
takes in more by rank-one updates.  The tasks' spectra are combined in the
same way, a few at a time, and one more pass over the vectors corrects the
result to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.tables import stored
from waybill.llm.text import batch_of, rows_in_blocks

STEPS = 256  # an entry is rounded down to a multiple of 1 / STEPS
COMBINED = 32  # partial results that one task combines
EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve 1 + sum(squares / (poles - root)) = 0, which has one root above each of the ascending poles.

    Returns the roots and, by pole and root, pole minus root.  That
    difference is found from the pole nearest to the root, so it is exact to
    the last digits however close they are.
    """
    k = len(poles)
    gap = np.append(np.diff(poles), squares.sum())
    from_left = poles[:, None] - poles
    middle = 1 + (squares[:, None] / (from_left - gap / 2)).sum(axis=0)
    near_left = (middle >= 0) | (np.arange(k) == k - 1)
    origin = np.where(near_left, np.arange(k), np.minimum(np.arange(k) + 1, k - 1))
    away = poles[:, None] - poles[origin]
    sign = np.where(near_left, 1.0, -1.0)
    high = np.where(np.arange(k) == k - 1, gap, gap / 2)
    low = np.minimum(squares[origin] / (1 + 2 * squares.sum() / gap) / 2, high)
    for _ in range(64):  # halves the distance's exponent first, then its digits
        mid = np.sqrt(low) * np.sqrt(high)
        value = sign * (1 + (squares[:, None] / (away - sign * mid)).sum(axis=0))
        low, high = np.where(value < 0, mid, low), np.where(value < 0, high, mid)
    distance = sign * np.sqrt(low) * np.sqrt(high)
    return poles[origin] + distance, away - distance


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding ``added`` times its transpose.

    Eigenvectors that the new vector doesn't touch stay as they are, and of
    those with the same eigenvalue only one is turned towards it.  The others
    change with the roots of the secular equation.
    """
    z = added @ vectors
    least = 8 * EPS * max(values[-1], z @ z)
    vectors = vectors.copy()
    starts = np.flatnonzero(np.append(True, np.diff(values) > least))
    for start, end in zip(starts, np.append(starts[1:], len(values))):
        length = np.linalg.norm(z[start:end])
        if end - start > 1 and length > 0:
            mirror = z[start:end].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, start:end] -= 2 * np.outer(vectors[:, start:end] @ mirror, mirror)
            z[start:end] = 0
            z[end - 1] = length  # up to its sign, which no result depends on
            vectors[:, end - 1] = _towards(vectors[:, end - 1], added)
    active = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > least)
    if not len(active):
        return values, vectors
    poles, z = values[active], z[active]
    roots, differences = secular_roots(poles, z ** 2)
    # The vector for which these roots are exact makes the new eigenvectors orthogonal.
    ratios = -differences / np.where(np.eye(len(poles), dtype=bool), 1.0, poles - poles[:, None])
    exact = np.copysign(np.sqrt(np.abs(ratios.prod(axis=1))), z)
    turned = exact[:, None] / differences
    vectors[:, active] = vectors[:, active] @ (turned / np.linalg.norm(turned, axis=0))
    values = values.copy()
    values[active] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _towards(vector: np.ndarray, other: np.ndarray) -> np.ndarray:
    return -vector if vector @ other < 0 else vector


@dataclass
class Spectrum:
    """Number, sums and eigendecomposition of the centred scatter of some vectors."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> Spectrum:
        """The spectrum of integer vectors given as rows."""
        sums, size = block.sum(axis=0), block.shape[1]
        found = cls(len(block), sums, np.zeros(size), np.eye(size))
        # The triangular factor has the scatter of the whole block in one row per dimension.
        found.add(np.linalg.qr(block - sums / len(block), mode="r"))
        return found

    def add(self, rows: np.ndarray) -> None:
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)

    def combined(self, other: Spectrum) -> Spectrum:
        """The spectrum of both sets of vectors, whose means may differ."""
        both = Spectrum(self.n + other.n, self.sums + other.sums, self.values, self.vectors)
        both.add((other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
        shift = np.sqrt(self.n / both.n * other.n) * (self.sums / self.n - other.sums / other.n)
        both.add(shift[None])
        return both


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


_SPECTRUM = pa.schema([("n", pa.int64()), ("sums", pa.list_(pa.int64())), ("values", pa.list_(pa.float64())),
                       ("vectors", pa.list_(pa.float64()))])


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One spectrum of all vectors or spectra that a task reads."""
    total = None
    for batch in rows_in_blocks(batches):
        if "x" in batch.schema.names:
            parts = [Spectrum.of(_matrix(batch.column("x")))]
        else:
            parts = [Spectrum(r["n"], np.array(r["sums"]), np.array(r["values"]),
                              np.array(r["vectors"]).reshape(len(r["sums"]), -1)) for r in batch.to_pylist()]
        for part in parts:
            total = total.combined(part) if total else part
    if total:
        yield batch_of(_SPECTRUM, n=[total.n], sums=[total.sums], values=[total.values],
                       vectors=[total.vectors.ravel()])


def _one(partial: DataFrame, combine: Callable, label: str):
    """Combine the tasks' partial results, a few in each task, until one is left."""
    partial = stored(partial, label)
    while (n := partial.count()) > 1:
        partial = stored(partial.repartition(-(-n // COMBINED)).mapInArrow(combine, partial.schema), label)
    return partial.first()


def _scatter(fit: DataFrame, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum, over all vectors, of the outer product of what ``project`` makes of each."""
    schema = pa.schema([("total", pa.list_(pa.float64()))])

    def first(batches):
        total = 0
        for batch in rows_in_blocks(batches):
            found = project(_matrix(batch.column("x")))
            total = total + found.T @ found
        if np.ndim(total):
            yield batch_of(schema, total=[total.ravel()])

    def again(batches):
        rows = [_matrix(batch.column("total")).sum(axis=0) for batch in batches if batch.num_rows]
        if rows:
            yield batch_of(schema, total=[np.sum(rows, axis=0)])

    total = np.array(_one(fit.mapInArrow(first, "total array<double>"), again, "scatter")["total"])
    return total.reshape(int(np.sqrt(len(total))), -1)


def whole_steps(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and the integer vector ``x`` of every row whose vector has only finite entries."""
    usable = F.expr(f"size(`{column}`) > 0 AND forall(`{column}`, c -> c IS NOT NULL AND abs(c) < double('infinity'))")
    return vectors.where(usable).select("vec_id", F.transform(
        column, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Project embeddings on their main components, each scaled to variance 1.

    Entries are first rounded down to whole steps of 1/256, which makes
    counts and sums exact.  Mean and covariance are those of the distinct
    vectors, so copies have no weight.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Left out are rows whose vector is null, empty, of another length than
    most distinct ones, or has null or non-finite entries.  Repeated rows and null
    ids are kept.  Returns for each remaining row and component: ``vec_id``,
    ``component`` (from 1, the largest variance first), ``n`` (distinct
    vectors), ``deviation`` (squared distance from the mean, times n squared,
    in steps; null beyond 64 bits), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (largest difference between the
    covariance of the whitened vectors and the identity).  Components
    without variance are left out, so equal vectors give no rows.
    """
    spark = vectors.sparkSession
    rows = whole_steps(vectors)
    fit = stored(rows.select("x").distinct(), "distinct")
    length = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    result = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if length is None:
        return spark.createDataFrame([], result)
    of_length = F.size("x") == length["length"]
    rows, fit = rows.where(of_length), fit.where(of_length)
    found = _one(fit.mapInArrow(_spectra, "n long, sums array<long>, values array<double>, vectors array<double>"),
                 _spectra, "spectra")
    n, sums = found["n"], np.array(found["sums"])
    basis, _ = np.linalg.qr(np.array(found["vectors"]).reshape(len(sums), -1))

    # Rayleigh-Ritz: the covariance as seen in the basis found so far corrects both values and vectors.
    values, turned = np.linalg.eigh(_scatter(fit, lambda x: (n * x - sums) / n @ basis) / n)
    total = values.sum()
    chosen = [k for k in np.argsort(-values)[:components] if values[k] > 1e-12 * total]
    if not chosen:
        return spark.createDataFrame([], result)
    scale = basis @ turned[:, chosen] / np.sqrt(values[chosen])
    covariance = _scatter(fit, lambda x: (n * x - sums) / n @ scale) / n
    error = float(np.abs(covariance - np.eye(len(chosen))).max())
    explained = values[chosen] / total
    schema = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()),
                        ("deviation", pa.int64()), ("whitened", pa.float64()), ("explained", pa.float64()),
                        ("identity_error", pa.float64())])

    def project(batches):
        k = len(chosen)
        for batch in rows_in_blocks(batches):
            centred = n * _matrix(batch.column("x")) - sums
            if np.abs(centred).max(initial=0).astype(float) ** 2 * len(sums) < 2 ** 63:
                deviation = (centred ** 2).sum(axis=1).tolist()
            else:
                exact = (centred.astype(object) ** 2).sum(axis=1)
                deviation = [v if v < 2 ** 63 else None for v in exact]
            size = len(centred)
            yield batch_of(schema, vec_id=batch.column("vec_id").take(pa.array(np.repeat(np.arange(size), k))),
                           component=np.tile(np.arange(1, k + 1), size), n=np.full(size * k, n),
                           deviation=[v for v in deviation for _ in range(k)],
                           whitened=(centred / n @ scale).ravel(), explained=np.tile(explained, size),
                           identity_error=np.full(size * k, error))

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, result)
