"""Whitening of vectors: uncorrelated components of equal variance, strongest first.

The components are the right singular vectors of the centred table X.  They
are found by Golub-Kahan-Lanczos bidiagonalisation: products X v and then
X' u, each a sum over all rows, build two orthogonal bases in which X is a
small bidiagonal matrix, whose singular values and vectors give those of X.

A left vector u is as long as the table.  Each is a product X p, so only p is
kept: products of left vectors with one another follow from the sums X' X p
that were worked out before, and orthogonalising anew needs no further pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.llm.tables import written


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def totals(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over the whole table of the numbers that ``of`` makes of a matrix of rows.

    Tasks add up their own; the sums come to the driver one per number,
    however many tasks there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total, pa.float64())], ["place", "part"])

    added = rows.select("vector").mapInArrow(add, "place bigint, part double").groupBy("place").agg(F.sum("part").alias("part")).collect()
    return np.array([r.part for r in sorted(added)])


def usable_vectors(table: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (array of double) of the rows that can be whitened together.

    Null and empty vectors and those with a null or non-finite component are
    left out, and so are vectors of another length than most have (the shorter
    length, if as many have it).  A null id is an id like any other.
    """
    fine = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    rows = table.select(F.col(vector_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", fine))
    most = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (most["n"] if most else 0))


@dataclass(frozen=True)
class Whitening:
    mean: np.ndarray  # the centre, in two parts: their sum would lose digits of a centre far from zero
    rest: np.ndarray
    components: np.ndarray  # (dimensions, components), unit vectors
    deviations: np.ndarray  # standard deviation along each
    explained: np.ndarray  # share of the whole variance along each
    identity_error: float  # largest entry by which the whitened covariance differs from the identity

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean - self.rest) @ self.components / self.deviations


def bidiagonal_svd(product: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int, energy: float, wanted: int, seed: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` largest singular values of X and their right vectors, as columns.

    ``product`` gives X' X p and the squared length of X p; ``energy`` is the
    sum of the squares in X.  Steps go on until the wanted vectors stand still
    and what is left of the energy cannot hide a stronger one; at most
    ``size``, the number of columns, are needed.
    """
    rng = np.random.default_rng(seed)
    right, ways, sums = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))  # v, p and X' X p of every step
    band = np.zeros((0, 0))
    strength = np.sqrt(energy)
    small = 1e-9 * strength  # what a step yields below this is mostly rounding

    def fresh() -> np.ndarray:
        v = rng.normal(size=size)
        for _ in range(3):
            v -= right @ (right.T @ v)
            v /= np.linalg.norm(v)
        return v

    v, beta = fresh(), 0.0
    for step in range(1, size + 1):
        right = np.column_stack([right, v])
        way = v - beta * ways[:, -1] if beta else v
        for _ in range(2):  # away from all earlier left vectors
            way = way - ways @ (sums.T @ way)
        back, square = product(way)
        alpha = float(np.sqrt(square))
        scale = 1 / alpha if alpha > small else 0.0
        alpha = alpha if scale else 0.0
        ways, sums = np.column_stack([ways, way * scale]), np.column_stack([sums, back * scale])
        band = np.pad(band, (0, 1))
        band[-1, -1] = alpha
        if step > 1:
            band[-2, -1] = beta
        v = sums[:, -1] - alpha * v
        for _ in range(2):  # and from all earlier right ones
            v = v - right @ (right.T @ v)
        beta = float(np.linalg.norm(v))
        if beta > small:
            v = v / beta
        elif step < size:  # nothing more is linked to the start: begin again elsewhere
            v, beta = fresh(), 0.0
        left, values, turned = np.linalg.svd(band)
        still = step >= wanted and (beta * np.abs(left[-1, :wanted]) <= 1e-14 * strength).all()
        if still and energy - (band**2).sum() < values[wanted - 1] ** 2:
            break
    return values[:wanted], right @ turned.T[:, :wanted]


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Learn from every row of ``vector``, or nothing from rows that do not differ.

    There are fewer components than asked for where the rows vary in fewer
    directions.  The rows are written once, centred, and read once a step.
    """
    count = totals(rows, lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(count):
        return None
    n, mean = count[-1], count[:-1] / count[-1]
    rest = totals(rows, lambda x: (x - mean).sum(axis=0)) / n

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = _matrix(batch.column(0)) - mean - rest if batch.num_rows else np.zeros((0, len(mean)))
            places = pa.array(np.arange(len(moved) + 1) * len(mean), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(places, pa.array(moved.ravel()))], ["vector"])

    centred = written(rows.select("vector").mapInArrow(centre, "vector array<double>"), "centred")
    energy = float(totals(centred, lambda x: np.array([(x * x).sum()]))[0])
    # Rounding alone moves equal rows this far from their mean.
    if energy <= n * len(mean) * (1e-15 * (1 + np.abs(mean).max())) ** 2:
        return None

    def product(way: np.ndarray) -> tuple[np.ndarray, float]:
        def both(x: np.ndarray) -> np.ndarray:
            u = x @ way
            return np.append(x.T @ u, u @ u)

        found = totals(centred, both)
        return found[:-1], float(found[-1])

    values, vectors = bidiagonal_svd(product, len(mean), energy, min(components, len(mean)))
    varied = values > 1e-7 * values[0]
    vectors, deviations = vectors[:, varied], values[varied] / np.sqrt(n)

    def covariance(x: np.ndarray) -> np.ndarray:
        z = x @ vectors / deviations
        return np.append(z.T @ z, z.sum(axis=0))

    found, k = totals(centred, covariance) / n, len(deviations)
    middle = found[k * k :]
    error = np.abs(found[: k * k].reshape(k, k) - np.outer(middle, middle) - np.eye(k)).max()
    return Whitening(mean, rest, vectors, deviations, deviations**2 * n / energy, float(error))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``rows`` with ``whitened``, an array with one number for each component; a column of that name is replaced."""
    own = rows.drop("whitened")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.apply(_matrix(batch.column("vector"))) if batch.num_rows else np.zeros((0, 1))
            places = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(places, pa.array(found.ravel()))], [*batch.schema.names, "whitened"])

    return own.mapInArrow(apply, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema), "whitened array<double>"]))


def whitened_components(table: DataFrame, components: int = 32, scale: int = 64, shift: int = 1_000_000, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened vectors of whole numbers ``floor(scale * x) + shift``, one row for each vector and component.

    Returns vec_id, component (from 1), n (vectors learned from), deviation
    (n * n times the squared distance from the centre, exact; held at the
    largest long), whitened, explained and identity_error.  Vectors that
    :func:`usable_vectors` leaves out take no part; repeated rows and ids are
    rows like any other.  Without vectors, or if all are equal, there are no
    components and so no rows.
    """
    most = float(2**62)  # beyond this whole numbers are held, so that none overflows
    x = F.transform("vector", lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(most)), F.lit(-most))) + shift)
    whole = written(usable_vectors(table, vector_id, vector).select("vec_id", x.alias("whole"), x.cast("array<double>").alias("vector")), "vectors")
    model = fit_whitening(whole, components)
    if model is None:
        kind = table.schema[vector_id].dataType.simpleString()
        return table.sparkSession.createDataFrame([], f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    exact = "decimal(38,0)"
    sums = whole.select(F.posexplode("whole")).groupBy("pos").agg(F.sum(F.col("col").cast(exact)).alias("sum"), F.count("*").alias("n")).collect()
    n = sums[0]["n"]
    centre = F.array(*(F.lit(str(r["sum"])).cast(exact) for r in sorted(sums)))
    apart = F.transform(F.zip_with("whole", centre, lambda a, s: a.cast(exact) * F.lit(n) - s), lambda d: d.cast(exact))
    deviation = F.aggregate(apart, F.lit(0).cast(exact), lambda total, d: (total + d * d).cast(exact))
    found = whiten(whole.select("vec_id", "vector", F.least(deviation, F.lit(2**63 - 1)).cast("bigint").alias("deviation")), model)
    shares = F.array(*map(F.lit, model.explained.tolist()))
    each = found.select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation")
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
