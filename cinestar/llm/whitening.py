"""Whitening of vectors by their leading principal components.

The components come from Chebyshev-filtered subspace iteration. Each pass over
the data multiplies the centred vectors' covariance with a block of directions;
a polynomial of such products damps the part of the spectrum that isn't wanted.
QR and a Rayleigh-Ritz step then turn the block towards the eigenvectors. This
goes on until every wanted pair leaves a residual near the precision of
doubles. A block that doesn't get there, as the spectrum is too flat, is doubled,
at last to all dimensions, where one step is exact.

Vectors that are null or empty, hold null or non-finite entries, or have another
length than most take no part. Equal vectors count once in the fit, and all are
whitened. Directions without variance are left out, so one distinct vector, or
an empty table, gives no components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm.store import stored
from cinestar.llm.vectors import matrix, summed, whole_vectors

#: Directions kept in a block for each one wanted, the filter's degree, and the
#: rounds after which a block that hasn't converged is doubled.
BLOCK, DEGREE, ROUNDS = 3, 10, 12
#: Residual that certifies a pair, and variance that counts as none, both
#: against the greatest eigenvalue.
RESIDUAL, NO_VARIANCE = 2e-14, 1e-11


@dataclass(frozen=True)
class Whitening:
    """``count`` distinct integer vectors with the sums ``sums`` per dimension:
    their leading eigenvectors (columns of ``components``), falling
    ``eigenvalues``, ``variance`` over all dimensions, and ``identity_error``,
    how far the covariance of the whitened vectors is from the identity."""

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float
    identity_error: float

    def base(self) -> np.ndarray:
        """The integer vector nearest to the mean."""
        return np.array([round(s / self.count) for s in self.sums], np.int64)

    def rest(self) -> np.ndarray:
        """``count`` times what the mean has beyond ``base``, exactly."""
        return np.array([s - self.count * int(b) for s, b in zip(self.sums, self.base())], np.int64)

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Integer vectors less the mean; the large common part goes before rounding can hurt."""
        return (points - self.base()) - self.rest() / self.count

    def whitened(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Sum over dimensions of (count * x - sum)**2, exactly."""
        off = points - self.base()
        reach = self.count * (int(np.abs(off).max(initial=0)) + 1)
        if reach**2 * points.shape[1] < 2**63:
            exact = ((off * self.count - self.rest()) ** 2).sum(1)
            return pa.array(exact).cast(pa.decimal128(38, 0))
        exact = ((off.astype(object) * self.count - self.rest().astype(object)) ** 2).sum(1)
        return pa.array([Decimal(int(x)) for x in exact], pa.decimal128(38, 0))


def _filtered(product, block: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``block`` under a Chebyshev polynomial that is small from 0 to its least
    Ritz value and grows fast above it."""
    half = max(values[-1], values[0] * 1e-3) / 2
    scale = half / (values[0] - half)
    turn = 2 / scale
    before, now = block, (product(block) - half * block) * (scale / half)
    for _ in range(DEGREE - 1):
        after_scale = 1 / (turn - scale)
        before, now = now, (product(now) - half * now) * (2 * after_scale / half) - (scale * after_scale) * before
        scale = after_scale
    return now


def leading_eigenpairs(product, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, falling; eigenvectors in columns) of the symmetric,
    non-negative matrix that ``product`` multiplies blocks of columns with."""
    wanted = min(wanted, dimensions)
    width = min(dimensions, BLOCK * wanted)
    block = np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, width)))[0]
    rounds = 0
    while True:
        image = product(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max()
        if width == dimensions or residual <= RESIDUAL * values[0]:
            return values[:wanted], block[:, :wanted]
        rounds += 1
        if rounds % ROUNDS == 0:
            width = min(dimensions, 2 * width)
            fresh = np.random.default_rng(rounds).normal(size=(dimensions, width - block.shape[1]))
            block = np.linalg.qr(np.hstack([block, fresh]))[0]
        else:
            block = np.linalg.qr(_filtered(product, block, values))[0]


def fit_whitening(points: DataFrame, components: int = 16, vector_column: str = "x") -> Whitening | None:
    """Fit to the distinct vectors of ``points`` (arrays of integers of one
    length); None without any variance."""
    fit = stored(points.select(F.col(vector_column).alias("x")).distinct(), "distinct-vectors")
    first = fit.first()
    if first is None:
        return None
    dimensions = len(first["x"])
    # The count comes as one more sum.
    sums = summed(
        fit, lambda batch: np.append(matrix(batch.column(0)).sum(0), batch.num_rows), np.zeros(dimensions + 1, np.int64)
    ).tolist()
    model = Whitening(sums[-1], tuple(sums[:-1]), np.zeros((dimensions, 0)), np.zeros(0), 0.0, 0.0)

    def product(block: np.ndarray) -> np.ndarray:
        def part(batch: pa.RecordBatch) -> np.ndarray:
            centred = model.centred(matrix(batch.column(0)))
            return centred.T @ (centred @ block)

        return summed(fit, part, np.zeros(block.shape)) / model.count

    variance = float(
        summed(fit, lambda batch: (model.centred(matrix(batch.column(0))) ** 2).sum(keepdims=True)[0], np.zeros(1))[0]
    ) / model.count
    if variance == 0:
        return None
    values, vectors = leading_eigenpairs(product, dimensions, components)
    held = values > NO_VARIANCE * values[0]
    model = Whitening(model.count, model.sums, vectors[:, held], values[held], variance, 0.0)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        white = model.whitened(matrix(batch.column(0)))
        return np.vstack([white.T @ white, white.sum(0)])

    width = int(held.sum())
    found = summed(fit, moments, np.zeros((width + 1, width))) / model.count
    covariance = found[:-1] - np.outer(found[-1], found[-1])
    return Whitening(
        model.count, model.sums, model.components, model.eigenvalues, variance, float(np.abs(covariance - np.eye(width)).max())
    )


def whiten(points: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "x") -> DataFrame:
    """(vec_id, deviation, whitened) of each row: how far its vector is from the
    mean, exactly, and its coordinates along the components."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            white = model.whitened(x)
            bounds = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), model.deviations(x), pa.ListArray.from_arrays(bounds, pa.array(white.ravel()))],
                ["vec_id", "deviation", "whitened"],
            )

    rows = points.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("x"))
    return rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")


def grid_points(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, x): whole vectors on a grid of 1/64, as positive integers."""
    return whole_vectors(vectors, vector_column).select(
        F.col(id_column).alias("vec_id"),
        F.transform(vector_column, lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000).alias("x"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable row of the embeddings table along its 16 leading components,
    one row for each: vec_id, component, n, deviation, whitened, explained and
    identity_error. A deviation that 64 bits can't hold is null."""
    points = grid_points(spark.read.parquet(f"{source_dir.rstrip('/')}/embeddings.parquet"))
    model = fit_whitening(points)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    shares = F.lit((model.eigenvalues / model.variance).tolist())
    rows = whiten(points, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
