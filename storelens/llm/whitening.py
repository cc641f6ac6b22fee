"""Whitening embeddings with exact sums from bit-sliced columns.

Entries become whole numbers on a fixed grid.  Each dimension of a block of rows is then
cut into bit planes, shifted so that its smallest value is zero, and each plane is packed
into 64-bit words, one bit a row.  The dot product of two dimensions is the sum, over
pairs of their planes, of the number of rows that have both bits, weighted by the planes'
values.  So all sums are exact, whatever the order and the grouping of rows: the
covariance is centred in whole numbers and rounded once before it is decomposed.

Defined results for odd input: vectors that are null, empty, or hold null or non-finite
entries are left out, as are those of another length than most; repeated rows count each
time; a component without variance has a null ``whitened`` and takes no part in the
error; a deviation too large for a long is null; entries must stay below 2**52 on the
grid; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table
from storelens.llm.vectors import matrix, usable_vectors

COMPONENTS = 8
SCALE = 1024
OFFSET = 100_000
# Rows packed at once.
BLOCK_ROWS = 1 << 16


@dataclass(frozen=True)
class Whitening:
    """``axes`` has one column for each component, numbered by falling ``variances``."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, grid: np.ndarray) -> np.ndarray:
        """Whitened coordinates of rows on the grid; NaN where a component has no variance."""
        # The whole part of the mean is taken off first, so no digits are lost.
        whole = np.array([total // self.n for total in self.sums], np.int64)
        rest = np.array([float(Fraction(total % self.n, self.n)) for total in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            spread = np.where(self.variances > 0, np.sqrt(np.maximum(self.variances, 0)), np.nan)
            return ((grid - whole).astype(np.float64) - rest) @ self.axes / spread

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """The sum over dimensions of (n * x - S) squared, exactly; None where no long holds it."""
        whole = np.array([total // self.n for total in self.sums], np.int64)
        near = grid - whole
        reach = max(int(np.abs(near).max(initial=0)) + 1, 1) * self.n
        if grid.shape[1] * reach * reach < 1 << 63:
            rest = np.array([total % self.n for total in self.sums], np.int64)
            return ((self.n * near - rest) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * x - s) ** 2 for x, s in zip(row, self.sums)) for row in grid.tolist()]
        return [total if total < 1 << 63 else None for total in exact]


def on_grid(vectors: np.ndarray, scale: int = SCALE, offset: int = OFFSET) -> np.ndarray:
    scaled = np.floor(scale * vectors)
    if np.abs(scaled).max(initial=0) >= 2**52:
        raise ValueError("embedding entries are too large for the grid; use a smaller scale")
    return scaled.astype(np.int64) + offset


def bit_planes(shifted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bit planes of each column of non-negative numbers, packed along the rows into words.

    Returns the words with one row for each plane, each plane's bit, and each column's first plane.
    """
    planes, bits, starts = [], [], []
    for values in shifted.T:
        starts.append(len(planes))
        for bit in range(max(1, int(values.max()).bit_length())):
            planes.append(np.packbits((values >> bit & 1).astype(bool)))
            bits.append(bit)
    packed = np.zeros((len(planes), -(-len(shifted) // 64) * 8), np.uint8)
    packed[:, : len(planes[0])] = planes
    return packed.view(np.uint64), np.array(bits), np.array(starts)


def cross_products(grid: np.ndarray) -> np.ndarray:
    """The exact dot product of every two columns, from AND and popcount of bit planes."""
    low = grid.min(axis=0)
    words, bits, starts = bit_planes(grid - low)
    together = np.zeros((len(words), len(words)), np.int64)
    for i, plane in enumerate(words):
        together[i, i:] = together[i:, i] = np.bitwise_count(plane & words[i:]).sum(axis=1, dtype=np.int64)
    # Whole numbers of any size where a long might not hold the sums.
    longest = 2 * max(int(np.abs(grid).max()), 1).bit_length() + len(grid).bit_length() + 2
    number = np.int64 if longest < 63 else object
    weights = np.array([1 << int(bit) for bit in bits], number)
    weighted = together.astype(number) * weights[:, None] * weights
    shifted = np.add.reduceat(np.add.reduceat(weighted, starts, axis=0), starts, axis=1)
    sums, low = (grid - low).sum(axis=0).astype(number), low.astype(number)
    return shifted + np.outer(low, sums) + np.outer(sums, low) + len(grid) * np.outer(low, low)


def scatter(vectors: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> tuple[int, list[int], list[list[int]]]:
    """The number of vectors, each dimension's sum and every two dimensions' dot product, all exact.

    Every task sends one number for each pair of dimensions, and Spark adds them up.
    """
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            grid = np.concatenate(held)
            products = cross_products(grid)
            cells = [(-1, -1, len(grid)), *((a, -1, total) for a, total in enumerate(grid.sum(axis=0).tolist()))]
            cells += [(a, b, int(products[a, b])) for a in range(grid.shape[1]) for b in range(a, grid.shape[1])]
            a, b, total = zip(*cells)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(map(str, total))], ["a", "b", "total"])

        for batch in batches:
            if len(batch):
                held.append(on_grid(matrix(batch.column(0)), scale, offset))
            if sum(map(len, held)) >= BLOCK_ROWS:
                yield packed()
                held = []
        if held:
            yield packed()

    cells = vectors.select("embedding").mapInArrow(sums, "a int, b int, total string")
    totals = {(r.a, r.b): int(r.total) for r in cells.groupBy("a", "b").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    width = max((a for a, _ in totals), default=-1) + 1
    products = [[totals[min(a, b), max(a, b)] for b in range(width)] for a in range(width)]
    return totals.get((-1, -1), 0), [totals[a, -1] for a in range(width)], products


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> Whitening | None:
    """Principal axes of the vectors on the grid; None without vectors."""
    n, sums, products = scatter(vectors, scale, offset)
    if not n:
        return None
    covariance = np.array([[float(Fraction(n * p - a * b, n * n)) for p, b in zip(row, sums)] for row, a in zip(products, sums)])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    values = np.where(values > trace * len(sums) * np.finfo(float).eps, values, 0.0)
    return Whitening(n, sums, axes, values, values / trace if trace else np.zeros(len(values)))


def identity_error(vectors: DataFrame, model: Whitening, scale: int = SCALE, offset: int = OFFSET) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    used = np.flatnonzero(model.variances > 0)
    if not len(used):
        return 0.0

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = np.zeros(len(used)), np.zeros((len(used), len(used)))
        for batch in batches:
            rows = model.apply(on_grid(matrix(batch.column(0)), scale, offset))[:, used]
            first += rows.sum(axis=0)
            second += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(used) * (len(used) + 1)), "total": np.append(first, second)})

    cells = vectors.select("embedding").mapInArrow(moments, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    totals = np.array([r.total for r in cells.orderBy("cell").collect()]) / model.n
    # The vectors are centred already; what is left of the mean is rounding.
    mean, second = totals[: len(used)], totals[len(used) :].reshape(len(used), -1)
    return float(np.abs(second - np.outer(mean, mean) - np.eye(len(used))).max())


WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whitened(df: DataFrame, components: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """One row for each vector and component: the whitened coordinate and how good the whitening is."""
    vectors = usable_vectors(df)
    model = fit_whitening(vectors, components, scale, offset)
    if model is None:
        return df.sparkSession.createDataFrame([], WHITENED)
    error, count = identity_error(vectors, model, scale, offset), len(model.variances)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = on_grid(matrix(batch.column(1)), scale, offset)
            rows = len(grid)
            coordinates = model.apply(grid).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(rows), count))).cast(pa.int64()),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * count, model.n)),
                    pa.array(model.deviations(grid), pa.int64()).take(pa.array(np.repeat(np.arange(rows), count))),
                    pa.array(coordinates, mask=np.isnan(coordinates)),
                    pa.array(np.tile(model.explained, rows)),
                    pa.array(np.full(rows * count, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, WHITENED)


def run_whitening(spark: SparkSession, location: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whitened(read_table(spark, location, "embeddings"))
