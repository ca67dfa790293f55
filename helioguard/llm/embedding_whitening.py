"""Whitening of embedding vectors: uncorrelated components of unit variance.

Entries are put on a fixed integer grid, so sums over all vectors are exact
however the work is spread, and every run gives the same components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from helioguard.llm.exact_spectrum import leading_components

# Grid steps in 1.
SCALE = 1024
COMPONENTS = 8
# Entries beyond this count as this, so that sums over any table fit 38 digits.
_LARGEST = 2.0**40
# Vectors multiplied at once, and the largest grid value for which a product
# over so many is exact in floating point.
_ROWS = 4096
_SMALL = 1 << 20


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learns: number of vectors, sum of each
    dimension's grid values, and for each component its unit
    vector, variance and share of the total variance."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.sums)

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Exact distance of ``grid`` values from their mean, times ``n``."""
        return self.n * grid - self.sums

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return (self.centred(grid) / self.n) @ self.vectors.T / np.sqrt(self.variances)


def _grid(batch: pa.RecordBatch) -> np.ndarray:
    """Grid values of a batch of equally long vectors."""
    entries = np.asarray(batch["vector"].flatten().to_numpy(zero_copy_only=False), np.float64)
    return np.floor(SCALE * np.clip(entries, -_LARGEST, _LARGEST)).astype(np.int64).reshape(batch.num_rows, -1)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            yield _grid(batch.filter(pa.array(lengths == length)))


def _products(grid: np.ndarray) -> np.ndarray:
    """Exact sum of the outer products of the rows, with a 1 before each, as Python integers."""
    rows = np.concatenate([np.ones((len(grid), 1), np.int64), grid], axis=1)
    large = (np.abs(rows) >= _SMALL).any(axis=1)
    small = rows[~large].astype(np.float64)
    total = np.zeros((rows.shape[1],) * 2, object)
    for i in range(0, len(small), _ROWS):
        part = small[i : i + _ROWS]
        total += (part.T @ part).astype(np.int64).astype(object)
    for row in rows[large].astype(object):
        total += np.multiply.outer(row, row)
    return total


def _finite_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    values = F.col(vector_col).cast("array<double>")
    # Only finite numbers differ from themselves by zero.
    finite = F.forall(values, lambda v: F.coalesce(v - v == 0, F.lit(False)))
    return vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)


def _moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and summed outer products of the vectors of the most
    frequent length."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for grid in _by_length(batches):
            d = grid.shape[1]
            totals[d] = totals.get(d, 0) + _products(grid)
        for d, total in totals.items():
            i, j = np.triu_indices(d + 1)
            values = pa.array(list(map(str, total[i, j]))).cast(pa.decimal128(38, 0))
            columns = [pa.array(np.full(len(i), d), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), values]
            yield pa.RecordBatch.from_arrays(columns, names=["d", "i", "j", "value"])

    sums = vectors.mapInArrow(moments, "d int, i int, j int, value decimal(38,0)").groupBy("d", "i", "j").agg(F.sum("value").alias("value"))
    counts = sums.where("i = 0 and j = 0").orderBy(F.desc("value"), F.desc("d"))
    most = counts.first()
    if most is None:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    d = most["d"]
    total = np.zeros((d + 1, d + 1), object)
    for row in sums.where(F.col("d") == d).collect():
        total[row["i"], row["j"]] = total[row["j"], row["i"]] = int(row["value"])
    return total[0, 0], total[0, 1:], total[1:, 1:]


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Components of largest variance over all ``vectors``.

    Vectors that are NULL, empty or hold an entry that is NULL or not finite
    are left out, as are those of another length than most. Directions without
    variance give no component, so there can be fewer than ``components``.
    """
    n, sums, products = _moments(_finite_vectors(vectors, vector_col).select(F.col(vector_col).alias("vector")))
    scatter = n * products - np.multiply.outer(sums, sums)
    trace = int(np.trace(scatter)) if n else 0
    shares, axes = leading_components(scatter, components) if trace else (np.zeros(0), np.zeros((0, len(sums))))
    return Whitening(n, np.array(sums, np.int64), axes, shares * (trace / n**2 if n else 0), shares)


def identity_error(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    k = len(fitted.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for grid in _by_length(batches):
            if grid.shape[1] == fitted.dimensions:
                rows = np.concatenate([np.ones((len(grid), 1)), fitted.apply(grid)], axis=1)
                total += rows.T @ rows
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], names=["i", "j", "value"])

    rows = _finite_vectors(vectors, vector_col).select(F.col(vector_col).alias("vector"))
    total = np.zeros((k + 1, k + 1))
    for i, j, value in rows.mapInArrow(products, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        total[i, j] = value
    mean = total[0, 1:] / max(fitted.n, 1)
    covariance = total[1:, 1:] / max(fitted.n, 1) - np.multiply.outer(mean, mean)
    return float(np.abs(covariance - np.eye(k)).max(initial=0.0))


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The components of every vector that :func:`fit_whitening` counted, one
    row each: ``id_col``, ``component`` (from 1), ``n``, ``deviation``,
    ``whitened`` and ``explained``.

    ``deviation`` is the exact squared distance from the mean in grid steps,
    times ``n`` squared, and NULL where that does not fit a long. Repeated rows
    and ids are repeated in the result, NULL ids stay, and other columns are
    not looked at.
    """
    k = len(fitted.variances)

    def components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(batch["vector"].value_lengths().to_numpy(zero_copy_only=False) == fitted.dimensions))
            if not batch.num_rows or not k:
                continue
            grid = _grid(batch)
            away = fitted.centred(grid)
            fits = np.square(away.astype(np.float64)).sum(axis=1) < 2.0**62.9
            deviation = pa.array(np.where(fits, np.square(away).sum(axis=1), 0), mask=~fits)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), k))
            columns = [
                batch["id"].take(rows),
                pa.array(np.tile(np.arange(1, k + 1), batch.num_rows), pa.int32()),
                pa.array(np.full(len(rows), fitted.n)),
                deviation.take(rows),
                pa.array(fitted.apply(grid).ravel()),
                pa.array(np.tile(fitted.explained, batch.num_rows)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "n", "deviation", "whitened", "explained"])

    rows = _finite_vectors(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    values = [("component", IntegerType()), ("n", LongType()), ("deviation", LongType()), ("whitened", DoubleType()), ("explained", DoubleType())]
    schema = StructType([rows.schema["id"], *(StructField(name, kind) for name, kind in values)])
    return rows.mapInArrow(components, schema).withColumnRenamed("id", id_col)
