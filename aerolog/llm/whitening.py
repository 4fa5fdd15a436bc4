"""Embeddings whitened: turned onto their principal components, each scaled to unit variance.

Entries become whole numbers first (``floor(64 c) + 1000000``), so sums over the table are exact and the
result doesn't depend on how it is split.  Two passes gather the means and the covariance of the centred
numbers, task by task; their eigenvectors are found on the driver (see :mod:`aerolog.llm.eigen`), where only
matrices of the vectors' width arrive.  A last pass measures how far the whitened table's covariance is from the identity.

Rows without a vector, or with a null, infinite, undefined or absurd entry (beyond 1e10), are left out, and so are rows
of another length than most (of the longer, if two are as common).  Equal rows all count.  Components along which the vectors do not differ
can't be scaled: their ``whitened`` is null.  No vectors give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolog.llm import matrix_sums
from aerolog.llm.eigen import eigen

GRAIN, SHIFT, LARGEST = 64, 1_000_000, 1e10
BLOCK = 8192
RESULTS = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


class Centre(NamedTuple):
    """Count and per-dimension sums of the whole numbers, as exact integers."""
    n: int
    sums: list[int]

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """The means as whole numbers and what is left of the sums."""
        return np.array([s // self.n for s in self.sums], np.int64), np.array([s % self.n for s in self.sums], np.int64)


def whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most ``BLOCK`` rows, with their vectors (second column) as whole numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            entries = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part, np.floor(GRAIN * entries).astype(np.int64).reshape(part.num_rows, -1) + SHIFT


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is complete, finite and of the most common length."""
    complete = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c)))
    lengths = complete.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return complete.where(F.size(vector) == (lengths["length"] if lengths else 0))


def centre_of(vectors: DataFrame) -> Centre | None:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for _, x in whole_numbers(batches):
            n, total = n + len(x), total + x.sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total))), pa.array(np.r_[n, total])], ["dim", "total"])

    found = vectors.mapInArrow(sums, "dim long, total long").groupBy("dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    n, *totals = [int(r["total"]) for r in sorted(found, key=lambda r: r["dim"])] or [0]
    return Centre(n, totals) if n else None


def products(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the products of their centred entries, two by two."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in whole_numbers(batches):
            y = centred(x)
            total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            yield matrix_sums.as_rows(total)

    return matrix_sums.summed(vectors.mapInArrow(sums, matrix_sums.SCHEMA))


def covariance(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """Covariance (divisor n) of the whole numbers.

    They are centred at the whole part of the mean before multiplying, which keeps the products exact, and the rest is taken off after.
    """
    whole, rest = centre.split()
    rest = rest.astype(np.longdouble) / centre.n
    return products(vectors, lambda x: (x - whole).astype(np.float64)).astype(np.longdouble) / centre.n - np.outer(rest, rest)


def deviations(x: np.ndarray, centre: Centre) -> list[Decimal]:
    """Sum over dimensions of ``(n x - sum)²``, exact at any size."""
    whole, rest = centre.split()
    reach = float(np.abs(x - whole).max() + 1) * centre.n
    if reach * reach * x.shape[1] >= 2.0 ** 62:
        x = x.astype(object)
    away = (x - whole) * centre.n - rest
    return [Decimal(int(d)) for d in (away * away).sum(axis=1)]


def whiten(rows: DataFrame, key: str, vector: str, components: int = 32) -> DataFrame:
    """One row per usable vector and component, the strongest first.

    Columns: the key, ``component`` from 1, ``n`` vectors, ``deviation`` (the vector's squared distance from the mean, times n²),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (the largest
    difference between the whitened covariance and the identity).  At most ``components`` are given, or as many as the vectors have entries.
    """
    vectors = usable(rows.select(F.col(key), F.col(vector).cast("array<double>").alias("_vector")), "_vector")
    schema = StructType([vectors.schema[key], *StructType.fromDDL(RESULTS)])
    centre = centre_of(vectors)
    if centre is None:
        return rows.sparkSession.createDataFrame([], schema)
    spread = covariance(vectors, centre)
    values, directions = eigen(spread)
    whole, rest = centre.split()
    total = np.trace(spread)
    varied = values[:components] > len(values) * 1e-16 * total
    kept = int(varied.sum())
    turn = (directions[:, :kept] / np.sqrt(values[:kept])).astype(np.float64)
    shares = (values[:components] / (total or 1)).astype(np.float64)

    def turned(x: np.ndarray) -> np.ndarray:
        return ((x - whole) - rest / centre.n) @ turn

    error = float(np.abs(products(vectors, turned) / centre.n - np.eye(kept)).max()) if kept else 0.0

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(shares)
        for batch, x in whole_numbers(batches):
            count, places = len(x), np.repeat(np.arange(len(x)), width)
            found = np.full((count, width), np.nan)
            found[:, :kept] = turned(x)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(places)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), count)),
                pa.array(np.full(count * width, centre.n)), pa.array(deviations(x, centre), pa.decimal128(38, 0)).take(pa.array(places)),
                pa.array(found.ravel(), from_pandas=True), pa.array(np.tile(shares, count)), pa.array(np.full(count * width, error))],
                schema.names)

    return vectors.mapInArrow(rows_of, schema)
