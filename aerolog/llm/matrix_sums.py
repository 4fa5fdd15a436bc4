"""Sums of matrices that tasks hold in part, added up by Spark row by row.

Every task yields the rows of its own matrix once.  They are shuffled by row number and added as they
stream past, so no task holds more than its rows of the one sum, whatever the number of tasks.  Short rows keep the
batches that cross to Python small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "line int, sums array<double>"


def as_rows(matrix: np.ndarray) -> pa.RecordBatch:
    lines, width = matrix.shape
    sums = pa.ListArray.from_arrays(np.arange(lines + 1, dtype=np.int32) * width, pa.array(matrix.ravel().astype(np.float64)))
    return pa.RecordBatch.from_arrays([pa.array(np.arange(lines, dtype=np.int32)), sums], ["line", "sums"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        if batch.num_rows:
            rows = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            for line, row in zip(batch.column(0).to_pylist(), rows):
                total[line] = total[line] + row if line in total else row.copy()
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([r.tolist() for r in total.values()], pa.list_(pa.float64()))],
                                         ["line", "sums"])


def summed(parts: DataFrame) -> np.ndarray | None:
    """The sum of all matrices in ``parts`` (see ``SCHEMA``), or None if there is none.  Only the sum reaches the driver."""
    rows = parts.repartition("line").mapInArrow(_add, SCHEMA).collect()
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["line"])]) if rows else None
