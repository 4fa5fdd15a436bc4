"""Session helpers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from aerolog.session import arrow_batches_of


def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["rows"])


def test_large_rows_reach_python_one_by_one(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, large = spark.conf.get(key), spark.range(0, 12, 1, 1).selectExpr("sequence(1, 100000) AS numbers")
    with arrow_batches_of(spark, 100_000):
        assert [r.rows for r in large.mapInArrow(sizes, "rows long").collect()] == [1] * 12
    assert spark.conf.get(key) == before
