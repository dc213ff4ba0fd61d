"""Bounded slices of text batches for Python that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import SparkSession

# Texts worked on at once hold about this many bytes; a longer text stands alone.
SLICE_BYTES = 2_000_000


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch into consecutive slices of about ``limit`` text bytes.

    Every row is in exactly one slice. Memory inside a task then follows the
    limit and the longest single text, not the number of rows in a batch.
    """
    lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_pylist()
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(lengths):
        yield batch.slice(start)


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All whole numbers from each start to before its stop, one range after the other."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Pass at most ``rows`` rows at once to Python in the jobs run inside, for rows with long arrays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
