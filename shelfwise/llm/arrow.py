"""Shared steps of the operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.words import blocks


def map_texts(docs: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``step`` to slices of ``docs`` whose ``text`` column holds about a megabyte, at least one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield step(part)

    return docs.mapInArrow(run, schema)


def lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A list column of 64-bit integers: row k holds ``values[first[k]:first[k + 1]]``."""
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def longs(values: np.ndarray) -> pa.Array:
    """A column of 64-bit integers."""
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))
