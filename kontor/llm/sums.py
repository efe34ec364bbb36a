"""Vectors of a table as matrices, and matrices added up over all its rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def filled_up(numbers: str, width: int) -> Column:
    """An array column of whole numbers with zeros added up to `width` of them."""
    return F.concat(numbers, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(numbers)))


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    """A list column whose lists all have `width` numbers, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def summed_matrix(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of what `part` returns for each batch of rows, a matrix of `shape`.

    Each task adds up its own batches and Spark adds the tasks' sums cell by cell,
    so the driver gets one number for each cell, however many rows there are. A
    table without rows gives zeros.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(batch)
        yield pa.RecordBatch.from_arrays([pa.array(range(shape[0]), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["i", "cells"])

    cells = df.mapInArrow(add, "i int, cells array<double>").select("i", F.posexplode("cells").alias("j", "cell"))
    found = cells.groupBy("i", "j").agg(F.sum("cell").alias("cell")).toPandas()
    total = np.zeros(shape)
    total[found["i"].to_numpy(int), found["j"].to_numpy(int)] = found["cell"]
    return total
