"""Embeddings as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers stay within this bound either way, so that products and sums over many rows fit 64 bits.
MOST = 1 << 24


def whole_vectors(vectors: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """``(vec_id, x)`` with ``x`` the components times ``scale``, rounded down, at most ``MOST`` either way.

    Rows whose vector is null or holds a null or non-finite component are left out.
    """
    v = F.col("v")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.select("vec_id", F.col(column).cast("array<double>").alias("v")).where(v.isNotNull() & finite).select(
        "vec_id", F.transform(v, lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(float(MOST))), F.lit(float(-MOST)))).cast("int")).alias("x")
    )


def padded(x: Column, size: int) -> Column:
    """Vectors shorter than ``size``, filled up with zeros."""
    return F.concat(x, F.array_repeat(F.lit(0), F.lit(size) - F.size(x)))


def as_matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A list column whose lists all have ``size`` numbers, one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """A list column with one list per row of ``matrix``."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))
