"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str = "embedding") -> Column:
    """Whether a vector can be compared: not null, finite in every component and not zero."""
    column = F.col(vector)
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(column.isNotNull() & finite & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column as a matrix of doubles; the vectors have one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def sample(vectors: DataFrame, rows: int, total: int) -> np.ndarray:
    """About ``rows`` of the ``total`` vectors (all, if fewer), picked by hash of their content."""
    if total > rows:
        vectors = vectors.filter(F.pmod(F.xxhash64("embedding", F.lit(9)), F.lit(1_000_000)) < int(1_000_000 * rows / total))
    return matrix(vectors.select("embedding").toArrow().column(0))
