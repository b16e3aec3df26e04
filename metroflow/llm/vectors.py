"""Embedding tables: which rows can be compared, and how they reach numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has finite components only, not all zero."""
    return df.where(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                    & F.exists(vector, lambda x: x != 0))


def places_by_length(column: pa.Array | pa.ChunkedArray) -> dict[int, np.ndarray]:
    """Where the vectors of each length stand; only vectors of one length can be compared."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) \
        else pc.list_value_length(column).to_numpy()
    return {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row of doubles per vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component is divided out first, so no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
