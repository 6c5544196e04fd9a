"""Helpers for validating embedding columns and converting them to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, fill: int = 0) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, right-padding shorter lists with ``fill``."""
    values, lengths = (
        x.to_numpy(zero_copy_only=False)
        for x in (pc.list_flatten(lists), pc.list_value_length(lists))
    )
    matrix = np.full((len(lengths), lengths.max(initial=0)), fill, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale non-zero vectors to unit length in float64, avoiding overflow and underflow at extreme magnitudes."""
    matrix = to_padded_matrix(vectors).astype(np.float64)
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
