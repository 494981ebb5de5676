"""Spark validity checks and NumPy helpers for embedding columns."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty with no null, NaN or infinite values. Never returns null."""
    # array_contains returns null if the array has no NaN but does contain a null.
    has_no_missing = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(has_no_missing & is_bounded, F.lit(False))


def is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite and nonzero, so that cosine similarity is defined for it."""
    return is_finite(vector) & ((F.array_min(vector) != 0) | (F.array_max(vector) != 0))


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, truncated or zero-padded to ``width``."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width))
    col_idx = concat_ranges(0, lengths)
    in_bounds = col_idx < width
    matrix[counts_to_group_ids(lengths)[in_bounds], col_idx[in_bounds]] = values[
        in_bounds
    ]
    return matrix


def rescale_vectors(vectors: pa.ListArray) -> pa.ListArray:
    """Scale each vector by a power of two so squaring cannot overflow. Vectors must be non-empty."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), counts_to_offsets(lengths)[:-1])
    )
    return to_list_array(np.ldexp(values, -np.repeat(exponents, lengths)), lengths)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
