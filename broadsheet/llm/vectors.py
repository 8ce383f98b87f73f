"""Utilities for embeddings stored in Spark columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.functions.numbers import is_finite


def is_valid_vector(vector: Column | str) -> Column:
    """Return false if the vector is null, empty or all zeros, or contains a null, NaN or infinite value."""
    return F.coalesce(
        F.forall(vector, is_finite) & F.exists(vector, lambda value: value != 0),
        F.lit(False),
    )


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded to ``width``.

    Each row is scaled by a power of two, which prevents overflow when squaring and preserves cosine similarity exactly.
    """
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(matrix).sum(axis=1))


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return the result of :func:`to_scaled_matrix` with L2-normalized rows."""
    matrix = to_scaled_matrix(vectors, width)
    return matrix / norms(matrix)[:, None]


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of ``left`` and ``right``."""
    return left @ right.T / np.outer(norms(left), norms(right))
