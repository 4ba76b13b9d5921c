"""Helpers for validating embedding columns and processing them as NumPy matrices in tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from tabsift.functions.sqltext import as_column

_VALID_VECTOR_PREDICATE = """exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def select_valid_vectors(
    df: DataFrame, key: str, vector: str
) -> tuple[DataFrame, dict[int, int]]:
    """Return the valid rows as ``id`` and ``vector``, along with the row count per dimension.

    Null vectors, zero vectors and vectors with a null or non-finite component are dropped. Only
    vectors of the same dimension are comparable. If there are no valid vectors, the counts are
    ``{1: 0}``.
    """
    valid_df = (
        df.select(as_column(key), as_column(vector))
        .toDF("id", "vector")
        .filter(_VALID_VECTOR_PREDICATE)
    )
    return valid_df, dict(
        sorted(valid_df.groupBy(size("vector")).count().collect())
    ) or {1: 0}


def filter_by_dimension(df: DataFrame, dimension: int) -> DataFrame:
    """Return the rows whose ``vector`` has the given dimension."""
    return df.filter(size("vector") == dimension)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more vectors of equal dimension as the rows of a float64 matrix."""
    flat = pa.chunked_array(vectors).combine_chunks().flatten().to_numpy()
    return flat.astype(np.float64).reshape(len(vectors), -1)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def paired_dot_products(
    a: np.ndarray, rows_a: np.ndarray, b: np.ndarray, rows_b: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each given pair of rows, summing in component order.

    Matrix multiplication rounds differently across blocks. A fixed order ensures equal vectors tie.
    """
    products = np.zeros(len(rows_a))
    for column_a, column_b in zip(a.T, b.T):
        products += column_a[rows_a] * column_b[rows_b]
    return products
