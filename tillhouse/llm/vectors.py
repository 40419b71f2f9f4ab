"""Utilities for working with embedding columns as NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_nonzero(vector: Column) -> Column:
    """Return whether a vector is non-null, nonzero, and contains only finite values."""
    all_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        all_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def most_common_dimension(df: DataFrame) -> int:
    """Return the most common ``embedding`` dimension, or 1 if there are no rows."""
    return df.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 1


def as_matrix(vectors: pa.Array, dim: int | None = None) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, truncating or zero-padding them to ``dim`` if it is given."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    if dim is None or (lengths == dim).all():
        return values.reshape(len(vectors), dim or -1)
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    column_indices = (
        np.arange(len(values)) - (np.cumsum(lengths) - lengths)[row_indices]
    )
    in_bounds = column_indices < dim
    matrix = np.zeros((len(vectors), dim))
    matrix[row_indices[in_bounds], column_indices[in_bounds]] = values[in_bounds]
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow for extreme values. Zero rows are unchanged."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def principal_axes(df: DataFrame, dim: int, num_components: int) -> np.ndarray:
    """Return the top ``num_components`` PCA axes of the L2-normalized ``embedding`` values as orthonormal columns."""

    def compute_partial_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [
                    normalize_rows(as_matrix(batch["embedding"], dim)),
                    np.ones(len(batch)),
                ]
            )
            moments += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": moments.ravel()[nonzero_indices]}
        )

    partial_moments = df.select("embedding").mapInArrow(
        compute_partial_moments, "cell long, value double"
    )
    sums = partial_moments.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((dim + 1, dim + 1))
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    scatter = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) / max(
        total[-1, -1], 1
    )
    return np.ascontiguousarray(
        np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_components]
    )
