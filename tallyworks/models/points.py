"""A common representation of dense and sparse vectors for matrix multiplication.

The ``vector`` column holds either dense doubles or the integer indices of a binary vector's ones. Tasks process small
blocks of rows and densify only the active dimensions, so the cost does not depend on the total dimensionality.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode

from tallyworks.operators.batches import to_matrix, to_vector

_ROWS_PER_BLOCK = 2048
_VALUES_PER_BLOCK = 1 << 17


def coordinates(points_df: DataFrame) -> Column:
    """Explode ``vector`` into one (``place``, ``value``) row per stored entry, where ``place`` is its index."""
    is_sparse = dict(points_df.dtypes)["vector"] == "array<int>"
    entries = (
        expr("inline(transform(vector, place -> struct(place, 1D)))")
        if is_sparse
        else posexplode("vector")
    )
    return entries.alias("place", "value")


def _is_sparse(vectors: pa.Array) -> bool:
    return pa.types.is_integer(vectors.type.value_type)


def _active_indices(vectors: pa.Array) -> np.ndarray:
    return (
        np.unique(to_vector(vectors.flatten()))
        if _is_sparse(vectors)
        else np.arange(len(vectors[0]))
    )


def squared_lengths(vectors: pa.Array) -> np.ndarray:
    return (
        to_vector(vectors.value_lengths()) * 1.0
        if _is_sparse(vectors)
        else (to_matrix(vectors) ** 2).sum(axis=1)
    )


def values_at(vectors: pa.Array, indices: np.ndarray) -> np.ndarray:
    """Return a dense matrix of the vectors' values at `indices`, which must be in ascending order."""
    if not _is_sparse(vectors):
        return to_matrix(vectors)[:, indices]
    nonzero_indices = to_vector(vectors.flatten())
    values = np.zeros((len(vectors), len(indices)))
    rows = np.repeat(np.arange(len(vectors)), vectors.value_lengths())
    columns = np.searchsorted(indices, nonzero_indices)
    is_selected = indices.take(columns, mode="clip") == nonzero_indices
    values[rows[is_selected], columns[is_selected]] = 1
    return values


@dataclass(frozen=True)
class Block:
    """A block of points stored as dense `values` at the active indices in `places`. All other entries are 0."""

    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array) -> "Block":
        indices = _active_indices(vectors)
        return cls(indices, values_at(vectors, indices))

    @property
    def squared_lengths(self) -> np.ndarray:
        return np.einsum("ij,ij->i", self.values, self.values)

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return the squared Euclidean distance from each point to each row of the full-width `centres` matrix."""
        squared_norm_sums = self.squared_lengths[:, None] + np.einsum(
            "ij,ij->i", centres, centres
        )
        return np.maximum(
            squared_norm_sums - 2 * (self.values @ centres[:, self.places].T), 0
        )

    def written_out(self, row_indices: np.ndarray, width: int) -> np.ndarray:
        dense = np.zeros((len(row_indices), width))
        dense[:, self.places] = self.values[row_indices]
        return dense


def iter_blocks(vectors: pa.Array, offset: int = 0) -> Iterator[tuple[slice, Block]]:
    """Split the vectors into blocks of bounded size and yield (row slice, block) pairs in order."""
    num_rows = len(vectors)
    if num_rows > 1 and (
        num_rows > _ROWS_PER_BLOCK
        or num_rows * len(_active_indices(vectors)) > _VALUES_PER_BLOCK
    ):
        yield from iter_blocks(vectors[: num_rows // 2], offset)
        yield from iter_blocks(vectors[num_rows // 2 :], offset + num_rows // 2)
    elif num_rows:
        yield slice(offset, offset + num_rows), Block.of(vectors)


def matmul(vectors: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply the vectors by `matrix`.

    Unlike BLAS, einsum rounds consistently across rows, so identical points get identical results.
    """
    return np.vstack(
        [
            np.einsum("ij,jk->ik", block.values, matrix[block.places])
            for _, block in iter_blocks(vectors)
        ]
    )
