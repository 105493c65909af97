"""Principal components and spectral embeddings of points with ``vector`` and ``weight`` columns."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyworks.models.points import Block, iter_blocks, matmul
from tallyworks.operators.batches import BatchAggregator, from_matrix, to_vector

# Eigenvalues below this are rounding noise.
_VARIANCE_EPSILON = 1e-12
_DIRECTIONS_PER_SCAN = 48
_RESIDUAL_TOLERANCE = 1e-10


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(
        matrix, norms, out=np.zeros_like(matrix), where=norms > _VARIANCE_EPSILON
    )


def _transpose_matmul(
    points: DataFrame, shape: tuple[int, int], factor_fn: Callable[[Block], np.ndarray]
) -> np.ndarray:
    """Compute X' W F in one scan, for points X and weights W. `factor_fn` returns each block's rows of F."""

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(shape)
        weights = to_vector(batch["weight"])
        for rows, block in iter_blocks(batch["vector"]):
            total[block.places] += (block.values.T * weights[rows]) @ factor_fn(block)
        return total

    return BatchAggregator(points.select("vector", "weight")).total(multiply_batch)


def _top_eigenpairs(
    operator: Callable[[np.ndarray], np.ndarray], width: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues of a symmetric linear operator and their eigenvectors.

    Each eigenvector's sign is chosen so that its largest loading is positive.

    Uses a restarted block Krylov method: the subspace is extended with the residuals of its leading Ritz vectors
    until the top `k` converge. The full square matrix is never formed, and a small `width` needs only one scan.
    """
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(width, _DIRECTIONS_PER_SCAN + k))
    ).Q
    images, restart_size = operator(basis), 2 * basis.shape[1]
    while True:
        eigvals, rotation = (
            part[..., ::-1][..., :restart_size]
            for part in np.linalg.eigh(basis.T @ images)
        )
        basis, images = basis @ rotation, images @ rotation
        residuals = (images - basis * eigvals)[:, : restart_size // 2]
        if len(eigvals) == width or np.abs(
            residuals[:, :k]
        ).max() <= _RESIDUAL_TOLERANCE * max(eigvals[0], 1):
            break
        new_directions = np.linalg.qr(np.hstack([basis, residuals])).Q[
            :, len(eigvals) :
        ]
        basis, images = np.hstack([basis, new_directions]), np.hstack(
            [images, operator(new_directions)]
        )
    eigvals = np.where(eigvals < _VARIANCE_EPSILON, 0.0, eigvals)[:k]
    eigvecs = basis[:, :k]
    largest_loadings = eigvecs[
        np.abs(eigvecs).round(9).argmax(axis=0), np.arange(len(eigvals))
    ]
    return eigvals, eigvecs * np.sign(largest_loadings) * (eigvals > 0)


def _covariance(
    points: DataFrame, width: int
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return the mean, and the sample covariance as a linear operator that costs one scan per call."""
    n = points.agg(F.sum("weight")).first()[0]
    mean = (
        _transpose_matmul(
            points, (width, 1), lambda block: np.ones((len(block.values), 1))
        )[:, 0]
        / n
    )

    def apply_covariance(directions: np.ndarray) -> np.ndarray:
        shift = mean @ directions
        scatter = _transpose_matmul(
            points,
            directions.shape,
            lambda block: block.values @ directions[block.places] - shift,
        )
        return scatter / max(n - 1, 1)

    return mean, apply_covariance


def principal_scores(points: DataFrame, width: int, k: int) -> Column:
    """Fit PCA with `k` components and return a column expression that projects ``vector`` onto them.

    Points are centred but not scaled. A component that is missing or has no variance scores 0.
    """
    mean, covariance = _covariance(points, width)
    components = np.pad(_top_eigenpairs(covariance, width, k)[1], ((0, 0), (0, k)))[
        :, :k
    ]

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return from_matrix(matmul(vectors, components) - mean @ components)

    return project("vector")


def variance_spectrum(points: DataFrame, width: int) -> np.ndarray:
    """Return the variances of all principal components in descending order.

    Unlike the other functions in this module, this builds the full covariance matrix.
    """
    eigvals = np.linalg.eigvalsh(_covariance(points, width)[1](np.eye(width)))
    return np.where(eigvals < _VARIANCE_EPSILON, 0.0, eigvals)[::-1]


def spectral_embedding(points: DataFrame, width: int, dimensions: int) -> Column:
    """Fit the normalised spectral embedding (Ng, Jordan and Weiss, 2001) of non-negative points.

    Affinity is cosine similarity, so the affinity matrix is U U' for the L2-normalised rows U. Degrees and
    eigenvectors of the complete graph can therefore be computed exactly from sums over rows, without pairwise
    comparisons. Returns a column expression that maps ``vector`` to its unit-length embedding.
    """
    unit_row_sum = _transpose_matmul(
        points, (width, 1), lambda block: block.squared_lengths[:, None] ** -0.5
    )[:, 0]

    def apply_operator(directions: np.ndarray) -> np.ndarray:
        def compute_factor(block: Block) -> np.ndarray:
            degrees = _normalise_rows(block.values) @ unit_row_sum[block.places]
            return (
                block.values
                @ directions[block.places]
                / (degrees * block.squared_lengths)[:, None]
            )

        return _transpose_matmul(points, directions.shape, compute_factor)

    eigvals, eigvecs = _top_eigenpairs(apply_operator, width, dimensions)
    basis = np.pad(
        eigvecs / np.sqrt(np.maximum(eigvals, _VARIANCE_EPSILON)),
        ((0, 0), (0, dimensions - len(eigvals))),
    )

    @arrow_udf("array<double>")
    def embed(vectors: pa.Array) -> pa.Array:
        return from_matrix(_normalise_rows(matmul(vectors, basis)).round(6) + 0.0)

    return embed("vector")
