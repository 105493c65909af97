"""Linear discriminant analysis: a softmax classifier fitted in a single scan."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.operators.batches import BatchAggregator, to_matrix, to_vector

# Fraction of the mean variance added to the diagonal, so the covariance stays non-singular with few examples.
_SHRINKAGE = 0.01


def fit_discriminant(
    train_df: DataFrame, num_classes: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a model predicting the zero-based ``label`` from ``vector``; return per-class intercepts and weights.

    The softmax of intercepts + weights @ vector is the posterior if the classes are Gaussian with a
    shared covariance. Each class gets one pseudo-observation at the origin, so no prior is ever zero.
    """

    def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
        design_matrix = np.c_[
            np.eye(num_classes)[to_vector(batch["label"])], to_matrix(batch["vector"])
        ]
        return design_matrix.T @ design_matrix

    gram = BatchAggregator(train_df.select("label", "vector")).total(compute_gram)
    if gram is None:
        return np.zeros(num_classes), np.zeros((num_classes, width))
    class_counts = gram.diagonal()[:num_classes] + 1
    feature_gram = gram[num_classes:, num_classes:]
    means = gram[:num_classes, num_classes:] / class_counts[:, None]
    scatter = (
        feature_gram
        - (means.T * class_counts) @ means
        + np.eye(width) * _SHRINKAGE * (feature_gram.trace() / width or 1)
    )
    weights = np.linalg.solve(scatter / class_counts.sum(), means.T).T
    return (
        np.log(class_counts / class_counts.sum()) - (weights * means).sum(axis=1) / 2,
        weights,
    )
