"""An approximate RBF-kernel support vector classifier that avoids computing the kernel matrix.

Random Fourier features (Rahimi and Recht, 2007) map each row to a vector whose dot products
approximate the kernel, so a linear SVM can be trained in time linear in the number of rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from tallyworks.models.classifiers import Classifier
from tallyworks.operators.batches import from_matrix, to_matrix
from tallyworks.operators.frames import cached

# Default number of random frequencies and regularisation strength.
NUM_FOURIER_FEATURES = 96
REG_PARAM = 0.1


def _fourier_features(features_col: str, frequencies: np.ndarray) -> Column:
    @arrow_udf("array<float>")
    def compute_features(vectors: pa.Array) -> pa.Array:
        # Unlike a BLAS product, einsum rounds consistently across rows, so identical rows get identical scores.
        phases = np.einsum("ij,jk->ik", to_matrix(vectors), frequencies)
        return from_matrix(
            np.hstack([np.cos(phases), np.sin(phases)]).astype(np.float32)
        )

    return array_to_vector(compute_features(vector_to_array(features_col)))


@dataclass(frozen=True)
class RadialSvm:
    vector: str
    frequencies: np.ndarray
    machine: Classifier

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features_col: str,
        num_frequencies: int = NUM_FOURIER_FEATURES,
        reg_param: float = REG_PARAM,
        tolerance: float = 1e-3,
        seed: int = 42,
    ) -> "RadialSvm":
        """Train a classifier for ``target``, scaling the features in `features_col` to unit variance.

        The kernel's gamma is 1 / (number of non-constant features). The optimiser runs until the relative
        change in the objective is below `tolerance`.
        """
        # Group by a constant so that empty input returns no rows instead of raising an error.
        stats_row = (
            train_df.groupBy(lit(True)).agg(Summarizer.std(col(features_col))).first()
        )
        stddevs = stats_row[1].toArray() if stats_row else np.zeros(1)
        scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
        gamma = 1 / max(np.count_nonzero(stddevs), 1)
        frequencies = (
            np.random.default_rng(seed).normal(
                0, np.sqrt(2 * gamma), (len(stddevs), num_frequencies)
            )
            * scale[:, None]
        )
        with cached(
            train_df.select(
                "target", _fourier_features(features_col, frequencies).alias("waves")
            )
        ) as features_df:
            estimator = LinearSVC(
                featuresCol="waves",
                regParam=reg_param,
                tol=tolerance,
                maxIter=2**31 - 1,
            )
            return cls(
                features_col, frequencies, Classifier.fit(estimator, features_df)
            )

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the signed margin. Values above zero predict the positive class."""
        return self.machine.with_margin(
            df.withColumn("waves", _fourier_features(self.vector, self.frequencies))
        ).drop("waves")
